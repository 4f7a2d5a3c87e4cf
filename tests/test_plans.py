"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from tests.helpers import get_physical_plan
from tidesift.audits import queries as audits
from tidesift.monitoring import queries as monitoring
from tidesift.operators import queries as operators
from tidesift.operators.chunks import ChunkIndex, build_chunk_manifest, has_fault
from tidesift.operators.faults import is_invalid
from tidesift.operators.routing import LoadRules
from tidesift.sources.tables import read_table

SHUFFLE_PATTERN = re.compile(r"\bExchange ")


def test_cleaning_uses_one_arrow_udf_and_no_shuffle(spark, data_dir):
    plan = get_physical_plan(operators.clean_occurrences(spark, data_dir))
    assert (
        not SHUFFLE_PATTERN.search(plan)
        and plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    )
    assert (
        "PushedFilters: [IsNotNull(decimalLatitude), IsNotNull(decimalLongitude)]"
        in plan
    )


def test_chunked_load_avoids_shuffle_and_converts_only_written_rows(spark, data_dir):
    raw_df = read_table(spark, data_dir, "occurrences")
    manifest_df = build_chunk_manifest(raw_df, is_invalid(raw_df))
    assert "EvalPython" not in get_physical_plan(manifest_df)
    for routed_df in LoadRules().route_chunks(
        raw_df, ChunkIndex(manifest_df, has_fault())
    ):
        plan = get_physical_plan(routed_df)
        assert not SHUFFLE_PATTERN.search(plan) and plan.index(
            "ArrowEvalPython"
        ) < plan.index("BroadcastHashJoin")


def test_rejected_rows_are_filtered_before_geometry_conversion(spark, data_dir):
    plan = get_physical_plan(
        LoadRules().route_rows(read_table(spark, data_dir, "occurrences")).rejected
    )
    assert plan.index("ArrowEvalPython") < plan.index("Filter ")


@pytest.mark.parametrize(
    "query", [audits.geometry_coordinate_mismatch, audits.geometry_type_profile]
)
def test_geometry_audits_convert_each_value_once(spark, data_dir, query):
    assert get_physical_plan(query(spark, data_dir)).count("EvalPython") == 1


def test_scan_prunes_unused_columns(spark, data_dir):
    plan = get_physical_plan(audits.coordinate_audit(spark, data_dir))
    assert (
        "ReadSchema: struct<row_seq:bigint,dataset_id:bigint,decimalLatitude:double,decimalLongitude:double>"
        in plan
    )


def test_sample_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        get_physical_plan(audits.inspection_sample(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        operators.chunk_row_counts,
        monitoring.throughput_report,
        monitoring.metrics_runs,
        monitoring.rolling_mean,
    ],
)
def test_global_ordering_avoids_single_partition(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert "SinglePartition" not in plan and "from_json" not in plan
