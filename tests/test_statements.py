"""Check that every query expressible in plain SQL matches the DuckDB result for that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.resources import files

import pytest

from tests.comparison import assert_matches_sql
from tidesift.statements import load_expected_sql

PACKAGES = {
    sql_file.name.removesuffix(".sql"): f"tidesift.{package}"
    for package in ("sources", "operators", "audits", "monitoring", "plans")
    for sql_file in sorted(
        files(f"tidesift.{package}").joinpath("sql").iterdir(), key=str
    )
}


def check(spark, name: str, folder: str) -> None:
    query = getattr(import_module(f"{PACKAGES[name]}.queries"), name)
    assert_matches_sql(
        query(spark, folder), load_expected_sql(PACKAGES[name], name), folder
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir) -> dict[tuple[str, str], Future]:
    """Return a future per selected comparison. They run concurrently because one alone leaves most cores idle."""
    data_dirs = {"sample": data_dir, "awkward": awkward_dir}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                check, spark, case["name"], data_dirs[case["tables"]]
            )
            for case in selected_cases
        }


@pytest.mark.parametrize(
    "name",
    [
        "route_failures",
        "delivery_diff",
        "taxon_lineage_fill",
        "duplicate_record_clusters",
        "upsert_delivery",
        "repair_load",
        "quarantine_replay",
        "cpu_throughput_bands",
        "slow_chunks",
        "load_running_total",
        "run_time_breakdown",
        "unloaded_chunk_ranges",
        "high_cpu_episodes",
    ],
)
def test_query_matches_sql_without_broadcasts_and_with_split_groups(
    spark, awkward_dir, as_if_huge, name
):
    check(spark, name, awkward_dir)
