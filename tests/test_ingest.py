import time
from dataclasses import replace
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import FloatType, LongType, ShortType, StringType, StructType
from tests.helpers import record, rows, values, write_source_parquet
from tidesift.audits.rehearsal import load_dry_run
from tidesift.plans import queries, upsert
from tidesift.plans.bootstrap import bootstrap_table
from tidesift.plans.export import export_bulk_load_files
from tidesift.plans.rescue import recover_failed_chunks
from tidesift.sources.tables import read_table

# With a chunk size of 3: chunk 0 loads, chunk 1 has no row with complete coordinates, chunk 2 fails,
# and chunk 3 loads because its only invalid value is in a dropped row.
RECORDS = [
    *(record(10), record(20, locality=""), record(30)),
    *(record(seq, decimalLatitude=None) for seq in (40, 50, 60)),
    *(record(70), record(80, individualCount="2.5"), record(90, locality="a\x00b")),
    *(record(100, decimalLongitude=float("nan"), individualCount="2.5"), record(110)),
]
EXPECTED_CHUNK_LOG = [(0, "loaded", 3, 3), (2, "failed", 3, 0), (3, "loaded", 1, 1)]


@pytest.fixture
def source(tmp_path) -> str:
    return write_source_parquet(tmp_path / "in", RECORDS[::-1])


def read_reject_reasons(destination) -> list[tuple]:
    return rows(destination.quarantine.read("row_seq bigint, reject_reason string"))


def read_chunk_metrics(destination):
    return destination.metrics_log.read().where("chunk_id IS NOT NULL")


def assert_loaded_in_chunks_of_three(destination) -> None:
    loaded = rows(destination.target.read(), "row_seq", "locality")
    assert loaded == [(10, "reef"), (20, None), (30, "reef"), (110, "reef")]
    assert read_reject_reasons(destination) == [
        (70, "held_back"),
        (80, "unfit_integer"),
        (90, "nul_character"),
    ]
    assert (
        rows(
            read_chunk_metrics(destination),
            "chunk_id",
            "status",
            "rows_processed",
            "rows_loaded",
        )
        == EXPECTED_CHUNK_LOG
    )
    assert rows(read_chunk_metrics(destination), "chunk_id", "total_loaded") == [
        (0, 3),
        (2, 3),
        (3, 4),
    ]


def test_upsert_is_idempotent(spark, source, destination, tmp_path):
    table = upsert.record_table(spark, str(tmp_path / "records"))
    upsert.upsert_delivery(
        spark.read.parquet(source), table, destination.quarantine, "dump", 0
    )
    corrections = [
        record(1, record_id=10, locality=None),
        record(2, record_id=30, individualCount="0.5"),
    ]
    updates_df = spark.read.parquet(
        write_source_parquet(tmp_path / "update", corrections)
    )
    results = [
        upsert.upsert_delivery(updates_df, table, destination.quarantine, "update", 1)
        for _ in range(2)
    ]
    assert results == [(1, 1), (0, 1)]
    assert rows(table.read(), "record_id", "source", "locality")[:3] == [
        (10, "update", None),
        (20, "dump", None),
        (30, "dump", "reef"),
    ]
    assert [row_seq for row_seq, _ in read_reject_reasons(destination)] == [2, 80, 90]
