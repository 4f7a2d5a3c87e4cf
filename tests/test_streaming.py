import os
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import from_arrow_schema

from tests.helpers import (
    DELIVERY_SCHEMA,
    inject_sink_failure,
    record,
    rows,
    values,
    write_source_parquet,
)
from tidesift.plans.upsert import record_table
from tidesift.sinks.snapshots import SnapshotStore
from tidesift.sources.tables import read_table
from tidesift.streaming.arrivals import Arrivals
from tidesift.streaming.dashboards import RunProgress, ThroughputWindows
from tidesift.streaming.ingest import stream_ingest, stream_upsert
from tidesift.streaming.profile import stream_null_profile

NOON = datetime(2025, 7, 1, 12)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def arrivals(landing, tmp_path) -> Arrivals:
    schema = from_arrow_schema(DELIVERY_SCHEMA, prefer_timestamp_ntz=True)
    return Arrivals(str(landing), schema, str(tmp_path / "checkpoint"), max_files=1)


def run_with_crash_recovery(start_query) -> None:
    with pytest.raises(StreamingQueryException, match="Crash"):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_replayed_batch_is_written_and_logged_exactly_once(
    spark, landing, arrivals, destination, monkeypatch
):
    write_source_parquet(landing, [record(1), record(2, individualCount="0.5")], "a")
    inject_sink_failure(monkeypatch, destination.metrics_log, after_writing=True)
    run_with_crash_recovery(lambda: stream_ingest(spark, arrivals, destination))
    write_source_parquet(landing, [record(3, decimalLatitude=None)], "nothing located")
    write_source_parquet(landing, [record(4)], "old")
    os.utime(landing / "old.parquet", (0, 0))
    stream_ingest(spark, arrivals, destination).awaitTermination()

    assert values(destination.target.read(), "row_seq") == [1, 4]
    assert rows(
        destination.quarantine.read("row_seq bigint, reject_reason string")
    ) == [(2, "unfit_integer")]
    assert rows(destination.metrics_log.read(), "rows_processed", "rows_loaded") == [
        (1, 1),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "limit", [{"max_files": 1}, {"max_files": None, "max_bytes": 1}]
)
def test_micro_batches_respect_size_limit_and_pause(spark, landing, arrivals, limit):
    for index in range(3):
        write_source_parquet(landing, [record(index)], str(index))
    source = replace(arrivals, pause_seconds=0.7, **limit)
    batches = []
    source.start(
        source.read(spark), lambda df, _: batches.append((datetime.now(), df.count()))
    ).awaitTermination()
    assert [n_rows for _, n_rows in batches] == [1, 1, 1]
    assert all(
        later - earlier >= timedelta(seconds=0.7)
        for (earlier, _), (later, _) in pairwise(batches)
    )


def test_target_write_failure_stops_stream_by_default(
    spark, landing, arrivals, destination, monkeypatch
):
    write_source_parquet(landing, [record(1)])
    inject_sink_failure(monkeypatch, destination.target)
    run_with_crash_recovery(lambda: stream_ingest(spark, arrivals, destination))
    assert rows(destination.stored_rows("row_seq bigint")) == [(1, "target")]


def test_rejected_batch_stays_quarantined_on_replay(
    spark, landing, arrivals, destination, monkeypatch
):
    write_source_parquet(landing, [record(1), record(2, locality="\x00")], "a")
    inject_sink_failure(monkeypatch, destination.target)
    inject_sink_failure(monkeypatch, destination.metrics_log)
    run_with_crash_recovery(
        lambda: stream_ingest(spark, arrivals, destination, quarantine_refused=True)
    )
    write_source_parquet(landing, [record(3)], "b")
    stream_ingest(
        spark, arrivals, destination, quarantine_refused=True
    ).awaitTermination()

    assert rows(destination.stored_rows("row_seq bigint, reject_reason string")) == [
        (1, "target_refused", "quarantine"),
        (2, "nul_character", "quarantine"),
        (3, None, "target"),
    ]
    logged_metrics = rows(
        destination.metrics_log.read(),
        "batch_id",
        "status",
        "rows_processed",
        "rows_loaded",
    )
    assert logged_metrics == [(0, "failed", 2, 0), (1, "loaded", 1, 1)]


def test_upsert_ignores_late_arriving_stale_versions(
    spark, landing, arrivals, destination, tmp_path, monkeypatch
):
    table = record_table(spark, str(tmp_path / "records"))
    write_source_parquet(
        landing, [record(5, record_id=1, modified=NOON), record(6, record_id=2)], "a"
    )
    stream_upsert(
        spark, arrivals, table, destination.quarantine, "update"
    ).awaitTermination()
    late_records = [record(4, record_id=1, modified=NOON), record(7, record_id=2)]
    write_source_parquet(
        landing, [*late_records, record(8, record_id=2, individualCount="0.5")], "b"
    )
    inject_sink_failure(monkeypatch, table, "merge", after_writing=True)
    run_with_crash_recovery(
        lambda: stream_upsert(spark, arrivals, table, destination.quarantine, "update")
    )
    assert rows(table.read(), "record_id", "row_seq") == [(1, 5), (2, 7)]
    assert rows(destination.quarantine.read("row_seq bigint")) == [(8,)]


def test_null_profile_updates_without_rereading_processed_files(
    spark, landing, arrivals, tmp_path, monkeypatch
):
    profile_store = SnapshotStore(spark, str(tmp_path / "profile"))

    def get_locality_profile() -> list[tuple]:
        return rows(
            profile_store.latest().where("column_name = 'locality'"),
            "n_rows",
            "n_missing",
            "is_sparse",
        )

    write_source_parquet(landing, [record(1, locality=None)], "a")
    inject_sink_failure(monkeypatch, profile_store, "publish", after_writing=True)
    run_with_crash_recovery(lambda: stream_null_profile(spark, arrivals, profile_store))
    assert get_locality_profile() == [(1, 1, True)]

    (landing / "a.parquet").write_text("Reading this file again would fail.")
    write_source_parquet(landing, [record(2, locality="")], "b")
    stream_null_profile(spark, arrivals, profile_store).awaitTermination()
    assert get_locality_profile() == [(2, 1, False)]


@pytest.fixture
def send(spark, landing, arrivals, data_dir):
    """Write readings for run 1. Chunk n loads 100 * (n + 1) rows in one second and ends n minutes after noon."""
    schema = read_table(spark, data_dir, "chunk_readings").schema

    def write_readings(*chunk_ids: int) -> Arrivals:
        ends = {n: NOON + timedelta(minutes=n) for n in chunk_ids}
        data = [
            (
                1,
                n,
                "loaded",
                ends[n] - timedelta(seconds=1),
                ends[n],
                100 * (n + 1),
                0,
                50.0,
                0,
            )
            for n in chunk_ids
        ]
        spark.createDataFrame(data, schema).write.parquet(str(landing), mode="append")
        return replace(arrivals, schema=schema, max_files=None)

    return write_readings


def test_windows_include_late_readings_and_ignore_duplicates(
    spark, send, tmp_path, monkeypatch
):
    windows = ThroughputWindows(spark, str(tmp_path / "windows"))
    windows.follow(send(4, 5, 5, 100_000)).awaitTermination()
    late_source = send(0, 4)
    inject_sink_failure(monkeypatch, windows, "_publish", after_writing=True)
    run_with_crash_recovery(lambda: windows.follow(late_source))
    actual = rows(windows.read(), "window_start", "n_chunks", "rows_loaded")
    assert actual[:2] == [(NOON, 2, 600), (NOON + timedelta(minutes=5), 1, 600)]


def test_run_progress_averages_latest_chunks_regardless_of_arrival_order(
    spark, send, tmp_path, monkeypatch
):
    progress = RunProgress(spark, str(tmp_path / "progress"), smoothing=2)
    progress.follow(send(0, 3)).awaitTermination()
    assert rows(progress.read()) == [(1, 3, "loaded", 500, 250.0)]
    late_source = send(1, 2, 3)
    inject_sink_failure(monkeypatch, progress, "_publish", after_writing=True)
    run_with_crash_recovery(lambda: progress.follow(late_source))
    assert rows(progress.read()) == [(1, 3, "loaded", 1000, 350.0)]
