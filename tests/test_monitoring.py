import json

import pytest

from tests.helpers import get_file_mtimes, rows
from tidesift.monitoring import charts, records
from tidesift.monitoring.event_log import chunk_resource_usage
from tidesift.sinks.metrics_log import MetricsLog
from tidesift.sources.metrics_log import LOGGED_FIELDS
from tidesift.sources.tables import read_table

HEADER = ",".join(LOGGED_FIELDS.names)


def test_writes_all_performance_reports_from_csv_log(spark, tmp_path):
    lines = [
        f"2025-07-01T00:00:0{second},{second},1,{rate},50,10,64"
        for second, rate in [(3, 7), (1, 5), (2, 0)]
    ]
    (tmp_path / "metrics.log").write_text("\n".join([HEADER, *lines]))
    charts.write_performance_reports(
        spark, str(tmp_path / "metrics.log"), str(tmp_path / "out")
    )

    def read_report(name: str, *columns: str) -> list[tuple]:
        return rows(spark.read.parquet(str(tmp_path / "out" / name)), *columns)

    assert read_report(
        "throughput_report", "rows_per_second", "smoothed_throughput"
    ) == [(5, 5), (7, 6)]
    assert read_report("cpu_throughput_report", "cpu_usage", "rows_per_second") == [
        (50, 5),
        (50, 7),
    ]
    assert read_report("memory_report", "seq", "memory_mb") == [(0, 64), (1, 64)]
    assert read_report("batch_time_report") == [(0, 1), (2, 3)]


def test_missing_log_raises_and_empty_log_writes_no_output(spark, tmp_path):
    log_path = tmp_path / "log.csv"
    output_dir = tmp_path / "out"
    with pytest.raises(ValueError, match="does not exist"):
        charts.write_performance_reports(spark, str(log_path), str(output_dir))
    log_path.write_text(HEADER)
    assert (
        charts.write_performance_reports(spark, str(log_path), str(output_dir)).count()
        == 0
    )
    assert not output_dir.exists()


def test_sort_by_time_puts_null_and_invalid_timestamps_last(spark):
    timestamps = [
        "?",
        "2025-07-02T00:00:00",
        None,
        "2025-07-01T00:00:00",
        "2025-07-01T00:00:00",
    ]
    log_df = spark.createDataFrame(enumerate(timestamps), "seq int, timestamp string")
    assert [row.seq for row in charts.sort_by_time(log_df).collect()] == [3, 4, 1, 0, 2]


def test_incremental_appends_match_single_append(spark, awkward_dir, tmp_path):
    readings_df = read_table(spark, awkward_dir, "chunk_readings")
    incremental_log = MetricsLog(spark, str(tmp_path / "apart"))
    batch_log = MetricsLog(spark, str(tmp_path / "together"))
    assert (
        records.record_chunk_metrics(
            readings_df.where("outcome = 'empty'"), incremental_log, "none"
        )
        == 0
    )
    assert not get_file_mtimes(tmp_path)
    records.record_chunk_metrics(
        readings_df.where("run_id < 1"), incremental_log, "early"
    )
    records.record_chunk_metrics(
        readings_df.where("run_id >= 1"), incremental_log, "late"
    )
    records.record_chunk_metrics(readings_df, batch_log, "all")
    assert rows(incremental_log.read()) == rows(batch_log.read())


def test_events_truncated_at_any_offset_are_ignored(spark):
    job = {"Event": "SparkListenerJobStart", "Stage IDs": [0]}
    job |= {"Job ID": 1, "Properties": {"spark.jobGroup.id": "chunk-4"}}
    earlier_job = job | {"Job ID": 0, "Properties": {"spark.jobGroup.id": "chunk-3"}}
    metrics = {
        "Executor Run Time": 10,
        "Executor CPU Time": 5_000_000,
        "Peak Execution Memory": 2**21,
    }
    task = json.dumps(
        {"Event": "SparkListenerTaskEnd", "Stage ID": 0, "Task Metrics": metrics}
    )
    truncated = [
        line[:end]
        for line in (task, json.dumps(earlier_job))
        for end in range(len(line))
    ]
    concatenated = [task + task[:end] for end in range(1, len(task))]
    lines = [
        (1, line) for line in [json.dumps(job), task, task, *truncated, *concatenated]
    ]
    usage_df = chunk_resource_usage(
        spark.createDataFrame(lines, "run_id bigint, line string")
    )
    assert usage_df.collect() == [(1, 4, 1, 50, 2)]
