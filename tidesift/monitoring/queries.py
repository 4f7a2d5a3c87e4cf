"""Load monitoring queries over a directory of tables. Queries that write output use a new scratch path per call."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidesift import storage
from tidesift.functions import times, units
from tidesift.monitoring import (
    charts,
    event_log,
    log_reports,
    records,
    regimes,
    run_reports,
    time_model,
)
from tidesift.operators.ordering import with_position, with_rolling_mean
from tidesift.scratch import new_scratch_path
from tidesift.sinks.metrics_log import MetricsLog
from tidesift.sources.metrics_log import LOGGED_FIELDS
from tidesift.sources.tables import Tables, read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metrics_log")


def _read_chunk_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chunk_readings")


def record_chunk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the metrics records for all readings to a CSV log and read them back."""
    log = MetricsLog(spark, new_scratch_path(spark, "metrics"))
    records.record_chunk_metrics(_read_chunk_readings(spark, data_dir), log, "readings")
    return log.read().select(*records.READING_KEY, "status", *LOGGED_FIELDS.names)


def performance_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series for the four performance charts and return them in one DataFrame."""
    log_location = Tables(spark, data_dir).location("metrics_log")
    return charts.write_performance_reports(
        spark, log_location, new_scratch_path(spark, "reports")
    )


def throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw throughput over time with its 10-batch rolling mean."""
    return charts.throughput_report(charts.performance_series(_log(spark, data_dir)))


def cpu_throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU usage versus throughput."""
    return charts.cpu_throughput_report(charts.get_chart_rows(_log(spark, data_dir)))


def memory_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return memory usage over time."""
    return charts.memory_report(
        charts.sort_by_time(charts.get_chart_rows(_log(spark, data_dir)))
    )


def batch_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processing time by batch number."""
    return charts.batch_time_report(
        charts.get_chart_rows(charts.with_batch_number(_log(spark, data_dir)))
    )


def throughput_strict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write throughput in ``seq`` order with its rolling mean over exactly five batches, and read it back."""
    return storage.write_table(
        charts.throughput_strict_report(_log(spark, data_dir)),
        new_scratch_path(spark, "report"),
    )


def cpu_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write CPU usage versus throughput, labelling points above 40% CPU, and read it back."""
    return storage.write_table(
        charts.cpu_outlier_report(_log(spark, data_dir)),
        new_scratch_path(spark, "report"),
    )


def positive_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows with positive throughput."""
    return charts.filter_positive_throughput(_log(spark, data_dir))


def complete_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows that have both CPU usage and throughput values."""
    return charts.filter_complete_metrics(
        _log(spark, data_dir), ["cpu_usage", "rows_per_second"]
    )


def cpu_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows with CPU usage above 40%."""
    return charts.filter_cpu_outliers(_log(spark, data_dir))


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full log sorted by timestamp."""
    return charts.sort_by_time(_log(spark, data_dir))


def batch_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the log rows in timestamp order."""
    return charts.with_batch_number(_log(spark, data_dir)).select(
        "seq", "logged_at", "batch_number"
    )


def _smooth_in_line_order(
    log: DataFrame, value_col: str, size: int, min_rows: int
) -> DataFrame:
    df = with_position(
        charts.filter_complete_metrics(log, [value_col]).select("seq", value_col),
        ["seq"],
        "position",
    )
    return with_rolling_mean(
        df, value_col, "position", "smoothed", size, min_rows
    ).drop("position")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU usage with its rolling mean over up to ten rows in ``seq`` order."""
    return _smooth_in_line_order(
        _log(spark, data_dir), "cpu_usage", size=10, min_rows=1
    )


def rolling_mean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return memory usage with its rolling mean over exactly five rows in ``seq`` order."""
    return _smooth_in_line_order(_log(spark, data_dir), "memory_mb", size=5, min_rows=5)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each log row."""
    return charts.with_logged_at(_log(spark, data_dir).select("seq", "timestamp"))


def percent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the CPU usage of each log row as a chart label."""
    return _log(spark, data_dir).select(
        "seq", "cpu_usage", units.percent_label(col("cpu_usage")).alias("label")
    )


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each chunk's end time in the ISO (metrics log) and compact (quarantine) styles."""
    formatted_cols = [
        times.format_timestamp(col("ended_at"), style).alias(style)
        for style in ("iso", "compact")
    ]
    return records.deduplicate_readings(
        _read_chunk_readings(spark, data_dir), *formatted_cols
    )


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the throughput of each chunk, regardless of outcome."""
    rate = units.throughput(col("rows_processed"), records.duration_seconds())
    return records.deduplicate_readings(
        _read_chunk_readings(spark, data_dir), rate.alias("rows_per_second")
    )


def bytes_to_mib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memory usage of each chunk in MiB."""
    memory = units.bytes_to_mib(col("memory_bytes"))
    return records.deduplicate_readings(
        _read_chunk_readings(spark, data_dir), memory.alias("memory_mb")
    )


def metrics_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into runs at gaps of more than five minutes and summarise each run."""
    return log_reports.summarise_runs(_log(spark, data_dir))


def metrics_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log rows with data quality problems that would distort the reports."""
    return log_reports.metrics_log_audit(_log(spark, data_dir))


def metrics_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the log to one row per hour."""
    return log_reports.metrics_hourly_series(_log(spark, data_dir))


def cpu_throughput_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput per CPU usage band, flagging the fastest band."""
    return log_reports.cpu_throughput_bands(_log(spark, data_dir))


def batch_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare throughput and memory usage across the configured batch sizes."""
    return log_reports.batch_size_comparison(_log(spark, data_dir))


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p95 and p99 per metric and batch size."""
    return log_reports.approx_metric_percentiles(_log(spark, data_dir))


def batch_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the batch time model, and return a prediction for each log row used."""
    return time_model.train_batch_time_model(
        _log(spark, data_dir), new_scratch_path(spark, "model")
    ).predictions


def load_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the log into four operating regimes, write their summary and return each row used with its regime."""
    return regimes.cluster_load_regimes(
        _log(spark, data_dir), new_scratch_path(spark, "regimes")
    )


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded and quarantined totals per run."""
    return run_reports.load_totals(_read_chunk_readings(spark, data_dir))


def load_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's running total of loaded rows after every load attempt."""
    return run_reports.load_running_total(_read_chunk_readings(spark, data_dir))


def memory_growth_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memory usage trend for each run."""
    return run_reports.memory_growth_by_run(_read_chunk_readings(spark, data_dir))


def slow_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chunks that took more than three times their run's median duration."""
    return run_reports.slow_chunks(_read_chunk_readings(spark, data_dir))


def run_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wall-clock time, processing time and end-to-end throughput per run."""
    return run_reports.run_time_breakdown(_read_chunk_readings(spark, data_dir))


def unloaded_chunk_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunk ranges that each run quarantined or never reported."""
    return run_reports.unloaded_chunk_ranges(_read_chunk_readings(spark, data_dir))


def high_cpu_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in each run with CPU usage above 60%."""
    return run_reports.high_cpu_episodes(_read_chunk_readings(spark, data_dir))


def chunk_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task count, CPU usage and peak memory per chunk from the Spark event log."""
    return event_log.chunk_resource_usage(read_table(spark, data_dir, "task_events"))
