"""Build the performance chart data from a metrics log containing ``seq`` and the seven logged fields."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tidesift import storage
from tidesift.concurrency import run_concurrently
from tidesift.functions.missing import is_positive
from tidesift.functions.times import epoch_micros, parse_timestamp
from tidesift.functions.units import percent_label
from tidesift.operators.cleaning import nans_to_null
from tidesift.operators.ordering import (
    with_position,
    with_rolling_mean,
    with_running_sums,
    with_segment,
)
from tidesift.scratch import checkpoint
from tidesift.sources.metrics_log import scan_metrics_log

SMOOTHING_BATCHES = 10
STRICT_SMOOTHING_BATCHES = 5
CPU_OUTLIER_PERCENT = 40

_TIME_ORDER = ("_time_key", "seq")
_NULLS_LAST_TIME_KEY = 2**63 - 1


def with_logged_at(log: DataFrame) -> DataFrame:
    """Add ``logged_at``: the parsed timestamp, or null if it cannot be parsed."""
    return log.withColumn("logged_at", parse_timestamp(col("timestamp")))


def filter_positive_throughput(log: DataFrame) -> DataFrame:
    """Return the rows with positive throughput."""
    return log.where(is_positive(col("rows_per_second")))


def get_chart_rows(log: DataFrame) -> DataFrame:
    """Return the rows to plot: those with positive throughput, with NaN replaced by null."""
    return nans_to_null(filter_positive_throughput(log))


def filter_complete_metrics(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null or NaN."""
    return log.dropna(subset=list(columns))


def filter_cpu_outliers(
    log: DataFrame, threshold: float = CPU_OUTLIER_PERCENT
) -> DataFrame:
    """Return the rows with CPU usage strictly above ``threshold`` percent."""
    return filter_complete_metrics(log, ["cpu_usage"]).where(
        col("cpu_usage") > threshold
    )


def sort_by_time(log: DataFrame) -> DataFrame:
    """Add ``logged_at`` and sort by it, with nulls last and ties broken by ``seq``."""
    return with_logged_at(log).orderBy(col("logged_at").asc_nulls_last(), "seq")


def _with_time_key(log: DataFrame) -> DataFrame:
    time_key = coalesce(epoch_micros(col("logged_at")), lit(_NULLS_LAST_TIME_KEY))
    return with_logged_at(log).withColumn("_time_key", time_key)


def with_batch_number(log: DataFrame) -> DataFrame:
    """Add ``logged_at`` and ``batch_number``, the zero-based row number in :func:`sort_by_time` order."""
    return with_position(_with_time_key(log), _TIME_ORDER, "batch_number").drop(
        "_time_key"
    )


def performance_series(log: DataFrame, smoothing: int = SMOOTHING_BATCHES) -> DataFrame:
    """Return the rows with positive throughput, numbered and sorted by time, with a trailing mean of throughput.

    Rows are numbered before filtering, so dropped rows leave gaps in ``batch_number`` but do not affect the mean.
    """
    numbered = with_running_sums(
        with_segment(_with_time_key(log), _TIME_ORDER),
        _TIME_ORDER,
        lines_so_far=lit(1),
        kept_so_far=when(is_positive(col("rows_per_second")), 1).otherwise(0),
    )
    smoothed = with_rolling_mean(
        get_chart_rows(numbered),
        "rows_per_second",
        "kept_so_far",
        "smoothed_throughput",
        smoothing,
        in_order=True,
    )
    return smoothed.select(
        "seq",
        (col("lines_so_far") - 1).alias("batch_number"),
        "logged_at",
        "rows_per_second",
        "smoothed_throughput",
        "cpu_usage",
        "memory_mb",
        "processing_time",
    )


def throughput_report(series: DataFrame) -> DataFrame:
    """Select raw and smoothed throughput over time from a :func:`performance_series`."""
    return series.select(
        "batch_number", "logged_at", "rows_per_second", "smoothed_throughput"
    )


def cpu_throughput_report(series: DataFrame) -> DataFrame:
    """Select CPU usage versus throughput."""
    return series.select("seq", "cpu_usage", "rows_per_second")


def memory_report(series: DataFrame) -> DataFrame:
    """Select memory usage over time."""
    return series.select("seq", "logged_at", "memory_mb")


def batch_time_report(series: DataFrame) -> DataFrame:
    """Select processing time by batch number."""
    return series.select("batch_number", "processing_time")


def write_chart_series(log: DataFrame, output_folder: str) -> DataFrame:
    """Write the four time-ordered chart datasets to new subfolders of ``output_folder`` and return the source series.

    Nothing is written if the log is empty.
    """
    if log.isEmpty():
        return performance_series(log)
    series = checkpoint(performance_series(log))
    write_tasks = [
        partial(
            storage.write_table, report(series), f"{output_folder}/{report.__name__}"
        )
        for report in (
            throughput_report,
            cpu_throughput_report,
            memory_report,
            batch_time_report,
        )
    ]
    run_concurrently(log.sparkSession, *write_tasks)
    return series


def write_performance_reports(
    spark: SparkSession, log_path: str, output_folder: str
) -> DataFrame:
    """Run :func:`write_chart_series` on the log at ``log_path``. Raise ``ValueError`` if it does not exist."""
    return write_chart_series(scan_metrics_log(spark, log_path), output_folder)


def throughput_strict_report(
    log: DataFrame, smoothing: int = STRICT_SMOOTHING_BATCHES
) -> DataFrame:
    """Return throughput in log order with a ``smoothing``-row rolling mean that is null until the window is full."""
    valid_rows = filter_complete_metrics(
        with_logged_at(filter_positive_throughput(log)), ["logged_at"]
    )
    numbered = with_position(valid_rows, ["seq"], "position")
    smoothed = with_rolling_mean(
        numbered,
        "rows_per_second",
        "position",
        "smoothed",
        smoothing,
        min_rows=smoothing,
    )
    return smoothed.select("seq", "logged_at", "rows_per_second", "smoothed")


def cpu_outlier_report(
    log: DataFrame, threshold: float = CPU_OUTLIER_PERCENT
) -> DataFrame:
    """Return CPU usage versus throughput, labelling points with usage strictly above ``threshold`` percent."""
    points = cpu_throughput_report(
        filter_complete_metrics(filter_positive_throughput(log), ["cpu_usage"])
    )
    is_outlier = col("cpu_usage") > threshold
    label = when(is_outlier, percent_label(col("cpu_usage")))
    return points.withColumns({"is_outlier": is_outlier, "label": label})
