"""Summaries and data quality checks for a metrics log (``seq`` plus the seven logged fields), without deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    percentile_approx,
    stddev_pop,
    struct,
    try_divide,
    when,
    window,
)

from tidesift.functions.missing import finite_or_null, is_finite
from tidesift.functions.times import MICROS_PER_SECOND, epoch_micros
from tidesift.functions.units import throughput
from tidesift.monitoring.charts import (
    filter_complete_metrics,
    filter_positive_throughput,
    with_logged_at,
)
from tidesift.operators.medians import exact_medians
from tidesift.operators.ordering import with_lag, with_running_sums, with_segment
from tidesift.sources.metrics_log import LOGGED_FIELDS, NUMERIC_FIELDS

RUN_GAP_SECONDS = 300
RATE_TOLERANCE = 1e-6
PERCENTILE_METRICS = ("processing_time", "rows_per_second", "cpu_usage", "memory_mb")


def _filter_finite_throughput(log: DataFrame) -> DataFrame:
    return filter_positive_throughput(log).where(is_finite(col("rows_per_second")))


def _finite_double(name: str) -> Column:
    return finite_or_null(col(name).cast("double"))


def _total_rows() -> Column:
    return coalesce(F.sum("rows_processed"), lit(0)).alias("rows_processed")


def summarise_runs(log: DataFrame, gap_seconds: float = RUN_GAP_SECONDS) -> DataFrame:
    """Sessionise a log that has no run IDs and summarise each run.

    In ``seq`` order, a new run starts when consecutive timestamps differ by more than ``gap_seconds`` in either
    direction. Rows without a valid timestamp are ignored.
    """
    timed = filter_complete_metrics(with_logged_at(log), ["logged_at"]).withColumn(
        "micros", epoch_micros(col("logged_at"))
    )
    lagged = with_lag(
        with_segment(timed, ["seq"]), ["seq"], "previous_micros", col("micros")
    )
    is_new_run = (
        F.abs(col("micros") - col("previous_micros")) > gap_seconds * MICROS_PER_SECOND
    )
    return (
        with_running_sums(lagged, ["seq"], run_number=when(is_new_run, 1).otherwise(0))
        .groupBy("run_number")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("n_batches"),
            F.min("logged_at").alias("first_time"),
            F.max("logged_at").alias("last_time"),
            _total_rows(),
        )
    )


def metrics_log_audit(log: DataFrame) -> DataFrame:
    """Return one row per ``seq`` and ``problem``: ``bad_time``, ``missing_value``, ``wrong_rate`` or ``repeated``."""
    expected_rate = throughput(col("rows_processed"), _finite_double("processing_time"))
    is_wrong_rate = F.abs(
        _finite_double("rows_per_second") - expected_rate
    ) > RATE_TOLERANCE * F.abs(expected_rate)
    problems = array(
        when(col("logged_at").isNull(), "bad_time"),
        when(
            greatest(*(_finite_double(name).isNull() for name in NUMERIC_FIELDS)),
            "missing_value",
        ),
        when(col("rows_processed").isNotNull() & is_wrong_rate, "wrong_rate"),
    )
    row_problems = (
        with_logged_at(log).select("seq", explode(problems).alias("problem")).dropna()
    )

    # Join on the unique seq rather than the logged fields to avoid skew from heavily duplicated rows.
    first_seen = (
        log.groupBy(*LOGGED_FIELDS.names).agg(F.min("seq").alias("seq")).select("seq")
    )
    return row_problems.union(
        log.join(first_seen, "seq", "left_anti").select("seq", lit("repeated"))
    )


def metrics_hourly_series(log: DataFrame) -> DataFrame:
    """Aggregate metrics by clock hour, including the extremes that a mean alone would hide."""
    return (
        with_logged_at(_filter_finite_throughput(log))
        .groupBy(window("logged_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("n_batches"),
            _total_rows(),
            F.min("rows_per_second").alias("min_rate"),
            avg("rows_per_second").alias("mean_rate"),
            F.max("rows_per_second").alias("max_rate"),
            avg(_finite_double("cpu_usage")).alias("mean_cpu"),
            F.max(_finite_double("memory_mb")).alias("max_memory_mb"),
            F.max(_finite_double("processing_time")).alias("max_processing_time"),
        )
    )


def cpu_throughput_bands(log: DataFrame) -> DataFrame:
    """Compute mean and exact median throughput per 10% CPU usage band. ``is_best`` flags the highest median."""
    banded = (
        _filter_finite_throughput(log)
        .where(col("cpu_usage").between(0, 100))
        .withColumn(
            "cpu_band", expr("CAST(least(floor(cpu_usage) DIV 10, 9) * 10 AS INT)")
        )
    )
    means = banded.groupBy("cpu_band").agg(
        count("*").alias("n_batches"), avg("rows_per_second").alias("mean_rate")
    )
    medians = exact_medians(banded, "cpu_band", "rows_per_second", spread_by="seq")
    summary = means.join(
        medians.withColumnRenamed("median", "median_rate"), "cpu_band"
    ).agg(
        collect_list(struct("*")).alias("bands"),
        min_by("cpu_band", struct(-col("median_rate"), "cpu_band")).alias("best"),
    )
    bands = summary.select(inline("bands"), "best")
    return bands.withColumn("is_best", col("cpu_band") == col("best")).drop("best")


def batch_size_comparison(log: DataFrame) -> DataFrame:
    """Compute overall throughput, memory usage and CPU-throughput correlation per configured batch size."""
    cpu = _finite_double("cpu_usage")
    rate = when(cpu.isNotNull(), col("rows_per_second"))
    both_vary = (F.min(cpu) < F.max(cpu)) & (F.min(rate) < F.max(rate))
    correlation = try_divide(covar_pop(cpu, rate), stddev_pop(cpu) * stddev_pop(rate))
    return (
        _filter_finite_throughput(log)
        .where(
            (_finite_double("processing_time") > 0) & col("rows_processed").isNotNull()
        )
        .groupBy("batch_size")
        .agg(
            count("*").alias("n_batches"),
            (F.sum(_finite_double("rows_processed")) / F.sum("processing_time")).alias(
                "overall_rate"
            ),
            avg(_finite_double("memory_mb")).alias("mean_memory_mb"),
            F.max(_finite_double("memory_mb")).alias("max_memory_mb"),
            when(both_vary, correlation).alias("cpu_rate_correlation"),
        )
    )


def approx_metric_percentiles(log: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate p50, p95 and p99 per metric and batch size, with a relative rank error of at most 1/``accuracy``."""
    values = filter_positive_throughput(log).unpivot(
        "batch_size", list(PERCENTILE_METRICS), "metric", "value"
    )
    return (
        values.where(is_finite(col("value")))
        .groupBy("batch_size", "metric")
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "batch_size",
            "metric",
            "n_values",
            "at[0] AS p50",
            "at[1] AS p95",
            "at[2] AS p99",
        )
    )
