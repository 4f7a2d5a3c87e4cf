"""Reports on load runs, built from deduplicated chunk readings. A run does not need to fit in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    regr_slope,
    when,
)

from tidesift.functions.missing import is_finite
from tidesift.functions.times import MICROS_PER_SECOND, micros_between, seconds_between
from tidesift.functions.units import bytes_to_mib, throughput
from tidesift.monitoring.records import (
    EMPTY,
    FAILED,
    LOADED,
    MISALIGNED,
    READING_KEY,
    was_load_attempted,
    rows_loaded,
    rows_processed_if,
    was_quarantined,
    deduplicate_readings,
)
from tidesift.operators.group_windows import with_group_lag, with_group_running_sum
from tidesift.operators.joins import LookupTable
from tidesift.operators.medians import exact_medians
from tidesift.scratch import checkpoint

HIGH_CPU_PERCENT = 60
SLOW_FACTOR = 3


def _duration_micros() -> Column:
    return micros_between(col("started_at"), col("ended_at"))


def load_totals(readings: DataFrame) -> DataFrame:
    """Count chunks by outcome, loaded rows and quarantined rows for each run."""
    return (
        deduplicate_readings(readings, "outcome", "rows_processed")
        .groupBy("run_id")
        .agg(
            count("*").alias("n_chunks"),
            *(
                count_if(col("outcome") == outcome).alias(f"n_{outcome}")
                for outcome in (LOADED, FAILED, MISALIGNED, EMPTY)
            ),
            F.sum(rows_loaded()).alias("rows_loaded"),
            F.sum(rows_processed_if(was_quarantined())).alias("rows_quarantined"),
        )
    )


def load_running_total(readings: DataFrame) -> DataFrame:
    """Compute each run's running total of loaded rows after every load attempt. Failed chunks contribute 0."""
    attempts = deduplicate_readings(
        readings.where(was_load_attempted()), "outcome", "rows_processed"
    )
    return with_group_running_sum(attempts, *READING_KEY, "total_so_far", rows_loaded())


def memory_growth_by_run(readings: DataFrame) -> DataFrame:
    """Compute first, last and peak memory usage per run, plus the least-squares growth per chunk to detect leaks."""
    memory = bytes_to_mib(col("memory_bytes"))
    return (
        deduplicate_readings(
            readings.where(col("memory_bytes").isNotNull()), "memory_bytes"
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("n_readings"),
            min_by(memory, "chunk_id").alias("first_mb"),
            max_by(memory, "chunk_id").alias("last_mb"),
            F.max(memory).alias("peak_mb"),
            regr_slope(memory, "chunk_id").alias("mb_per_chunk"),
        )
    )


def slow_chunks(readings: DataFrame, factor: float = SLOW_FACTOR) -> DataFrame:
    """Return load attempts that took more than ``factor`` times their run's exact median duration."""
    timed = readings.where(was_load_attempted() & (col("ended_at") > col("started_at")))
    attempts = checkpoint(
        deduplicate_readings(
            timed, _duration_micros().alias("micros"), "rows_processed"
        )
    )
    medians = exact_medians(attempts, "run_id", "micros", spread_by="chunk_id")
    return (
        LookupTable(medians, ["run_id"])
        .join(attempts, "inner", spread_by="chunk_id")
        .where(col("micros") > factor * col("median"))
        .select(
            *READING_KEY,
            (col("micros") / MICROS_PER_SECOND).alias("seconds"),
            (col("median") / MICROS_PER_SECOND).alias("median_seconds"),
            "rows_processed",
        )
    )


def run_time_breakdown(readings: DataFrame) -> DataFrame:
    """Compute wall-clock time, processing time, longest gap between chunks and end-to-end throughput per run."""
    timed = deduplicate_readings(
        readings.where(col("ended_at") >= col("started_at")),
        "started_at",
        "ended_at",
        rows_loaded().alias("rows"),
    )
    return (
        with_group_lag(timed, *READING_KEY, "previous_end", col("ended_at"))
        .groupBy("run_id")
        .agg(
            seconds_between(F.min("started_at"), F.max("ended_at")).alias(
                "wall_seconds"
            ),
            (F.sum(_duration_micros()) / MICROS_PER_SECOND).alias("timed_seconds"),
            F.max(seconds_between(col("previous_end"), col("started_at"))).alias(
                "longest_gap_seconds"
            ),
            F.sum("rows").alias("rows_loaded"),
        )
        .withColumn(
            "end_to_end_rate", throughput(col("rows_loaded"), col("wall_seconds"))
        )
    )


def unloaded_chunk_ranges(readings: DataFrame) -> DataFrame:
    """Return each run's maximal contiguous ranges of ``quarantined`` or ``unknown`` chunk IDs to reload.

    Unreported chunks are inferred from the gaps between reported ones, so their IDs are never enumerated.
    """
    state = when(was_quarantined(), "quarantined").when(
        col("outcome").isin(LOADED, EMPTY), "done"
    )
    chunks = readings.where(col("chunk_id") >= 0).select(
        *READING_KEY, state.alias("state")
    )

    # Gaps and islands: chunk_id minus the running count is constant within a range of consecutive IDs.
    quarantined_chunks = chunks.where(col("state") == "quarantined").distinct()
    quarantined = (
        with_group_running_sum(quarantined_chunks, *READING_KEY, "so_far", lit(1))
        .groupBy("run_id", "state", col("chunk_id") - col("so_far"))
        .agg(
            F.min("chunk_id").alias("first_chunk_id"),
            F.max("chunk_id").alias("last_chunk_id"),
        )
        .select("run_id", "first_chunk_id", "last_chunk_id", "state")
    )

    end_sentinels = chunks.groupBy("run_id").agg(
        (F.max("chunk_id") + 1).alias("chunk_id")
    )
    gap_boundaries = deduplicate_readings(chunks.where(col("state").isNotNull())).union(
        end_sentinels
    )
    unknown = (
        with_group_lag(gap_boundaries, *READING_KEY, "previous", col("chunk_id"))
        .select(
            "run_id",
            coalesce(col("previous") + 1, lit(0)).alias("first_chunk_id"),
            (col("chunk_id") - 1).alias("last_chunk_id"),
            lit("unknown").alias("state"),
        )
        .where(col("first_chunk_id") <= col("last_chunk_id"))
    )
    return quarantined.union(unknown).withColumn(
        "n_chunks", col("last_chunk_id") - col("first_chunk_id") + 1
    )


def high_cpu_episodes(
    readings: DataFrame, threshold: float = HIGH_CPU_PERCENT
) -> DataFrame:
    """Find each run's episodes of CPU usage strictly above ``threshold``. Missing values do not end an episode."""
    measured = deduplicate_readings(
        readings.where(is_finite(col("cpu_percent"))),
        "cpu_percent",
        "started_at",
        "ended_at",
    )
    is_high = col("cpu_percent") > threshold
    return (
        with_group_running_sum(
            measured, *READING_KEY, "calm_so_far", (~is_high).cast("int")
        )
        .where(is_high)
        .groupBy("run_id", "calm_so_far")
        .agg(
            F.min("chunk_id").alias("first_chunk_id"),
            F.max("chunk_id").alias("last_chunk_id"),
            count("*").alias("n_readings"),
            F.max("cpu_percent").alias("peak_cpu"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
        .drop("calm_so_far")
    )
