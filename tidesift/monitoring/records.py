"""Raw per-chunk readings emitted by loaders, and the metrics records derived from them.

A reading has ``run_id``, ``chunk_id``, ``outcome``, ``started_at``, ``ended_at``, ``rows_processed``, ``batch_size``,
``cpu_percent`` and ``memory_bytes``. Readings with the same ``run_id`` and ``chunk_id`` are exact duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tidesift.functions.times import format_timestamp, parse_timestamp, seconds_between
from tidesift.functions.units import bytes_to_mib, throughput
from tidesift.operators.cleaning import nans_to_null
from tidesift.sinks.metrics_log import MetricsLog

# Chunk outcomes: written, rejected by the target, missing a target column, or no rows with coordinates.
LOADED = "loaded"
FAILED = "failed"
MISALIGNED = "misaligned"
EMPTY = "empty"

READING_KEY = ("run_id", "chunk_id")


def deduplicate_readings(readings: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the reading key and ``columns``, dropping duplicates."""
    return readings.select(*READING_KEY, *columns).distinct()


def was_load_attempted() -> Column:
    """Return whether a write to the target was attempted for the chunk."""
    return col("outcome").isin(LOADED, FAILED)


def was_quarantined() -> Column:
    """Return whether the chunk was quarantined."""
    return col("outcome").isin(FAILED, MISALIGNED)


def rows_processed_if(condition: Column) -> Column:
    """Return ``rows_processed`` where ``condition`` is true, otherwise 0. Never null."""
    return coalesce(when(condition, col("rows_processed")), lit(0))


def rows_loaded() -> Column:
    """Return the number of rows the chunk wrote to the target. Never null."""
    return rows_processed_if(col("outcome") == LOADED)


def duration_seconds() -> Column:
    """Return the chunk's duration in seconds. Clock errors can make it zero or negative."""
    return seconds_between(col("started_at"), col("ended_at"))


def chunk_metrics(readings: DataFrame) -> DataFrame:
    """Build a metrics record for each reading whose load was attempted."""
    return nans_to_null(readings.where(was_load_attempted())).select(
        *READING_KEY,
        col("outcome").alias("status"),
        format_timestamp(col("ended_at")).alias("timestamp"),
        duration_seconds().alias("processing_time"),
        "rows_processed",
        throughput(col("rows_processed"), duration_seconds()).alias("rows_per_second"),
        col("cpu_percent").alias("cpu_usage"),
        "batch_size",
        bytes_to_mib(col("memory_bytes")).alias("memory_mb"),
        rows_loaded().alias("rows_loaded"),
    )


def record_chunk_metrics(readings: DataFrame, log: MetricsLog, load_id: str) -> int:
    """Deduplicate ``readings``, append their metrics records to the log and return the record count."""
    return log.append(chunk_metrics(readings.distinct()), load_id)


def load_progress(log: DataFrame) -> DataFrame:
    """Return each chunk in a chunked load's log with the running total of loaded rows and its batch metrics."""
    is_chunk = col("chunk_id").isNotNull()
    batch_key = ["run_id", "batch_id"]
    chunk_cols = ["chunk_id", "status", "rows_processed", "total_loaded"]
    metric_cols = ["processing_time", "rows_per_second", "cpu_usage", "memory_mb"]
    batches = log.where(~is_chunk).select(
        *batch_key, parse_timestamp(col("timestamp")).alias("ended_at"), *metric_cols
    )
    chunks = log.where(is_chunk).select(*batch_key, *chunk_cols)
    return chunks.join(batches, batch_key).select(
        "run_id", *chunk_cols, "batch_id", "ended_at", *metric_cols
    )
