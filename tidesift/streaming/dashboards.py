"""Live dashboards for all loaders, computed from their chunk readings.

Readings can be duplicated and arrive arbitrarily late, so deduplication uses no watermark. The keys of processed
readings stay in Spark's state store indefinitely, evenly partitioned by run and chunk.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tidesift.functions.missing import finite_or_null
from tidesift.functions.units import bytes_to_mib, throughput
from tidesift.monitoring.charts import SMOOTHING_BATCHES
from tidesift.monitoring.records import (
    FAILED,
    READING_KEY,
    duration_seconds,
    was_load_attempted,
    rows_loaded,
)
from tidesift.scratch import checkpoint
from tidesift.sinks.keyed_table import KeyedTable
from tidesift.streaming.arrivals import Arrivals

WINDOW_SECONDS = 300

_AS_OF_BATCH_COLUMN = "as_of_batch"


class ThroughputWindows:
    """Throughput, failure, CPU and memory metrics per tumbling window of chunk end time, updated by late readings."""

    def __init__(
        self, spark: SparkSession, output_dir: str, window_seconds: int = WINDOW_SECONDS
    ):
        self._table = KeyedTable(
            spark, output_dir, ["window_start"], [_AS_OF_BATCH_COLUMN]
        )
        self._window_seconds = window_seconds

    def follow(self, file_source: Arrivals) -> StreamingQuery:
        """Start a query that upserts the windows updated by each micro-batch of readings."""
        windows_df = (
            file_source.read(self._table.spark)
            .where(was_load_attempted() & col("ended_at").isNotNull())
            .dropDuplicates(list(READING_KEY))
            .groupBy(
                window("ended_at", f"{self._window_seconds} seconds")["start"].alias(
                    "window_start"
                )
            )
            .agg(
                count("*").alias("n_chunks"),
                count_if(col("outcome") == FAILED).alias("n_failed"),
                F.sum(rows_loaded()).alias("rows_loaded"),
                (F.sum(rows_loaded()) / self._window_seconds).alias("rows_per_second"),
                avg(finite_or_null(col("cpu_percent"))).alias("mean_cpu"),
                bytes_to_mib(F.max("memory_bytes")).alias("peak_memory_mb"),
            )
        )
        return file_source.start(windows_df, self._publish, mode="update")

    def read(self) -> DataFrame:
        """Return the current metrics for every window."""
        return self._table.read().drop(_AS_OF_BATCH_COLUMN)

    def _publish(self, updates_df: DataFrame, batch_id: int) -> None:
        self._table.merge(
            updates_df.withColumn(_AS_OF_BATCH_COLUMN, lit(batch_id).cast("bigint"))
        )


class RunProgress:
    """Per-run status: the last chunk, the total rows loaded and the mean throughput of the latest chunks.

    A run's status has a fixed size, and each micro-batch is pre-aggregated before it is merged with the stored
    statuses. This avoids the skew that state keyed by run would cause when one run produces most of the readings.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, smoothing: int = SMOOTHING_BATCHES
    ):
        self._table = KeyedTable(spark, output_dir, ["run_id"], [_AS_OF_BATCH_COLUMN])
        self._smoothing = smoothing

    def follow(self, file_source: Arrivals) -> StreamingQuery:
        """Start a query that upserts the status of the runs in each micro-batch of readings."""
        return file_source.start(
            file_source.read(self._table.spark).dropDuplicates(list(READING_KEY)),
            self._publish,
        )

    def read(self) -> DataFrame:
        """Return the current status of every run."""
        rate_sum = aggregate(
            "latest_rates", lit(0.0), lambda acc, reading: acc + reading["rate"]
        )
        return self._table.read().select(
            "run_id",
            col("last.chunk_id").alias("last_chunk_id"),
            col("last.outcome").alias("last_outcome"),
            "rows_loaded",
            try_divide(rate_sum, size("latest_rates")).alias("smoothed_throughput"),
        )

    def _publish(self, readings_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of readings into the stored run statuses.

        A replayed batch is double-counted here, but the merge ignores the result because its batch ID is not greater
        than the stored one.
        """
        statuses_df = self._statuses(checkpoint(readings_df))
        if self._table.exists():
            existing_df = (
                self._table.read()
                .drop(_AS_OF_BATCH_COLUMN)
                .join(statuses_df, "run_id", "left_semi")
            )
            statuses_df = statuses_df.unionByName(existing_df)
        latest_rates = sort_array(flatten(collect_list("latest_rates")), asc=False)
        updates_df = statuses_df.groupBy("run_id").agg(
            F.max("last").alias("last"),
            F.sum("rows_loaded").alias("rows_loaded"),
            F.slice(latest_rates, 1, self._smoothing).alias("latest_rates"),
        )
        self._table.merge(
            updates_df.withColumn(_AS_OF_BATCH_COLUMN, lit(batch_id).cast("bigint"))
        )

    def _statuses(self, readings_df: DataFrame) -> DataFrame:
        """Return partial aggregates for each run: one row of totals, plus one row for each of its latest rates."""
        totals_df = readings_df.groupBy("run_id").agg(
            F.max(struct("chunk_id", "outcome")).alias("last"),
            F.sum(rows_loaded()).alias("rows_loaded"),
        )
        latest_rates_df = (
            readings_df.where(was_load_attempted() & (_chunk_throughput() > 0))
            .withColumn(
                "recency",
                row_number().over(
                    Window.partitionBy("run_id").orderBy(desc("chunk_id"))
                ),
            )
            .where(col("recency") <= self._smoothing)
            .select(
                "run_id",
                array(struct("chunk_id", _chunk_throughput().alias("rate"))).alias(
                    "latest_rates"
                ),
            )
        )
        return totals_df.unionByName(latest_rates_df, allowMissingColumns=True)


def _chunk_throughput() -> Column:
    return throughput(col("rows_processed"), duration_seconds())
