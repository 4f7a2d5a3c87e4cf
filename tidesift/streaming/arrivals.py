"""A rate-limited streaming source for files in a landing directory."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidesift.plans.progress import RunProgress
from tidesift.session import temporary_setting


@dataclass(frozen=True)
class Arrivals:
    """A landing directory and the settings for reading it as a stream.

    Attributes:
        folder: The landing directory. Files must be fully written before they are moved into it.
        schema: The declared schema of the input files.
        checkpoint: The checkpoint directory, which tracks processed files. Must be unique to each job.
        max_files: The maximum number of files per micro-batch.
        max_bytes: The maximum number of bytes per micro-batch. Mutually exclusive with ``max_files``. A file that
            exceeds the limit is still processed, in its own batch.
        pause_seconds: The minimum delay between micro-batches.
        keep_running: Whether to wait for new files. By default the stream stops once all available files are processed.
        state_partitions: The number of state store partitions, which is fixed for the lifetime of the checkpoint.
            Defaults to the session's number of shuffle partitions.
    """

    folder: str
    schema: StructType
    checkpoint: str
    max_files: int | None = None
    max_bytes: int | None = None
    pause_seconds: float = 0.0
    keep_running: bool = False
    state_partitions: int | None = None

    def __post_init__(self):
        if self.max_files and self.max_bytes:
            raise ValueError("Limit a batch by max_files or by max_bytes, not by both.")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the landing directory as a streaming DataFrame."""
        limits = {
            "maxFilesPerTrigger": self.max_files,
            "maxBytesPerTrigger": self.max_bytes,
        }
        reader = spark.readStream.schema(self.schema).options(
            **{key: limit for key, limit in limits.items() if limit}
        )
        # By default Spark ignores files more than a week older than the newest one, which could skip late deliveries.
        return reader.option("maxFileAge", "36500d").parquet(
            self.folder, pathGlobFilter="*.parquet"
        )

    def run_id(self, spark: SparkSession) -> int:
        """Return a run ID that is stable for the checkpoint's lifetime, so a replayed batch keeps its output name."""
        return RunProgress(spark, f"{self.checkpoint}/run").run_id()

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start passing each micro-batch and its ID to ``write_batch``. The last batch may replay after a crash."""
        next_batch_at = 0.0

        def write_batch_throttled(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal next_batch_at
            time.sleep(max(0.0, next_batch_at - time.monotonic()))
            write_batch(batch_df, batch_id)
            next_batch_at = time.monotonic() + self.pause_seconds

        writer = stream_df.writeStream.foreachBatch(write_batch_throttled).outputMode(
            mode
        )
        if not self.keep_running:
            writer = writer.trigger(availableNow=True)
        with temporary_setting(
            stream_df.sparkSession,
            "spark.sql.shuffle.partitions",
            self.state_partitions,
        ):
            return writer.start(checkpointLocation=f"{self.checkpoint}/stream")
