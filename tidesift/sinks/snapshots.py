"""Snapshot storage for small, periodically refreshed results."""

from pyspark.sql import DataFrame

from tidesift import storage
from tidesift.sinks.loads import LoadPartitionedFolder, write_parquet


class SnapshotStore(LoadPartitionedFolder):
    """Versioned snapshots of a table. Readers never see a partial snapshot."""

    def publish(self, df: DataFrame, version: int) -> None:
        """Write a snapshot unless ``version`` already exists."""
        self._add(df, f"{version:012d}", write_parquet)

    def latest(self) -> DataFrame:
        """Read the snapshot with the highest version."""
        if not (
            snapshot_dirs := storage.list_directories(self.spark, self._location("*"))
        ):
            raise ValueError(f"Nothing has been published in {self.folder} yet.")
        return self.spark.read.parquet(snapshot_dirs[-1])
