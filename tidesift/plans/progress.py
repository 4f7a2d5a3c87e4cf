"""Persist a run's progress so that it can resume after a restart."""

import time
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidesift import storage


class RunProgress:
    """Stores the results of a run's completed steps in a run-specific directory."""

    def __init__(self, spark: SparkSession, progress_dir: str):
        self._spark = spark
        self._folder = str(progress_dir).rstrip("/")

    def run_id(self) -> int:
        """Return the run ID: the time the run first started, in epoch microseconds."""
        return self.once("run-id", lambda: time.time_ns() // 1000)

    def is_done(self, step: str) -> bool:
        """Return whether :meth:`once` has completed the step."""
        return storage.exists(self._spark, f"{self._folder}/{step}.json")

    def once(self, step: str, compute: Callable[[], Any]) -> Any:
        """Return the step's saved JSON result, calling ``compute`` only if the step has not already completed."""
        if not self.is_done(step):
            storage.write_json(self._spark, f"{self._folder}/{step}.json", compute())
        return self.result(step)

    def result(self, step: str) -> Any:
        """Read the saved result of a step completed by :meth:`once`."""
        return storage.read_json(self._spark, f"{self._folder}/{step}.json")

    def table_once(self, step: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Like :meth:`once`, but for a DataFrame result, which is saved as Parquet."""
        path = f"{self._folder}/{step}"
        if storage.exists(self._spark, path):
            return self._spark.read.parquet(path)
        return storage.write_table(compute(), path)
