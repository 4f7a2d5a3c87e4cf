"""Metrics log sink: one CSV row per chunk and per batch that reached the load step.

The chunks of a batch are written in parallel, so performance can only be measured per batch. Batch rows have a null
``chunk_id``, and chunk rows leave the measured fields empty.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidesift import storage
from tidesift.operators.alignment import conform_to_schema
from tidesift.operators.literals import empty_df
from tidesift.sinks.loads import CSV_DIALECT, LoadPartitionedFolder, write_csv
from tidesift.sources.metrics_log import LOGGED_FIELDS

LOG_SCHEMA = StructType(
    [
        *LOGGED_FIELDS,
        StructField("run_id", LongType()),
        StructField("chunk_id", LongType()),
        StructField("status", StringType()),
        StructField("rows_loaded", LongType()),
        StructField("batch_id", LongType()),
        StructField("total_loaded", LongType()),
    ]
)


class MetricsLog(LoadPartitionedFolder):
    """A log with the seven standard fields, followed by run, chunk and batch IDs, status and loaded row counts."""

    def append(self, metrics_df: DataFrame, load_id: str) -> int:
        """Write metrics as CSV with a header unless the load is empty or already logged, and return the row count."""
        log_df = conform_to_schema(metrics_df, LOG_SCHEMA).sortWithinPartitions(
            "run_id", asc_nulls_last("chunk_id")
        )
        return self._add(log_df, load_id, write_csv)

    def read(self) -> DataFrame:
        """Read all log rows using ``LOG_SCHEMA``."""
        if not storage.exists(self.spark, self.folder):
            return empty_df(self.spark, LOG_SCHEMA)
        reader = self.spark.read.options(**CSV_DIALECT)
        return reader.csv(
            self.folder, LOG_SCHEMA, header=True, recursiveFileLookup=True
        )
