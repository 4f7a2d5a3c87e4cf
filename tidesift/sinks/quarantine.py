"""Quarantine sink: rejected records as human-readable CSV, one record per line.

Files are partitioned by load, column layout, UTC write time and, if present, chunk:
``load=<id>/layout=<header hash>/saved=<yyyyMMdd_HHmmss>/failed_chunk=<id>/part-*.csv``.
"""

import hashlib
import time
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tidesift import storage
from tidesift.functions.csv_lines import extract_csv_fields
from tidesift.operators.alignment import conform_to_schema
from tidesift.operators.chunks import CHUNK_ID
from tidesift.operators.cleaning import to_delimited_values
from tidesift.operators.literals import empty_df
from tidesift.sinks.loads import LoadPartitionedFolder, write_csv

SAVED_AT = "saved_at"
CHUNK_FOLDER = "failed_chunk"


class Quarantine(LoadPartitionedFolder):
    """Stores rejected rows as CSV files with headers. The schema may vary between loads."""

    _HEADER_FILE = "_header.json"

    def append(self, rejected_df: DataFrame, load_id: str, gather: bool = True) -> int:
        """Write sanitized rows with a ``saved_at`` timestamp unless the load already exists, and return the row count.

        Binary values are decoded, NUL characters removed, NaN and empty strings stored as null, and nested values
        serialized as JSON. Rows with a ``chunk_id`` are written to one file per chunk. Individually rejected rows are
        sparse and spread across all tasks, so ``gather`` rebalances them first to avoid small files.
        """
        partition_columns = (
            {CHUNK_FOLDER: col(CHUNK_ID)} if CHUNK_ID in rejected_df.columns else {}
        )
        if partition_columns:
            rejected_df = rejected_df.repartition(CHUNK_ID)
        elif gather:
            rejected_df = rejected_df.hint("rebalance")
        saved_at = time.strftime("%Y%m%d_%H%M%S", time.gmtime())
        output_df = to_delimited_values(rejected_df).withColumn(SAVED_AT, lit(saved_at))

        def write_to_staging(observed_df: DataFrame, staging_dir: str) -> None:
            layout_dir = f"{staging_dir}/layout={hashlib.sha256(repr(output_df.columns).encode()).hexdigest()[:16]}"
            write_csv(
                observed_df.withColumns(partition_columns),
                f"{layout_dir}/saved={saved_at}",
                *partition_columns,
            )
            storage.write_json(
                self.spark, f"{layout_dir}/{self._HEADER_FILE}", output_df.columns
            )

        return self._add(output_df, load_id, write_to_staging)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all quarantined rows using ``schema``. Columns missing from a load are filled with null."""
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        dirs_by_layout = defaultdict(list)
        for layout_dir in storage.list_directories(
            self.spark, f"{self._location('*')}/layout=*"
        ):
            dirs_by_layout[layout_dir.rpartition("=")[2]].append(layout_dir)
        dfs = [
            conform_to_schema(self._read_text(dirs, read_schema), read_schema)
            for dirs in dirs_by_layout.values()
        ]
        return reduce(DataFrame.union, dfs or [empty_df(self.spark, read_schema)])

    def _read_text(self, layout_dirs: list[str], schema: StructType) -> DataFrame:
        """Parse CSV lines strictly: Spark's reader merges a quotes-only field with a next one starting with a comma."""
        header = storage.read_json(self.spark, f"{layout_dirs[0]}/{self._HEADER_FILE}")
        raw_df = self.spark.read.text(
            layout_dirs, lineSep="\n", recursiveFileLookup=True
        )
        data_df = raw_df.where(~col("value").endswith(SAVED_AT))
        return extract_csv_fields(
            data_df,
            len(header),
            {name: header.index(name) for name in schema.names if name in header},
        )
