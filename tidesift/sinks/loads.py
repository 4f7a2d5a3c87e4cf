"""Writers for append-only directories partitioned by load."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tidesift import storage

# Standard CSV: quotes are escaped by doubling, whitespace is preserved, and nulls and empty strings are empty fields.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

Writer = Callable[[DataFrame, str], None]


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Write ``rows`` with ``write_fn`` and return the row count, computed in the same pass."""
    observation = Observation()
    write_fn(rows.observe(observation, count("*").alias("n_rows")))
    return observation.get["n_rows"]


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as Parquet files."""
    rows.write.parquet(folder)


def write_csv(rows: DataFrame, folder: str, *subfolders_by: str) -> None:
    """Write ``rows`` as CSV files with headers, partitioned by the ``subfolders_by`` columns."""
    rows.write.options(**CSV_DIALECT).partitionBy(list(subfolders_by)).csv(
        folder, header=True
    )


def publish_rows(
    rows: DataFrame,
    folder: str,
    write_fn: Writer = write_parquet,
    keep_empty: bool = False,
) -> int:
    """Publish ``rows`` to a new directory and return the row count. Empty output is discarded unless ``keep_empty``."""
    n_rows = 0

    def write_to_staging(staging_dir: str) -> bool:
        nonlocal n_rows
        n_rows = write_and_count(
            rows, lambda observed_df: write_fn(observed_df, staging_dir)
        )
        return keep_empty or n_rows > 0

    storage.publish(rows.sparkSession, folder, write_to_staging)
    return n_rows


class LoadPartitionedFolder:
    """A directory with one ``load=<id>`` partition per non-empty load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def has(self, load_id: str) -> bool:
        """Return whether the partition for ``load_id`` exists."""
        return storage.exists(self.spark, self._location(load_id))

    def _location(self, load_id: str) -> str:
        return f"{self.folder}/load={load_id}"

    def _add(self, rows: DataFrame, load_id: str, write_fn: Writer) -> int:
        """Write ``rows`` with ``write_fn`` unless the load is empty or already exists, and return the row count."""
        if self.has(load_id):
            return rows.count()
        return publish_rows(rows, self._location(load_id), write_fn)
