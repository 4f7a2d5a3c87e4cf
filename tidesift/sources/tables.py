"""Access to the input tables used by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from tidesift.sources.parquet import scan_parquet

TABLE_NAMES = (
    "occurrences",
    "occurrence_updates",
    "catalog_columns",
    "metrics_log",
    "chunk_readings",
    "task_events",
    "failed_chunk_lines",
    "archive_delivery",
    "archive_target",
    "archive_quarantine",
)


class Tables:
    """A directory of tables, each stored as a file or subdirectory named ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def location(self, name: str) -> str:
        """Return the path of the table."""
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read all rows of the table."""
        return scan_parquet(self._spark, self.location(name))

    def deliveries(self) -> dict[str, DataFrame]:
        """Return the full dump and the update delivery, keyed by the source names used in reports."""
        return {
            "dump": self.read("occurrences"),
            "update": self.read("occurrence_updates"),
        }


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a :class:`Tables` directory."""
    return Tables(spark, data_dir).read(name)
