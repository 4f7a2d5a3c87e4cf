"""Target tables backed by Parquet directories or the Spark catalog. See :mod:`tidesift.sinks.jdbc` for databases."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidesift import storage
from tidesift.functions.expressions import text_literal
from tidesift.operators.alignment import align_schema
from tidesift.operators.literals import empty_df
from tidesift.sinks.loads import LoadPartitionedFolder, write_and_count, write_parquet


class Target(Protocol):
    """An append-only target table whose schema is fixed at creation.

    ``max_rows`` is the recommended maximum number of rows per load, or ``None`` for no limit.
    """

    max_rows: int | None

    def exists(self) -> bool:
        """Return whether the table exists."""

    def create(self, schema: StructType) -> None:
        """Create an empty table. An existing table and its rows are left untouched."""

    def schema(self) -> StructType:
        """The columns in order, with their limits; none if the table does not exist."""

    def has(self, load_id: str) -> bool:
        """Return whether the load has been appended."""

    def append(self, df: DataFrame, load_id: str) -> int:
        """Append ``df`` atomically and durably unless the load already exists, and return the row count."""

    def read(self) -> DataFrame:
        """Read all rows of the table."""


class ParquetTarget(LoadPartitionedFolder):
    """A :class:`Target` backed by a Parquet directory. External readers see the load ID as a partition column."""

    max_rows = None

    _EMPTY_LOAD = "created"
    _SCHEMA_FILE = "_schema.json"

    def exists(self) -> bool:
        return self.has(self._EMPTY_LOAD)

    def create(self, schema: StructType) -> None:
        if self.exists():
            return
        if storage.path_exists(self.spark, f"{self.folder}/[^_.]*"):
            raise ValueError(
                f"{self.folder} holds other data, so it cannot become a target."
            )

        def write_to_staging(staging_dir: str) -> None:
            empty_df(self.spark, schema).write.parquet(staging_dir)
            storage.write_json(
                self.spark, f"{staging_dir}/{self._SCHEMA_FILE}", schema.jsonValue()
            )

        storage.publish(self.spark, self._location(self._EMPTY_LOAD), write_to_staging)

    def schema(self) -> StructType:
        """Read the schema and constraints from a sidecar file, since Spark reads all Parquet columns as nullable."""
        if not self.exists():
            return StructType()
        schema_json = storage.read_json(
            self.spark, f"{self._location(self._EMPTY_LOAD)}/{self._SCHEMA_FILE}"
        )
        return StructType.fromJson(schema_json)

    def append(self, df: DataFrame, load_id: str) -> int:
        schema = self.schema()
        aligned_df = align_schema(df, schema.names)
        if (
            not schema.names
            or aligned_df.schema.simpleString() != schema.simpleString()
        ):
            raise ValueError(
                f"{self.folder} takes {schema.simpleString()}, not {df.schema.simpleString()}."
            )
        return self._add(aligned_df, load_id, write_parquet)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema()).parquet(
            self.folder, recursiveFileLookup=True
        )


class CatalogTarget:
    """A :class:`Target` in the Spark catalog. Insert atomicity depends on the table format.

    Each load is recorded in a table property. A crash between the insert and that update duplicates the load on retry.
    """

    max_rows = None

    _LOAD_PROPERTY = "tidesift.load."

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: StructType) -> None:
        empty_df(self.spark, schema).write.saveAsTable(self.name, mode="ignore")

    def schema(self) -> StructType:
        return self.read().schema if self.exists() else StructType()

    def has(self, load_id: str) -> bool:
        properties_df = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": self.name}
        )
        return self._LOAD_PROPERTY + load_id in dict(properties_df.collect())

    def append(self, df: DataFrame, load_id: str) -> int:
        if self.has(load_id):
            return df.count()
        aligned_df = align_schema(df, self.schema().names)
        n_rows = write_and_count(
            aligned_df, lambda observed_df: observed_df.write.insertInto(self.name)
        )
        property_sql = f"{text_literal(self._LOAD_PROPERTY + load_id)} = {n_rows}"
        self.spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({property_sql})",
            {"name": self.name},
        )
        return n_rows

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)
