"""Build target table schemas from an extract of a database's ``information_schema.columns``."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidesift.operators.constraints import target_field

# Maps catalog type names to Spark types. Values of any other type are sent to the database as strings.
_SPARK_TYPES = {
    "smallint": ShortType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "real": FloatType(),
    "double precision": DoubleType(),
    "boolean": BooleanType(),
    "bytea": BinaryType(),
    "date": DateType(),
    "timestamp without time zone": TimestampNTZType(),
    "timestamp with time zone": TimestampType(),
}


def catalog_type(data_type: DataType) -> str:
    """Return the catalog type name for a Spark type."""
    return next(
        (name for name, spark_type in _SPARK_TYPES.items() if spark_type == data_type),
        "text",
    )


def table_schemas(catalog_df: DataFrame) -> dict[str, StructType]:
    """Return each table's schema and constraints, ordered by ordinal position and name. Collects one row per column."""
    schemas = defaultdict(StructType)
    for row in sorted(
        catalog_df.collect(), key=lambda row: (row.ordinal_position, row.column_name)
    ):
        data_type = _SPARK_TYPES.get(row.data_type, StringType())
        schemas[row.table_name].add(
            target_field(
                row.column_name,
                data_type,
                row.is_nullable != "NO",
                row.character_maximum_length,
            )
        )
    return dict(schemas)


def table_schema(catalog_df: DataFrame, table_name: str) -> StructType:
    """Return a table's schema and constraints, or an empty schema if the table is not in the catalog."""
    return table_schemas(catalog_df.where(col("table_name") == table_name)).get(
        table_name, StructType()
    )
