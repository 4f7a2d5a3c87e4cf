"""Constant DataFrames. Unlike ``createDataFrame``, these do not require a Python worker."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given ``schema``."""
    return spark.range(0).select().to(schema.toNullable())


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()
