"""Read text files and track their line order, which Spark's readers do not preserve."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from tidesift import storage
from tidesift.operators.joins import LookupTable
from tidesift.scratch import checkpoint

FILE_ORDER = ("_file", "_block", "_line")


def with_file_order(scan_df: DataFrame) -> DataFrame:
    """Add the ``FILE_ORDER`` columns, which sort a raw text or CSV scan by file name and then by line.

    The values depend on Spark's input splits and are valid for one pass only. Checkpoint the result before reusing it.
    """
    return scan_df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_line"),
    )


def read_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Recursively read the files in ``folder`` as ``file_name`` (relative path), 0-based ``line_no`` and ``line``."""
    scan_df = spark.read.text(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    lines_df = checkpoint(with_file_order(scan_df))
    n_preceding_lines = F.sum("n_lines").over(
        Window.partitionBy("_file").orderBy("_block")
    ) - col("n_lines")
    offsets_df = (
        lines_df.groupBy("_file", "_block")
        .agg(count("*").alias("n_lines"), F.min("_line").alias("first_line"))
        .select(
            "_file", "_block", (n_preceding_lines - col("first_line")).alias("shift")
        )
        .withColumn(
            "file_name",
            _relative_path(col("_file"), storage.absolute_path(spark, folder)),
        )
    )
    return (
        LookupTable(offsets_df, ["_file", "_block"])
        .join(lines_df, "inner", spread_by="_line")
        .selectExpr("file_name", "_line + shift AS line_no", "value AS line")
    )


def _relative_path(uri: Column, base_path: str) -> Column:
    path = url_decode(
        replace(regexp_replace(uri, "^[^/]*(//[^/]*)?", ""), lit("+"), lit("%2B"))
    )
    return substr(path, lit(len(base_path) + 2))
