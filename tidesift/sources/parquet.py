"""Parquet delivery readers. A location is a file or a directory of ``*.parquet`` files; subdirectories are ignored."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, md5

from tidesift import storage
from tidesift.sources.mixed_types import union_mixed_types

ORIGIN_COLUMNS = ("_file", "_index")

_PARQUET_GLOB = "*.parquet"
# Spark URL-encodes the file name. Decoding runs once per row, so skip it for names with no escape sequences.
_FILE_NAME_SQL = (
    "IF(contains({0}, '%'), url_decode(replace({0}, '+', '%2B')), {0})".format(
        "_metadata.file_name"
    )
)


def _validated_paths(spark: SparkSession, location: str) -> list[str]:
    """Validate ``location`` and return the paths to read, listing individual files only to exclude subdirectories."""
    if not storage.exists(spark, location):
        raise ValueError(f"The source {location} does not exist.")
    if location.endswith(".parquet") and storage.file_exists(spark, location):
        return [location]
    if not storage.file_exists(spark, f"{location}/{_PARQUET_GLOB}"):
        raise ValueError(f"The source {location} has no Parquet file.")
    if storage.path_exists(spark, f"{location}/*/*"):
        return storage.files(spark, f"{location}/{_PARQUET_GLOB}")
    return [location]


def scan_parquet(
    spark: SparkSession, location: str, with_origin: bool = False
) -> DataFrame:
    """Read a location into a single DataFrame. Raise ``ValueError`` if it is missing or has no Parquet files.

    Schemas are merged across files, and missing columns are filled with null. See ``mixed_types`` for how type
    conflicts are resolved. ``with_origin`` adds ``ORIGIN_COLUMNS``: each row's source file name and its zero-based
    index within that file.
    """
    return union_mixed_types(scan_parquet_parts(spark, location, with_origin))


def scan_parquet_parts(
    spark: SparkSession, location: str, with_origin: bool = False
) -> list[DataFrame]:
    """Return the DataFrames that :func:`scan_parquet` unions: one if the schemas merge, otherwise one per schema."""

    def read_paths(paths: list[str]) -> DataFrame:
        df = spark.read.parquet(*paths, pathGlobFilter=_PARQUET_GLOB, mergeSchema=True)
        origin_exprs = [f"{_FILE_NAME_SQL} AS _file", "_metadata.row_index AS _index"]
        return df.selectExpr("*", *origin_exprs) if with_origin else df

    all_paths = _validated_paths(spark, location)
    try:
        return [read_paths(all_paths)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    return [read_paths(paths) for paths in _group_files_by_schema(spark, all_paths)]


def _group_files_by_schema(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """Group file paths by schema, reading the Parquet footers on the executors in a single job."""

    def read_serialized_schema(uri: str) -> bytes:
        file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        return (
            pq.read_schema(path, filesystem=file_system)
            .remove_metadata()
            .serialize()
            .to_pybytes()
        )

    schema_udf = arrow_udf(
        lambda uris: pa.array(
            map(read_serialized_schema, uris.to_pylist()), pa.binary()
        ),
        "binary",
    )
    files_df = spark.read.format("binaryFile").load(paths, pathGlobFilter=_PARQUET_GLOB)
    paths_by_schema = defaultdict(list)
    for path, schema_hash in sorted(
        files_df.select("path", md5(schema_udf("_metadata.file_path"))).collect()
    ):
        paths_by_schema[schema_hash].append(path)
    return list(paths_by_schema.values())


def build_file_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return ``path``, ``size_bytes`` and ``n_rows`` for each Parquet file, without reading any column data."""
    paths = _validated_paths(spark, location)
    files_df = spark.read.format("binaryFile").load(paths, pathGlobFilter=_PARQUET_GLOB)
    rows_df = spark.read.schema("_no_column int").parquet(
        *paths, pathGlobFilter=_PARQUET_GLOB
    )
    row_counts_df = rows_df.groupBy(col("_metadata.file_path").alias("file")).agg(
        count("*").alias("n_rows")
    )
    return (
        files_df.select("path", "length", col("_metadata.file_path").alias("file"))
        .join(row_counts_df, "file", "left")
        .select(
            "path",
            col("length").alias("size_bytes"),
            coalesce("n_rows", lit(0)).alias("n_rows"),
        )
    )


def write_source_manifest(
    spark: SparkSession, locations: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Validate the source locations, write their file manifest to ``output_dir`` and return a summary per source."""
    manifest_dfs = [
        build_file_manifest(spark, location).withColumns(
            {
                "source": lit(source),
                "n_columns": lit(len(scan_parquet(spark, location).columns)),
            }
        )
        for source, location in locations.items()
    ]
    manifest_df = storage.write_table(
        reduce(DataFrame.unionByName, manifest_dfs), output_dir
    )
    return manifest_df.groupBy("source").agg(
        count("*").alias("n_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.sum("n_rows").alias("n_rows"),
        F.max("n_columns").alias("n_columns"),
    )
