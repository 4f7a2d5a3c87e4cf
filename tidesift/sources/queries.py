"""Predefined queries that run the source readers on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tidesift.operators import deliveries
from tidesift.operators.chunks import chunk_row_counts
from tidesift.scratch import new_scratch_path
from tidesift.sources import parquet
from tidesift.sources.ordered import FileOrderedSource
from tidesift.sources.tables import Tables
from tidesift.vocabulary import COORDINATES


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both deliveries, write their file manifest and return a summary of each."""
    tables = Tables(spark, data_dir)
    locations = {
        name: tables.location(name) for name in ("occurrences", "occurrence_updates")
    }
    return parquet.write_source_manifest(
        spark, locations, new_scratch_path(spark, "manifest")
    )


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the update delivery, merging the schemas of its files."""
    return parquet.scan_parquet(
        spark, Tables(spark, data_dir).location("occurrence_updates")
    )


def file_order_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump's chunks in file order, which is how sources without an ordering key are chunked."""
    dump_df = parquet.scan_parquet(
        spark, Tables(spark, data_dir).location("occurrences"), with_origin=True
    )
    chunks_df = chunk_row_counts(
        FileOrderedSource(dump_df).rows(), FileOrderedSource.key
    )
    return chunks_df.withColumnsRenamed(
        {"first_row_seq": "first_position", "last_row_seq": "last_position"}
    )


def union_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the dump and the update delivery, selecting the keys, coordinates and columns with schema drift."""
    type_drift_columns = ["aphiaid", "year", "individualCount", "geometry"]
    single_source_columns = ["lifeStage", "license", "shoredistance"]
    union_df = deliveries.union_deliveries(Tables(spark, data_dir).deliveries())
    return union_df.select(
        "source",
        "row_seq",
        "record_id",
        *COORDINATES,
        *type_drift_columns,
        *single_source_columns
    )
