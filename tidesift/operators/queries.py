"""Standalone queries that run each cleaning, chunking and profiling step against a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidesift.operators import alignment, chunks, cleaning, profiling
from tidesift.operators.faults import REJECT_REASON, is_invalid
from tidesift.operators.routing import LoadRules
from tidesift.sources.catalog import table_schema
from tidesift.sources.tables import Tables, read_table
from tidesift.vocabulary import COORDINATES, GEOMETRY, INTEGER_COLUMNS, get_text_fields


def _read_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "occurrences")


def _read_occurrence_text(spark: SparkSession, data_dir: str) -> DataFrame:
    dump_df = _read_occurrences(spark, data_dir)
    return dump_df.select(
        "row_seq", *(field.name for field in get_text_fields(dump_df.schema))
    )


def clean_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrences that have coordinates, with integers, newlines and geometry normalized."""
    return cleaning.clean_occurrences(_read_occurrences(spark, data_dir))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of every occurrence. Raises an error naming the column if one is missing."""
    return alignment.require_columns(
        _read_occurrences(spark, data_dir), COORDINATES
    ).select("row_seq", *COORDINATES)


def drop_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and coordinate columns, dropping rows with a missing coordinate."""
    return cleaning.drop_missing_coordinates(_read_occurrences(spark, data_dir)).select(
        "row_seq", "record_id", *COORDINATES
    )


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer columns as BIGINT, flagging rows with a number that is not a valid 64-bit integer."""
    return cleaning.coerce_integers(
        _read_occurrences(spark, data_dir).select("row_seq", *INTEGER_COLUMNS),
        on_unfit="flag",
    )


def flatten_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text columns with newlines replaced by spaces."""
    return cleaning.flatten_newlines(_read_occurrence_text(spark, data_dir))


def geometry_to_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometry of every row in both deliveries as WKT."""
    dump_df, update_df = (
        cleaning.geometry_to_wkt(delivery).select(
            lit(name).alias("source"), "row_seq", col(GEOMETRY).alias("wkt")
        )
        for name, delivery in Tables(spark, data_dir).deliveries().items()
    )
    return dump_df.union(update_df)


def decode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binary ``verbatimLabel`` column decoded as UTF-8."""
    return cleaning.decode_binary(
        _read_occurrences(spark, data_dir).select("row_seq", "verbatimLabel")
    )


def strip_nul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text columns with NUL characters removed."""
    return cleaning.strip_nul(_read_occurrence_text(spark, data_dir))


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric measurement columns with NaN replaced by null."""
    return cleaning.nans_to_null(
        _read_occurrences(spark, data_dir).select(
            "row_seq", *COORDINATES, "depth", "sst"
        )
    )


def scrub_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return string, binary and floating-point columns sanitized for text files. Nested values are left unchanged."""
    text_cols = ["scientificName", "locality", "occurrenceRemarks", "verbatimLabel"]
    other_cols = ["decimalLatitude", "depth", "sst", "keywords", "measurement"]
    return cleaning.scrub_values(
        _read_occurrences(spark, data_dir).select("row_seq", *text_cols, *other_cols)
    )


def align_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records aligned to the columns and column order of the ``occurrence_core`` table."""
    target_schema = table_schema(
        read_table(spark, data_dir, "catalog_columns"), "occurrence_core"
    )
    return alignment.align_schema(
        clean_occurrences(spark, data_dir), target_schema.names
    )


def assign_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunk assignment of every row in the dump."""
    return chunks.assign_chunks(
        _read_occurrences(spark, data_dir).select("row_seq", "record_id")
    )


def chunk_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk of the dump with its bounds and its count of rows with coordinates."""
    return chunks.chunk_row_counts(_read_occurrences(spark, data_dir))


def skip_empty_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty chunks that would be passed to the load step."""
    return chunks.skip_empty_chunks(chunk_row_counts(spark, data_dir)).drop("skipped")


def route_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row with coordinates, with its chunk ID and reject reason if a chunked load would quarantine it."""
    dump_df = _read_occurrences(spark, data_dir)
    failed_chunks = chunks.ChunkIndex(
        chunks.build_chunk_manifest(dump_df, is_invalid(dump_df)), chunks.has_fault()
    )
    accepted_df, rejected_df = LoadRules().route_chunks(dump_df, failed_chunks)
    reject_reasons_df = rejected_df.select("row_seq", chunks.CHUNK_ID, REJECT_REASON)
    return reject_reasons_df.unionByName(
        accepted_df.select("row_seq"), allowMissingColumns=True
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing-value statistics for each column of the dump."""
    return profiling.null_profile(_read_occurrences(spark, data_dir))


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that pruning would drop from the dump, with their null ratios."""
    return profiling.sparse_columns(null_profile(spark, data_dir)).select(
        "column_name", "null_ratio"
    )


def column_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained column count and the sparse columns for the whole dump."""
    return profiling.column_retention(null_profile(spark, data_dir))


def chunk_column_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained column count and the sparse columns for each chunk."""
    return profiling.chunk_column_retention(_read_occurrences(spark, data_dir))


def prune_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump with its sparse columns dropped."""
    return profiling.prune_sparse_columns(_read_occurrences(spark, data_dir))
