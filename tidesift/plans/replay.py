"""Summarize quarantined CSV files and recover their records.

Both jobs take rows of ``file_name``, ``line_no`` and ``line``, as returned by ``sources.lines.read_lines``.
Line 0 is the file's header. Each line is parsed independently, so an unclosed quote cannot affect the next line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    size,
    transform,
    when,
)

from tidesift.concurrency import run_concurrently
from tidesift.functions.csv_lines import field_text, raw_fields
from tidesift.functions.expressions import quoted
from tidesift.functions.missing import finite_or_null
from tidesift.functions.numbers import parse_double
from tidesift.functions.times import parse_timestamp
from tidesift.operators.chunks import CHUNK_ID, ROW_SEQ
from tidesift.operators.cleaning import coerce_integers
from tidesift.operators.faults import REJECT_REASON, INVALID_INTEGER
from tidesift.operators.joins import LookupTable
from tidesift.operators.versions import RECORD_KEY
from tidesift.plans.batch_writer import WriteCounts
from tidesift.sinks.keyed_table import KeyedTable
from tidesift.sinks.quarantine import CHUNK_FOLDER
from tidesift.vocabulary import COORDINATES, LATITUDE, LONGITUDE, INTEGER_COLUMNS

RECOVERED_COLUMNS = (
    "record_id",
    "dataset_id",
    "scientificName",
    "aphiaid",
    LATITUDE,
    LONGITUDE,
    "individualCount",
    "locality",
    "geometry",
)
ESSENTIAL_COLUMNS = ("record_id", *COORDINATES)

_LINE_KEY = ("file_name", "line_no")
_RESERVED_COLUMNS = (*_LINE_KEY, "line", "file_stamp", REJECT_REASON)
_INTEGER_COLUMNS = ("record_id", "dataset_id", ROW_SEQ, CHUNK_ID, *INTEGER_COLUMNS)

# Other loaders encode the chunk ID and timestamp in the file name; this library encodes them in the directory path.
_TIMESTAMP_PATTERN = "[0-9]{8}_[0-9]{6}"
_CHUNK_FILE_PATTERN = rf"^failed_chunk_([0-9]+)_({_TIMESTAMP_PATTERN})\.csv\z"
_QUARANTINE_PATH_PATTERN = (
    rf"(?:^|/)saved=({_TIMESTAMP_PATTERN})/(?:{CHUNK_FOLDER}=([0-9]+)/)?[^/]*\z"
)


def quarantine_inventory(lines_df: DataFrame) -> DataFrame:
    """Return each file's chunk ID, timestamp, column count, and counts of well-formed and malformed lines.

    Lines are pre-aggregated by field count to avoid joining every line to its header.
    """
    field_counts_df = lines_df.groupBy(
        "file_name",
        (col("line_no") == 0).alias("is_header"),
        array_size(raw_fields(col("line"))).alias("width"),
    ).count()
    header_width = F.max(when(col("is_header"), col("width"))).over(
        Window.partitionBy("file_name")
    )
    n_lines = when(col("is_header"), 0).otherwise(col("count"))
    n_records = F.sum(when(col("width") == col("n_columns"), n_lines).otherwise(0))
    saved_at = parse_timestamp(
        _extract_from_file_name(
            (_CHUNK_FILE_PATTERN, 2), (_QUARANTINE_PATH_PATTERN, 1)
        ),
        "compact",
    )
    chunk_id = when(
        saved_at.isNotNull(),
        _extract_from_file_name(
            (_CHUNK_FILE_PATTERN, 1), (_QUARANTINE_PATH_PATTERN, 2)
        ).try_cast("bigint"),
    )
    return (
        field_counts_df.withColumn("n_columns", header_width)
        .groupBy("file_name", "n_columns")
        .agg(
            n_records.alias("n_records"),
            (F.sum(n_lines) - n_records).alias("n_malformed"),
        )
        .withColumns({"chunk_id": chunk_id, "saved_at": saved_at})
        .select(
            "file_name", "chunk_id", "saved_at", "n_columns", "n_records", "n_malformed"
        )
    )


def _extract_from_file_name(*patterns_and_groups: tuple[str, int]) -> Column:
    """Return the first non-empty capture group extracted from ``file_name``, or an empty string."""
    matches = (
        nullif(regexp_extract("file_name", *pair), lit(""))
        for pair in patterns_and_groups
    )
    return coalesce(*matches, lit(""))


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    column_names = transform(raw_fields(col("line")), field_text)
    return lines_df.where(col("line_no") == 0).select(
        "file_name", column_names.alias("names")
    )


def header_columns(lines_df: DataFrame) -> list[str]:
    """Return the distinct columns of all headers that contain ``ESSENTIAL_COLUMNS``, ordered by earliest position."""
    valid_headers_df = _parse_headers(lines_df).where(
        size(array_except(lit(list(ESSENTIAL_COLUMNS)), "names")) == 0
    )
    columns_df = valid_headers_df.select(
        posexplode("names").alias("place", "name")
    ).dropna()
    first_positions_df = columns_df.groupBy("name").agg(F.min("place").alias("place"))
    return [
        name for _, name in sorted(first_positions_df.select("place", "name").collect())
    ]


def parse_quarantined_lines(
    lines_df: DataFrame,
    required_columns: Sequence[str] = RECOVERED_COLUMNS,
    optional_columns: Sequence[str] = (),
) -> DataFrame:
    """Parse each data line using its file's header and add ``reject_reason``, which is null for valid lines.

    The header must contain all ``required_columns``; missing ``optional_columns`` are null. Keys, integers and
    coordinates are cast, and other columns remain strings. A column whose name is already in use, such as the line's
    original reject reason, is prefixed with ``stored_``.

    A line rejected for an invalid integer keeps that reason, because the original value is not in the file.
    """
    source_by_alias = {}
    used_names = set(_RESERVED_COLUMNS)
    for name in dict.fromkeys([*required_columns, *optional_columns]):
        alias = name
        while alias.lower() in used_names:
            alias = f"stored_{alias}"
        source_by_alias[alias] = name
        used_names.add(alias.lower())

    positions = [
        array_position("names", name).cast("int") - 1
        for name in [*source_by_alias.values(), REJECT_REASON]
    ]
    headers_df = _parse_headers(lines_df).select(
        "file_name",
        array_size("names").alias("_width"),
        array(*positions).alias("_places"),
        array_contains(array(*positions[: len(set(required_columns))]), -1).alias(
            "_lacks_column"
        ),
    )
    joined_df = LookupTable(headers_df, ["file_name"]).join(
        lines_df.where(col("line_no") > 0), "left", spread_by="line_no"
    )
    fields_df = joined_df.withColumn("_fields", raw_fields(col("line"))).withColumns(
        {
            name: field_text(get("_fields", col("_places")[i]))
            for i, name in enumerate([*source_by_alias, "_reason"])
        }
    )
    typed_df = coerce_integers(fields_df, _INTEGER_COLUMNS).withColumns(
        {
            name: finite_or_null(parse_double(fields_df.schema[name]))
            for name in COORDINATES
        }
    )
    return typed_df.select(
        *_LINE_KEY,
        "line",
        *map(quoted, source_by_alias),
        _line_reject_reason().alias(REJECT_REASON),
    )


def _line_reject_reason() -> Column:
    return (
        when(col("_width").isNull(), "no_header")
        .when(col("_lacks_column"), "header_lacks_column")
        .when(~array_size("_fields").eqNullSafe(col("_width")), "malformed_line")
        .when(col("_reason") == INVALID_INTEGER, INVALID_INTEGER)
        .when(col("record_id").isNull(), "no_record_id")
        .when(col(LATITUDE).isNull() | col(LONGITUDE).isNull(), "no_coordinates")
    )


def recovered_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table keyed by ``record_id`` that keeps the highest file timestamp, then file name, then line number."""
    return KeyedTable(spark, path, RECORD_KEY, ["file_stamp", *_LINE_KEY])


def rejected_line_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of unrecoverable lines and their reject reasons, keyed by file name and line number."""
    return KeyedTable(spark, path, _LINE_KEY, _LINE_KEY)


def replay_quarantine(
    parsed_df: DataFrame, target_table: KeyedTable, rejected_table: KeyedTable
) -> WriteCounts:
    """Idempotently merge the output of :func:`parse_quarantined_lines` and return the counts of rows added."""
    is_valid = col(REJECT_REASON).isNull()
    valid_df = parsed_df.where(is_valid).drop("line", REJECT_REASON)
    timestamped_df = valid_df.withColumn(
        "file_stamp",
        _extract_from_file_name(
            (rf"({_TIMESTAMP_PATTERN})\.csv\z", 1), (_QUARANTINE_PATH_PATTERN, 1)
        ),
    )
    rejected_df = parsed_df.where(~is_valid).select(*_LINE_KEY, "line", REJECT_REASON)
    merges = (
        lambda: target_table.merge(timestamped_df),
        lambda: rejected_table.merge(rejected_df),
    )
    return WriteCounts(*run_concurrently(parsed_df.sparkSession, *merges))
