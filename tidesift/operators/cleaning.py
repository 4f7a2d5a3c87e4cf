"""Clean raw occurrence records for loading into a database. All transformations are row-wise, so none shuffles."""

from collections.abc import Callable, Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

from tidesift.functions import text
from tidesift.functions.expressions import any_of, quoted, text_literal
from tidesift.functions.geometry import to_wkt
from tidesift.functions.missing import is_floating, nan_to_null_sql, is_present_sql
from tidesift.functions.numbers import unfit_sql, whole_value_sql
from tidesift.operators.alignment import require_columns
from tidesift.vocabulary import (
    COORDINATES,
    GEOMETRY,
    INTEGER_COLUMNS,
    get_string_fields,
    get_text_fields,
    get_integer_fields,
)

HAS_INVALID_INTEGER = "has_unfit_integer"

OnInvalid = Literal["flag", "null", "error"]


def _transform_columns(
    df: DataFrame, fields: Iterable[StructField], to_sql: Callable[[StructField], str]
) -> DataFrame:
    """Replace each of ``fields`` with the SQL expression returned by ``to_sql``, preserving column order."""
    exprs = {field.name: f"{to_sql(field)} AS {quoted(field.name)}" for field in fields}
    return (
        df.selectExpr(*(exprs.get(name, quoted(name)) for name in df.columns))
        if exprs
        else df
    )


def has_coordinates(df: DataFrame, coordinates: Sequence[str] = COORDINATES) -> Column:
    """True where no coordinate is null or NaN. Ranges are not validated. Raises if a coordinate column is missing."""
    require_columns(df, coordinates)
    return expr(" AND ".join(is_present_sql(df.schema[name]) for name in coordinates))


def drop_missing_coordinates(
    df: DataFrame, coordinates: Sequence[str] = COORDINATES
) -> DataFrame:
    """Drop rows with a null or NaN coordinate."""
    return df.where(has_coordinates(df, coordinates))


def coerce_integers(
    df: DataFrame,
    columns: Sequence[str] = INTEGER_COLUMNS,
    on_unfit: OnInvalid = "null",
) -> DataFrame:
    """Cast ``columns`` to exact BIGINTs, skipping any that are missing. Non-numeric strings become null.

    Fractions, infinities and numbers that overflow 64 bits are never truncated. ``on_unfit="null"`` sets them to null,
    ``"flag"`` also marks the row in an added ``has_unfit_integer`` column, and ``"error"`` fails the job.
    """
    fields = [field for field in df.schema if field.name in columns]
    if on_unfit == "error":
        return _transform_columns(df, fields, _integer_or_error_sql)
    if on_unfit == "flag":
        df = df.withColumn(HAS_INVALID_INTEGER, expr(any_of(map(unfit_sql, fields))))
    elif on_unfit != "null":
        raise ValueError(
            f"on_unfit must be 'flag', 'null' or 'error', not {on_unfit!r}."
        )
    return _transform_columns(df, fields, whole_value_sql)


def _integer_or_error_sql(field: StructField) -> str:
    message = text_literal(f"{field.name} holds a number that is no 64-bit integer: ")
    error_sql = f"raise_error({message} || CAST({quoted(field.name)} AS STRING))"
    return f"IF({unfit_sql(field)}, {error_sql}, {whole_value_sql(field)})"


def flatten_newlines(df: DataFrame) -> DataFrame:
    """Replace each CR and each LF with a space in every text column, so that a record stays on one line."""
    return _transform_columns(df, get_text_fields(df.schema), text.flatten_newlines_sql)


def geometry_to_wkt(df: DataFrame, name: str = GEOMETRY) -> DataFrame:
    """Convert a geometry column from WKB to WKT. Malformed values become null. No-op if the column is missing."""
    return df.withColumn(name, to_wkt(df.schema[name])) if name in df.columns else df


def repair_values(df: DataFrame, on_unfit: OnInvalid = "null") -> DataFrame:
    """Coerce integers, flatten newlines and convert geometry to WKT."""
    return (
        coerce_integers(df, on_unfit=on_unfit)
        .transform(flatten_newlines)
        .transform(geometry_to_wkt)
    )


def clean_occurrences(df: DataFrame, on_unfit: OnInvalid = "flag") -> DataFrame:
    """Drop rows without coordinates and apply :func:`repair_values`. Preserves all columns and their order."""
    return repair_values(drop_missing_coordinates(df), on_unfit)


def normalize_for_load(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Repair values and convert empty strings to null, matching what a bulk load from files would store.

    ``extra_cols`` defines additional columns, which are computed from the raw values before normalization.
    """

    def normalize_sql(field: StructField) -> str:
        if field.name in INTEGER_COLUMNS:
            return whole_value_sql(field)
        return (
            f"IF({quoted(field.name)} = '', NULL, {text.flatten_newlines_sql(field)})"
        )

    fields = get_integer_fields(df.schema) + get_text_fields(df.schema)
    return geometry_to_wkt(
        _transform_columns(
            df.withColumns(extra_cols) if extra_cols else df, fields, normalize_sql
        )
    )


def decode_binary(df: DataFrame) -> DataFrame:
    """Decode binary columns as UTF-8, replacing invalid bytes with U+FFFD. Convert geometry first, or it is lost."""
    return _transform_columns(
        df,
        [field for field in df.schema if field.dataType == BinaryType()],
        text.decode_binary_sql,
    )


def strip_nul(df: DataFrame) -> DataFrame:
    """Remove NUL characters from every string column."""
    return _transform_columns(df, get_string_fields(df.schema), text.strip_nul_sql)


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return _transform_columns(df, filter(is_floating, df.schema), nan_to_null_sql)


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, matching delimited file semantics."""
    return _transform_columns(
        df,
        get_string_fields(df.schema),
        lambda field: f"nullif({quoted(field.name)}, '')",
    )


def scrub_values(df: DataFrame) -> DataFrame:
    """Sanitize scalar values for text files and databases. Arrays, maps and structs are left unchanged."""
    return decode_binary(df).transform(strip_nul).transform(nans_to_null)


def nested_to_json(df: DataFrame) -> DataFrame:
    """Serialize arrays, maps and structs to JSON strings, for formats that only support scalar values."""
    nested = [
        field
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    return _transform_columns(
        df,
        nested,
        lambda field: f"to_json({quoted(field.name)}, map('ignoreNullFields', 'false'))",
    )


def to_delimited_values(df: DataFrame) -> DataFrame:
    """Convert every column to single-line scalar values suitable for a delimited file."""
    return scrub_values(df).transform(flatten_newlines).transform(nested_to_json)
