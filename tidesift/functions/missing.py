"""Missing value handling. Null and floating-point NaN are missing; empty strings, empty arrays and infinities are not."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from tidesift.functions.expressions import quoted


def is_floating(field: StructField) -> bool:
    """Return whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def is_present_sql(field: StructField) -> str:
    """Return a SQL predicate for non-missing values, written so that the null check is pushed down to Parquet scans."""
    col_sql = quoted(field.name)
    return (
        f"({col_sql} IS NOT NULL AND NOT isnan({col_sql}))"
        if is_floating(field)
        else f"({col_sql} IS NOT NULL)"
    )


def nan_to_null_sql(field: StructField) -> str:
    """Return SQL that replaces NaN with null and preserves infinities."""
    return f"IF(isnan({quoted(field.name)}), NULL, {quoted(field.name)})"


def count_present_sql(field: StructField) -> str:
    """Return a SQL aggregate that counts non-missing values."""
    return (
        f"count({nan_to_null_sql(field) if is_floating(field) else quoted(field.name)})"
    )


def is_finite(col: Column) -> Column:
    """Check that a value is finite: false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(col) <= sys.float_info.max


def finite_or_null(col: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(col), col)


def is_positive(col: Column) -> Column:
    """Check that a value is greater than zero and not NaN, since Spark evaluates ``NaN > 0`` as true."""
    return (col > 0) & ~isnan(col)
