"""Lossless integer parsing for integral, floating-point and string columns.

Every non-missing value falls into one of three categories:

* *exact integer*: exactly representable as a signed 64-bit integer, such as ``123.0``, ``' 7 '`` or ``'1e3'``;
* *unrepresentable*: any other number, i.e. a fraction, an infinity or a value that overflows 64 bits;
* *non-numeric*: a string that is not a decimal number, such as ``''``, ``'many'``, ``'1,000'`` or ``'1d'``.

No single cast distinguishes them. Casts from floats truncate, doubles lose precision above 2^53 and decimals round
tiny fractions to zero, so strings are classified by inspecting their digits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, IntegralType, StructField

from tidesift.functions.expressions import quoted
from tidesift.functions.missing import is_floating

_NUMERIC_PATTERN = (
    r"r'^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z'"
)
_SHORT_INTEGER_PATTERN = r"r'^ *+[+-]?[0-9]{1,18}+(?:\.0*+)? *+\z'"
_TWO_TO_THE_63 = f"{2**63}D"


def _is_integer_type(field: StructField) -> bool:
    return isinstance(field.dataType, (IntegralType, BooleanType))


def _cast_to_string_sql(field: StructField) -> str:
    return f"CAST({quoted(field.name)} AS STRING)"


def _parse_numeric_sql(string_sql: str) -> str:
    """Return SQL that parses a numeric string as a BIGINT by right-padding its significant digits with zeros.

    Negative padding indicates a fraction, which yields null. Few values take this slow path. Spark interprets lambda
    expressions, so using one keeps this logic out of the code generated for each column.
    """
    digits = (
        f"TRIM(TRAILING '0' FROM regexp_replace({string_sql}, '[eE].*|[^0-9]', ''))"
    )
    exponent = f"CAST(regexp_extract({string_sql} || 'e0', '[eE]([^ e]+)') AS DOUBLE)"
    integer_digit_count = (
        f"length(regexp_extract({string_sql}, '^[ +-]*([0-9]*)')) + {exponent}"
    )
    return f"""zip_with(array({digits}), array({integer_digit_count}), (_digits, _places) -> CASE
        WHEN _digits = '' THEN 0
        WHEN _places >= length(_digits) AND _places <= length(_digits) + 18
            THEN try_cast(regexp_extract({string_sql}, '^ *(-?)') || rpad(_digits, CAST(_places AS INT), '0') AS BIGINT)
    END)[0]"""


def _is_integral_float(col_sql: str) -> str:
    return f"({col_sql} = rint({col_sql}) AND {col_sql} >= -{_TWO_TO_THE_63} AND {col_sql} < {_TWO_TO_THE_63})"


def whole_value_sql(field: StructField) -> str:
    """Return SQL that converts exact 64-bit integers to BIGINT and all other values to null."""
    col_sql = quoted(field.name)
    if _is_integer_type(field):
        return f"CAST({col_sql} AS BIGINT)"
    if is_floating(field):
        return f"IF({_is_integral_float(col_sql)}, CAST({col_sql} AS BIGINT), NULL)"
    string_sql = _cast_to_string_sql(field)
    return f"""CASE
        WHEN {string_sql} RLIKE {_SHORT_INTEGER_PATTERN} THEN CAST(substring_index({string_sql}, '.', 1) AS BIGINT)
        WHEN {string_sql} RLIKE {_NUMERIC_PATTERN} THEN {_parse_numeric_sql(string_sql)}
    END"""


def unfit_sql(field: StructField) -> str:
    """Return a SQL predicate for numbers that cannot be represented exactly as a 64-bit integer."""
    col_sql = quoted(field.name)
    string_sql = _cast_to_string_sql(field)
    if _is_integer_type(field):
        return "false"
    if is_floating(field):
        return f"(NOT {_is_integral_float(col_sql)} AND NOT isnan({col_sql}))"
    return f"IF({string_sql} NOT RLIKE {_SHORT_INTEGER_PATTERN} AND {string_sql} RLIKE {_NUMERIC_PATTERN}, {_parse_numeric_sql(string_sql)} IS NULL, false)"


def is_non_numeric_sql(field: StructField) -> str:
    """Return a SQL predicate for strings that are not valid decimal numbers."""
    return (
        "false"
        if _is_integer_type(field) or is_floating(field)
        else f"({_cast_to_string_sql(field)} NOT RLIKE {_NUMERIC_PATTERN})"
    )


def to_exact_bigint(field: StructField) -> Column:
    """Convert exact 64-bit integers to BIGINT and all other values to null. Values are never truncated."""
    return expr(whole_value_sql(field))


def parse_double(field: StructField) -> Column:
    """Parse a decimal string as a DOUBLE, or return null if it is invalid. A plain cast would also accept ``'1d'``."""
    return expr(
        f"CASE WHEN {_cast_to_string_sql(field)} RLIKE {_NUMERIC_PATTERN} THEN CAST({_cast_to_string_sql(field)} AS DOUBLE) END"
    )
