"""Sanitization of strings that would break a delimited file or a database load."""

from pyspark.sql.types import StructField

from tidesift.functions.expressions import quoted


def flatten_newlines_sql(field: StructField) -> str:
    """Return SQL that replaces each CR and each LF with a space, preserving tabs and other whitespace.

    Checks with ``contains`` first because few values have line breaks and it is faster than ``replace``.
    """
    col_sql = quoted(field.name)
    flattened_sql = f"replace(replace({col_sql}, chr(13), ' '), chr(10), ' ')"
    return f"IF(contains({col_sql}, chr(13)) OR contains({col_sql}, chr(10)), {flattened_sql}, {col_sql})"


def decode_binary_sql(field: StructField) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing each maximal invalid subsequence with U+FFFD."""
    return f"make_valid_utf8(CAST({quoted(field.name)} AS STRING))"


def strip_nul_sql(field: StructField) -> str:
    """Return SQL that removes all NUL characters."""
    return f"IF({has_nul_sql(field)}, replace({quoted(field.name)}, chr(0), ''), {quoted(field.name)})"


def has_nul_sql(field: StructField) -> str:
    """Return a SQL predicate for strings that contain a NUL character, which databases reject."""
    return f"contains({quoted(field.name)}, chr(0))"
