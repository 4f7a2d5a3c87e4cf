"""Helpers for TIMESTAMP_NTZ columns. All expressions are independent of the session time zone."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    regexp_replace,
    replace,
    rpad,
    substring,
    translate,
    when,
)

MICROS_PER_SECOND = 1_000_000

_ISO_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_COMPACT_TIME_PATTERN = r"^(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"
_LENGTH_TO_SECONDS = len("yyyy-MM-ddTHH:mm:ss")
_LENGTH_TO_MICROS = len("yyyy-MM-ddTHH:mm:ss.SSSSSS")

TimeStyle = Literal["iso", "compact"]


def parse_timestamp(text: Column, style: TimeStyle = "iso") -> Column:
    """Parse a timestamp string, returning null for malformed input or invalid dates.

    ``iso`` is ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction of up to six digits; ``compact`` is
    ``yyyyMMdd_HHmmss``, as used in the names of quarantined files.
    """
    if style == "compact":
        text = when(
            text.rlike(_COMPACT_TIME_PATTERN),
            regexp_replace(text, _COMPACT_TIME_PATTERN, "$1-$2-$3T$4:$5:$6"),
        )
    return when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column, style: TimeStyle = "iso") -> Column:
    """Format a timestamp in one of the styles accepted by :func:`parse_timestamp`.

    ISO fractional seconds are padded to six digits, or omitted if zero.
    """
    timestamp_str = timestamp.cast("string")
    if style == "compact":
        return translate(substring(timestamp_str, 1, _LENGTH_TO_SECONDS), " -:", "_")
    iso = replace(timestamp_str, lit(" "), lit("T"))
    return when(iso.contains("."), rpad(iso, _LENGTH_TO_MICROS, "0")).otherwise(iso)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact difference ``end - start`` in microseconds."""
    return call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)
