"""Rate calculations, unit conversions and labels for load metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, try_divide, when

BYTES_PER_MIB = 1_048_576


def throughput(n_rows: Column, seconds: Column) -> Column:
    """Return rows per second, or 0 if the duration is zero or negative."""
    return when(seconds <= 0, 0.0).otherwise(try_divide(n_rows, seconds))


def bytes_to_mib(n_bytes: Column) -> Column:
    """Convert bytes to mebibytes."""
    return n_bytes / BYTES_PER_MIB


def percent_label(percent: Column) -> Column:
    """Format a percentage, truncating the fraction: ``40.75`` becomes ``'40%'``.

    Returns null for NaN and for values outside the BIGINT range.
    """
    fits_bigint = (percent >= -(2.0**63)) & (percent < 2.0**63)
    return when(fits_bigint, concat(percent.cast("bigint").cast("string"), lit("%")))
