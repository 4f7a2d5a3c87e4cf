"""Schema alignment by exact, case-sensitive column name.

Spark's own matching is case-insensitive and fills missing columns with nulls, which would silently hide schema drift.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidesift.functions.expressions import column, quoted


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that are missing from ``df``, in the given order."""
    existing = set(df.columns)
    return [name for name in columns if name not in existing]


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise a ``ValueError`` listing the missing columns."""
    if missing := missing_columns(df, columns):
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}.")
    return df


def check_reserved_columns(df: DataFrame, reserved: Collection[str]) -> DataFrame:
    """Return ``df``, or raise a ``ValueError`` if a column collides with a lowercase ``reserved`` name the job adds."""
    if conflicts := [name for name in df.columns if name.lower() in reserved]:
        raise ValueError(
            f"Rename these input columns, which the job adds itself: {', '.join(conflicts)}."
        )
    return df


def align_schema(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select exactly ``columns``, in the given order. Raise a ``ValueError`` if any are missing."""
    columns = list(columns)
    return require_columns(df, columns).selectExpr(*map(quoted, columns))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing columns with nulls."""
    source_types = {field.name: field.dataType.simpleString() for field in df.schema}
    casts = {
        field.name: (
            column(field.name) if field.name in source_types else lit(None)
        ).cast(field.dataType)
        for field in schema
        if source_types.get(field.name) != field.dataType.simpleString()
    }
    return align_schema(df.withColumns(casts), schema.names)
