"""Profile missing values per column and identify columns that are too sparse to be worth loading."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
    try_divide,
    when,
)
from pyspark.sql.types import StructField

from tidesift.functions.expressions import text_literal
from tidesift.functions.missing import count_present_sql
from tidesift.operators.chunks import (
    CHUNK_ID,
    CHUNK_SIZE,
    ROW_SEQ,
    ChunkIndex,
    build_chunk_manifest,
)
from tidesift.vocabulary import COORDINATES

SPARSE_THRESHOLD = 0.95


def compute_column_statistics(
    df: DataFrame,
    fields: Sequence[StructField],
    metrics_fn: Callable[[StructField], dict[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and field, with ``column_name`` and the SQL aggregates defined by ``metrics_fn``.

    All fields are aggregated in a single pass, and only the result is unpivoted from wide to long.
    """
    if not fields:
        raise ValueError("The input has no column that this profile applies to.")

    def stats_struct_sql(field: StructField) -> str:
        exprs = {"column_name": text_literal(field.name), **metrics_fn(field)}
        return f"struct({', '.join(f'{sql} AS {name}' for name, sql in exprs.items())})"

    wide_df = df.groupBy(*by).agg(
        expr(f"array({', '.join(map(stats_struct_sql, fields))})").alias("_columns")
    )
    return wide_df.select("*", inline("_columns")).drop("_columns")


def is_sparse(threshold: float = SPARSE_THRESHOLD) -> Column:
    """True where ``n_missing / n_rows`` exceeds ``threshold``; false if there are no rows."""
    return coalesce(try_divide("n_missing", "n_rows") > threshold, lit(False))


def null_profile(
    df: DataFrame,
    by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    threshold: float = SPARSE_THRESHOLD,
) -> DataFrame:
    """Compute ``n_rows``, ``n_missing``, ``null_ratio`` and ``is_sparse`` per group and top-level column.

    Supports streaming DataFrames.
    """
    fields = [field for field in df.schema if columns is None or field.name in columns]
    counts = compute_column_statistics(
        df,
        fields,
        lambda field: {
            "n_rows": "count(*)",
            "n_missing": f"count(*) - {count_present_sql(field)}",
        },
        by,
    )
    return counts.withColumns(
        {
            "null_ratio": try_divide("n_missing", "n_rows"),
            "is_sparse": is_sparse(threshold),
        }
    )


def sparse_columns(
    profile: DataFrame, protected_cols: Sequence[str] = COORDINATES
) -> DataFrame:
    """Filter a :func:`null_profile` to the columns that pruning would drop."""
    return profile.where(col("is_sparse") & ~col("column_name").isin(*protected_cols))


def column_retention(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the retained and sparse columns in each group of a :func:`null_profile`, and list the sparse ones."""
    sparse_names = collect_list(when(col("is_sparse"), col("column_name")))
    return profile.groupBy(*by).agg(
        F.max("n_rows").alias("n_rows"),
        count_if(~col("is_sparse")).cast("int").alias("n_retained"),
        count_if("is_sparse").cast("int").alias("n_sparse"),
        array_join(sort_array(sparse_names), ",").alias("sparse_columns"),
    )


def chunk_column_retention(
    df: DataFrame, order_by: str = ROW_SEQ, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Compute :func:`column_retention` for each chunk independently."""
    chunked = ChunkIndex(
        build_chunk_manifest(df, None, order_by, chunk_size), order_by=order_by
    ).rows_inside(df)
    return column_retention(null_profile(chunked, [CHUNK_ID], df.columns), [CHUNK_ID])


def sparse_column_names(
    df: DataFrame,
    threshold: float = SPARSE_THRESHOLD,
    protected_cols: Sequence[str] = COORDINATES,
) -> list[str]:
    """Return the names of the columns that pruning would drop, based on a profile of the whole table."""
    sparse_df = sparse_columns(null_profile(df, threshold=threshold), protected_cols)
    return [row.column_name for row in sparse_df.select("column_name").collect()]


def prune_sparse_columns(
    df: DataFrame,
    threshold: float = SPARSE_THRESHOLD,
    protected_cols: Sequence[str] = COORDINATES,
) -> DataFrame:
    """Drop sparse columns, except those in ``protected_cols``. An empty DataFrame keeps all its columns."""
    return df.drop(*sparse_column_names(df, threshold, protected_cols))
