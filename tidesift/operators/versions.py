"""Deduplicate records by keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, max_by

from tidesift.functions.expressions import quoted
from tidesift.operators.key_filter import KeyBloomFilter, find_duplicate_hashes

RECORD_KEY = ("record_id",)
RECORD_PRECEDENCE = ("modified", "row_seq")


def as_struct(columns: Sequence[str]) -> Column:
    """Combine ``columns`` into a struct. Spark compares structs field by field, with nulls first."""
    return expr(f"struct({', '.join(map(quoted, columns))})")


def get_latest_versions(
    df: DataFrame,
    key: Sequence[str] = RECORD_KEY,
    precedence: Sequence[str] = RECORD_PRECEDENCE,
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest ``precedence`` per ``key``; ``count_as`` names an optional version count column.

    A first pass over the key hashes finds duplicate keys, so rows with unique keys can skip the shuffle. The rest are
    deduplicated with an aggregate rather than a window, so each task emits one row per key regardless of skew.
    ``df`` is scanned three times: checkpoint it first if it is expensive to compute or nondeterministic.
    """
    duplicate_filter = KeyBloomFilter(find_duplicate_hashes(df, key), key)
    deduplicated_df = (
        duplicate_filter.matching(df)
        .groupBy(*map(quoted, key))
        .agg(
            max_by(as_struct(df.columns), as_struct(precedence)).alias("_winner"),
            count("*").alias("_versions"),
        )
    )
    select_exprs = [
        quoted(name) if name in key else f"_winner.{quoted(name)}"
        for name in df.columns
    ]
    latest_df = deduplicated_df.selectExpr(*select_exprs, "_versions").union(
        duplicate_filter.others(df).selectExpr("*", "1L")
    )
    return (
        latest_df.withColumnRenamed("_versions", count_as)
        if count_as
        else latest_df.drop("_versions")
    )
