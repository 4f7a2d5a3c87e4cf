"""Row positions, running sums and lags over a global ordering, without moving all data to a single partition.

A window with no partition key runs in a single task. Instead, this module samples the sort key to range-partition the
table into *segments* of similar size. Window functions run within each segment, and one aggregate row per segment, at
most ``MAX_SEGMENTS`` in total, carries the result across boundaries. A row's segment is a pure function of its key, so
task retries are consistent and no caching is required. The input is scanned several times: checkpoint it first if it is
expensive to compute or non-deterministic.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, LongType

from tidesift.functions.expressions import array_literal, column, evaluate_once, quoted

SEGMENT = "_segment"
MAX_SEGMENTS = 32_768

_ROWS_PER_SEGMENT = 2_000_000
_MIN_SEGMENTS = 64
_SAMPLES_PER_SEGMENT = 16
_ROWS_PER_BLOCK = 4_096


def _sort_key(keys: Sequence[str]) -> Column:
    return column(keys[0]) if len(keys) == 1 else struct(*map(column, keys))


def sample_range_bounds(
    df: DataFrame, keys: Sequence[str], n_ranges: int | None = None
) -> list:
    """Return ascending key bounds that split ``df`` into at most ``n_ranges`` ranges of similar size.

    Keys must be numbers or strings, and never null or NaN. The sample size scales with ``n_ranges``, not the row count.
    """
    key_values = df.select(_sort_key(keys))
    n_rows = key_values.count()
    n_ranges = min(
        n_ranges or max(_MIN_SEGMENTS, n_rows // _ROWS_PER_SEGMENT), MAX_SEGMENTS
    )
    sample_size = _SAMPLES_PER_SEGMENT * max(n_ranges, _MIN_SEGMENTS)
    sample = sorted(
        row[0]
        for row in key_values.sample(
            sample_size / max(n_rows, sample_size), seed=0
        ).collect()
    )
    return (
        sorted(
            {sample[len(sample) * index // n_ranges] for index in range(1, n_ranges)}
        )
        if sample
        else []
    )


def with_segment(
    df: DataFrame, keys: Sequence[str], n_segments: int | None = None
) -> DataFrame:
    """Add a ``SEGMENT`` ID that is non-decreasing in ``keys``, using a binary search over sampled range bounds."""
    bounds = sample_range_bounds(df, keys, n_segments)
    if not bounds:
        return df.withColumn(SEGMENT, lit(0))
    keyed = df.withColumn("_key", _sort_key(keys))
    json_bounds = [
        bound.asDict() if isinstance(bound, Row) else bound for bound in bounds
    ]
    with_bounds = keyed.withColumn(
        "_cuts", array_literal(json_bounds, keyed.schema["_key"].dataType)
    )

    # Unroll the search into one column per step so Spark can use codegen; a higher-order function would be interpreted.
    n_steps = len(bounds).bit_length()
    search_exprs = [
        f"_passed{step + 1} + IF(_key >= get(_cuts, _passed{step + 1} + {2**step - 1}), {2**step}, 0) AS _passed{step}"
        for step in reversed(range(n_steps))
    ]
    search_df = with_bounds.selectExpr("*", f"0 AS _passed{n_steps}", *search_exprs)
    return search_df.select(
        *map(quoted, df.columns), evaluate_once(col("_passed0")).alias(SEGMENT)
    )


def range_index(key: Column, bounds: list[int]) -> Column:
    """Return the number of ascending ``bounds`` that are less than or equal to the integer ``key``.

    This binary search is a single expression. Spark interprets it, but unlike :func:`with_segment` it avoids copying
    rows, which matters more for full-width records.
    """
    bounds_array = array_literal(bounds, LongType())
    steps = array_literal(
        [2**step for step in reversed(range(len(bounds).bit_length()))], IntegerType()
    )

    def advance(index: Column, step: Column) -> Column:
        return when(key >= get(bounds_array, index + step - 1), index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def _collect_segment_aggregates(
    segmented: DataFrame, aggregates: Sequence[Column]
) -> list[Row | None]:
    """Collect one row of ``aggregates`` per segment, in segment order; ``None`` for an empty segment."""
    rows_by_segment = {
        row[SEGMENT]: row
        for row in segmented.groupBy(SEGMENT).agg(*aggregates).collect()
    }
    return [
        rows_by_segment.get(segment)
        for segment in range(max(rows_by_segment, default=-1) + 1)
    ]


def with_running_sums(
    segmented: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Add a running sum of each non-null integer column in ``values``, ordered by ``keys`` and including ties."""
    totals = _collect_segment_aggregates(
        segmented, [F.sum(value).alias(name) for name, value in values.items()]
    )
    running_window = Window.partitionBy(SEGMENT).orderBy(*map(column, keys))

    def running_sum(name: str) -> Column:
        offsets = list(
            accumulate((row[name] if row else 0 for row in totals), initial=0)
        )
        return (
            F.sum(values[name]).over(running_window)
            + array_literal(offsets, LongType())[col(SEGMENT)]
        )

    return segmented.withColumns({name: running_sum(name) for name in values})


def with_lag(
    segmented: DataFrame, keys: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the non-null integer ``value`` from the previous row; null for the first row. ``keys`` must be unique."""
    last_values = _collect_segment_aggregates(
        segmented, [max_by(value, _sort_key(keys)).alias(name)]
    )
    carry_over = list(
        accumulate([None, *last_values], lambda prev, row: row[name] if row else prev)
    )
    segment_lag = lag(value).over(
        Window.partitionBy(SEGMENT).orderBy(*map(column, keys))
    )
    return segmented.withColumn(
        name, coalesce(segment_lag, array_literal(carry_over, LongType())[col(SEGMENT)])
    )


def with_position(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add each row's zero-based position when ordered by ``keys``. Tied rows all get their highest position."""
    ranked = with_running_sums(with_segment(df, keys), keys, **{name: lit(1)})
    return ranked.withColumn(name, column(name) - 1).drop(SEGMENT)


def with_rolling_mean(
    df: DataFrame,
    value: str,
    position: str,
    name: str,
    window_size: int,
    min_rows: int = 1,
    in_order: bool = False,
) -> DataFrame:
    """Add the mean of ``value`` over the current and ``window_size - 1`` preceding rows; null below ``min_rows`` rows.

    ``position`` must number the rows without gaps. Rows are split into blocks, and the trailing rows of each block are
    replicated into the next, so that every window frame fits within one block. ``in_order`` range-partitions the
    blocks, which leaves the result sorted by position without an additional shuffle.
    """
    block_size = max(_ROWS_PER_BLOCK, window_size)
    source_block = floor(column(position) / block_size)
    last_block = floor((column(position) + (window_size - 1)) / block_size)
    window = (
        Window.partitionBy("_block")
        .orderBy(column(position))
        .rowsBetween(1 - window_size, 0)
    )
    mean = when(
        count(column(value)).over(window) >= min_rows, avg(column(value)).over(window)
    )
    blocks = df.withColumn("_block", explode(sequence(source_block, last_block)))
    if in_order:
        blocks = blocks.repartitionByRange("_block")
    return (
        blocks.withColumn(name, mean)
        .where(col("_block") == source_block)
        .drop("_block")
    )
