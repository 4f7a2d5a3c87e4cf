"""Running sums and lags over groups that may be too large for a single task.

Each group is ordered by a sequence number that is unique within it, such as the chunk number in a run. That number
splits the group into blocks of at most ``2 ** BLOCK_BITS`` rows. Window functions run within each block, and a second
window over one aggregate row per block carries the result across blocks. Rows and aggregates are co-partitioned on the
join keys, so the join needs no additional shuffle of the rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, max_by, shiftright

BLOCK_BITS = 14

_BLOCK = "_block"
_CARRY_OVER = "_carried"


def _with_block_carry_over(
    df: DataFrame,
    group: str,
    order_by: str,
    block_agg: Column,
    carry_fn: Callable[[Column, WindowSpec], Column],
) -> DataFrame:
    """Add each row's block ID and carry-over, computed by ``carry_fn`` from the group's ``block_agg`` values."""
    partitioned = df.withColumn(_BLOCK, shiftright(order_by, BLOCK_BITS)).repartition(
        group, _BLOCK
    )
    agg_df = partitioned.groupBy(group, _BLOCK).agg(block_agg.alias(_CARRY_OVER))
    carry_over = agg_df.withColumn(
        _CARRY_OVER,
        carry_fn(col(_CARRY_OVER), Window.partitionBy(group).orderBy(_BLOCK)),
    )
    # Without the hint, Spark may broadcast the rows and run their windows in the single task holding the aggregates.
    return partitioned.join(carry_over.hint("shuffle_hash"), [group, _BLOCK], "left")


def with_group_running_sum(
    df: DataFrame, group: str, order_by: str, name: str, value: Column
) -> DataFrame:
    """Add the running sum of the non-null ``value`` within each group, including the current row."""

    def sum_preceding_blocks(block_total: Column, window: WindowSpec) -> Column:
        return (
            F.sum(block_total).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - block_total
        )

    running_window = (
        Window.partitionBy(group, _BLOCK)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _with_block_carry_over(df, group, order_by, F.sum(value), sum_preceding_blocks)
        .withColumn(name, F.sum(value).over(running_window) + col(_CARRY_OVER))
        .drop(_BLOCK, _CARRY_OVER)
    )


def with_group_lag(
    df: DataFrame, group: str, order_by: str, name: str, value: Column
) -> DataFrame:
    """Add the non-null ``value`` from the previous row in the group; null for the group's first row."""
    block_lag = lag(value).over(Window.partitionBy(group, _BLOCK).orderBy(order_by))
    return (
        _with_block_carry_over(
            df,
            group,
            order_by,
            max_by(value, order_by),
            lambda last, w: lag(last).over(w),
        )
        .withColumn(name, coalesce(block_lag, col(_CARRY_OVER)))
        .drop(_BLOCK, _CARRY_OVER)
    )
