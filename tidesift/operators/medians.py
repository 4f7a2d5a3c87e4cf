"""Exact medians for groups of any size. Spark's built-in ``median`` collects all values of a group in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from tidesift.operators.joins import LookupTable
from tidesift.operators.ordering import SEGMENT, with_segment


def exact_medians(df: DataFrame, group: str, value: str, spread_by: str) -> DataFrame:
    """Return one row per ``group`` with the ``median`` of ``value``, averaging the middle two for an even count.

    Values are range-partitioned into segments, whose row counts identify the one or two containing a group's median.
    Only those are sorted. Groups and values must not be null or NaN. The ``spread_by`` column is used for salting and
    must vary within a group.
    """
    segmented = with_segment(df.select(group, value, spread_by), [group, value])
    contains_median = (col("upto") >= col("lower_place")) & (
        col("upto") - col("count") < col("upper_place")
    )

    segment_window = Window.partitionBy(group).orderBy(SEGMENT)
    n_values = F.sum("count").over(Window.partitionBy(group))
    median_segments = (
        segmented.groupBy(group, SEGMENT)
        .count()
        .withColumns(
            {
                "upto": F.sum("count").over(segment_window),
                "lower_place": shiftright(n_values + 1, 1),
                "upper_place": shiftright(n_values, 1) + 1,
            }
        )
        .where(contains_median)
        .select(
            group,
            SEGMENT,
            "lower_place",
            "upper_place",
            (col("upto") - col("count")).alias("before"),
        )
    )

    value_window = Window.partitionBy(group, SEGMENT).orderBy(value)
    return (
        LookupTable(median_segments, [group, SEGMENT])
        .join(segmented, "inner", spread_by)
        .groupBy(group, SEGMENT, "lower_place", "upper_place", "before", value)
        .count()
        .withColumn("upto", col("before") + F.sum("count").over(value_window))
        .where(contains_median)
        .groupBy(group)
        .agg((F.min(value) / 2 + F.max(value) / 2).alias("median"))
    )
