"""Stratified sampling for manual inspection before a load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from tidesift.operators.cleaning import drop_missing_coordinates


def inspection_sample(
    raw_df: DataFrame, columns: Sequence[str], n_rows: int = 20, seed: int = 0
) -> DataFrame:
    """Sample ``n_rows`` rows with coordinates per dataset, uniformly without replacement, keeping the raw ``columns``.

    Rows are selected by the smallest hash of the seed and ``row_seq``, so the sample is independent of the storage
    layout. Spark applies the limit in each task before the shuffle, so only the top-ranked candidates are shuffled.
    """
    georeferenced_df = drop_missing_coordinates(raw_df)
    dataset_window = Window.partitionBy("dataset_id")
    dataset_counts_df = georeferenced_df.groupBy("dataset_id").agg(
        count("*").alias("n_located")
    )
    return (
        georeferenced_df.withColumn(
            "_draw",
            row_number().over(
                dataset_window.orderBy(xxhash64(lit(seed), "row_seq"), "row_seq")
            ),
        )
        .where(col("_draw") <= n_rows)
        .withColumn("sample_no", row_number().over(dataset_window.orderBy("row_seq")))
        .join(dataset_counts_df, "dataset_id")
        .select("dataset_id", "sample_no", "n_located", "row_seq", *columns)
    )
