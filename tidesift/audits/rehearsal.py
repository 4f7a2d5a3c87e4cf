"""Dry-run audits that predict the outcome of a chunked load. Only rows with coordinates can count as invalid."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    row_number,
    when,
)

from tidesift.functions.expressions import text_literal
from tidesift.operators.chunks import (
    CHUNK_ID,
    CHUNK_SIZE,
    ROW_SEQ,
    ChunkIndex,
    assign_chunks,
    build_chunk_manifest,
    has_fault,
)
from tidesift.operators.cleaning import (
    drop_missing_coordinates,
    has_coordinates,
    repair_values,
)
from tidesift.operators.faults import build_validation_checks, is_invalid
from tidesift.operators.literals import single_row_df
from tidesift.scratch import checkpoint

CANDIDATE_CHUNK_SIZES = (100, 1_000, 10_000, 100_000)


def load_dry_run(raw_df: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Count the rows per dataset that would be dropped, fail validation, be rejected with a failed chunk, or load."""
    has_coords = has_coordinates(raw_df)
    flags_df = raw_df.select(
        ROW_SEQ,
        "dataset_id",
        has_coords.alias("located"),
        (has_coords & is_invalid(raw_df)).alias("faulty"),
    )
    chunk_counts_df = (
        assign_chunks(flags_df, size=chunk_size)
        .groupBy(CHUNK_ID, "dataset_id")
        .agg(
            count("*").alias("read"),
            count_if("located").alias("kept"),
            count_if("faulty").alias("bad"),
        )
        .withColumn("chunk_fails", F.max("bad").over(Window.partitionBy(CHUNK_ID)) > 0)
    )
    valid_count = col("kept") - col("bad")
    return chunk_counts_df.groupBy("dataset_id").agg(
        F.sum("read").alias("rows_read"),
        F.sum(col("read") - col("kept")).alias("rows_dropped"),
        F.sum("bad").alias("rows_faulty"),
        F.sum(when(col("chunk_fails"), valid_count).otherwise(0)).alias(
            "rows_held_back"
        ),
        F.sum(when(col("chunk_fails"), 0).otherwise(valid_count)).alias("rows_loaded"),
    )


def reject_reason_summary(raw_df: DataFrame) -> DataFrame:
    """Return the invalid row count and the first failing ``row_seq`` per dataset, column and reason."""
    violations_sql = ", ".join(
        f"IF({check.sql}, struct({text_literal(check.column)} AS column_name, '{check.reason}' AS reason), NULL)"
        for check in build_validation_checks(raw_df.schema)
    )
    exploded_violations = inline(
        expr(f"array({violations_sql})").cast(
            "array<struct<column_name: string, reason: string>>"
        )
    )
    return (
        drop_missing_coordinates(raw_df)
        .where(is_invalid(raw_df))
        .select("dataset_id", ROW_SEQ, exploded_violations)
        .where(col("reason").isNotNull())
        .groupBy("dataset_id", "column_name", "reason")
        .agg(count("*").alias("n_rows"), F.min(ROW_SEQ).alias("first_row_seq"))
    )


def chunk_size_tradeoff(
    raw_df: DataFrame, chunk_sizes: Sequence[int] = CANDIDATE_CHUNK_SIZES
) -> DataFrame:
    """For each chunk size, count the empty and failed chunks and the valid rows that would be loaded or rejected.

    Rows are sorted once into base chunks sized by the GCD of ``chunk_sizes``, which are then aggregated for each size.
    """
    base_size = math.gcd(*chunk_sizes)
    exploded_sizes = explode(lit(sorted(set(chunk_sizes))).cast("array<bigint>")).alias(
        "chunk_size"
    )
    chunks_df = (
        build_chunk_manifest(raw_df, is_invalid(raw_df), size=base_size)
        .select("*", exploded_sizes)
        .groupBy("chunk_size", expr(f"{CHUNK_ID} * {base_size} DIV chunk_size"))
        .agg(F.sum("rows_processed").alias("kept"), F.sum("rows_faulty").alias("bad"))
    )
    is_failed = col("bad") > 0
    all_sizes_df = single_row_df(raw_df.sparkSession).select(exploded_sizes)
    return (
        chunks_df.select("chunk_size", "kept", "bad")
        .unionByName(all_sizes_df, allowMissingColumns=True)
        .groupBy("chunk_size")
        .agg(
            count("kept").alias("n_chunks"),
            count_if(col("kept") == 0).alias("n_empty"),
            count_if(is_failed).alias("n_failed"),
            F.sum(when(~is_failed, col("kept")).otherwise(0)).alias("rows_loaded"),
            F.sum(when(is_failed, col("kept") - col("bad")).otherwise(0)).alias(
                "rows_held_back"
            ),
        )
    )


def failure_sample(
    raw_df: DataFrame,
    columns: Sequence[str],
    n_rows: int = 3,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return the first ``n_rows`` rows with coordinates from each chunk that would fail.

    Each row includes the cleaned ``columns`` and the ``row_seq`` of its chunk's first invalid row.
    """
    manifest_df = checkpoint(
        build_chunk_manifest(raw_df, is_invalid(raw_df), size=chunk_size)
    )
    failed_chunk_rows_df = ChunkIndex(manifest_df, has_fault()).rows_inside(
        drop_missing_coordinates(raw_df).select(ROW_SEQ, *columns)
    )
    return (
        failed_chunk_rows_df.withColumn(
            "position", row_number().over(Window.partitionBy(CHUNK_ID).orderBy(ROW_SEQ))
        )
        .where(col("position") <= n_rows)
        .transform(repair_values)
        .join(manifest_df.select(CHUNK_ID, "first_faulty_row_seq"), CHUNK_ID)
        .select(CHUNK_ID, "position", ROW_SEQ, *columns, "first_faulty_row_seq")
    )
