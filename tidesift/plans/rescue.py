"""Rescuing the good rows of failed chunks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    count,
    desc,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from tidesift.concurrency import run_concurrently
from tidesift.operators.chunks import (
    CHUNK_ID,
    CHUNK_SIZE,
    ROW_SEQ,
    ChunkIndex,
    build_chunk_manifest,
    has_fault,
)
from tidesift.operators.cleaning import drop_missing_coordinates
from tidesift.operators.faults import is_invalid
from tidesift.operators.routing import LoadRules
from tidesift.plans.bootstrap import create_if_absent
from tidesift.plans.destination import Destination
from tidesift.scratch import checkpoint


def bisect_chunks(rows: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Halve chunks until every piece is free of faults or is one faulty row, and return the final pieces.

    ``rows`` has ``chunk_id``, ``row_seq`` and ``faulty``. A piece that holds a row splits exactly when it reaches the
    nearest fault before or after that row. So each row can walk down to its own piece, and no job is run per level.
    """
    upward = (
        Window.partitionBy(CHUNK_ID)
        .orderBy(ROW_SEQ)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    downward = (
        Window.partitionBy(CHUNK_ID)
        .orderBy(desc(ROW_SEQ))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    place_of_fault = when(col("faulty"), col("place"))
    placed = rows.withColumn("place", row_number().over(upward)).withColumns(
        {
            "fault_before": F.max(place_of_fault).over(upward),
            "fault_after": F.min(place_of_fault).over(downward),
            "last_place": F.max("place").over(downward),
        }
    )

    def piece(first: Column, last: Column, depth: Column) -> Column:
        return struct(first.alias("first"), last.alias("last"), depth.alias("depth"))

    def halve(current: Column, depth: Column) -> Column:
        first, last = current["first"], current["last"]
        middle = shiftright(first + last, 1)
        splits = (first < last) & (
            (col("fault_before") >= first) | (col("fault_after") <= last)
        )
        half = when(col("place") <= middle, piece(first, middle, depth)).otherwise(
            piece(middle + 1, last, depth)
        )
        return when(splits, half).otherwise(current)

    depths = sequence(lit(1), lit(chunk_size.bit_length()))
    return (
        placed.withColumn(
            "piece", aggregate(depths, piece(lit(1), col("last_place"), lit(0)), halve)
        )
        .groupBy(CHUNK_ID, "piece.first", "piece.depth")
        .agg(
            F.min(ROW_SEQ).alias("first_row_seq"),
            F.max(ROW_SEQ).alias("last_row_seq"),
            count("*").alias("n_rows"),
            when(bool_or("faulty"), "rejected").otherwise("rescued").alias("outcome"),
        )
        .select(CHUNK_ID, "first_row_seq", "last_row_seq", "n_rows", "depth", "outcome")
    )


def recover_failed_chunks(
    raw: DataFrame, destination: Destination, load_id: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Append the good rows of the chunks with a faulty row to the target, and quarantine only the bad ones.

    Returns the pieces of :func:`bisect_chunks`, which show how the faults lie in each chunk.
    """
    create_if_absent(raw, destination.target)
    failed = ChunkIndex(
        build_chunk_manifest(raw, is_invalid(raw), size=chunk_size), has_fault()
    )
    rows = checkpoint(failed.rows_inside(drop_missing_coordinates(raw)))

    accepted, rejected = LoadRules(
        destination.target.schema(), check_unloaded_text=True
    ).route_rows(rows)
    run_concurrently(
        raw.sparkSession,
        lambda: destination.target.append(accepted, load_id),
        lambda: destination.quarantine.append(rejected, load_id),
    )
    return bisect_chunks(
        rows.select(CHUNK_ID, ROW_SEQ, is_invalid(raw).alias("faulty")), chunk_size
    )
