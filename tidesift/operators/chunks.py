"""Split data into chunks: numbered ranges of consecutive rows that load or fail as a unit.

Numbering rows requires a sort, which is too expensive on full records. Only the sort key and two flags are sorted,
then aggregated into a *manifest* with one row per chunk. Records are mapped to chunks by a range join with it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, count_if, expr, lit, when

from tidesift.functions.expressions import column
from tidesift.operators.cleaning import has_coordinates
from tidesift.operators.joins import broadcast_if_small
from tidesift.operators.ordering import (
    MAX_SEGMENTS,
    range_index,
    sample_range_bounds,
    with_position,
)
from tidesift.scratch import checkpoint

CHUNK_SIZE = 10_000
CHUNK_ID = "chunk_id"
ROW_SEQ = "row_seq"
FILE_POSITION = "file_position"


def assign_chunks(
    df: DataFrame, order_by: str = ROW_SEQ, size: int = CHUNK_SIZE
) -> DataFrame:
    """Add a zero-based ``chunk_id``, ordered by the unique key ``order_by``. Gaps in the key do not affect chunk size.

    This shuffles all of ``df`` unless the key is ``FILE_POSITION``, which is contiguous.
    """
    if size < 1:
        raise ValueError(f"A chunk must hold at least one row, not {size}.")
    if order_by == FILE_POSITION:
        return df.withColumn(CHUNK_ID, expr(f"{FILE_POSITION} DIV {size}"))
    return with_position(df, [order_by], CHUNK_ID).withColumn(
        CHUNK_ID, expr(f"{CHUNK_ID} DIV {size}")
    )


def build_chunk_manifest(
    df: DataFrame,
    fault_condition: Column | None = None,
    order_by: str = ROW_SEQ,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return one row per chunk of ``df``, chunked by the unique integer key ``order_by`` before any filtering.

    ``rows_read`` counts all rows, ``rows_processed`` counts rows with coordinates, and ``rows_faulty`` counts rows
    with coordinates that match ``fault_condition``.
    """
    key = column(order_by)
    flags = df.select(
        key.cast("bigint").alias(order_by),
        has_coordinates(df).alias("located"),
        (lit(False) if fault_condition is None else fault_condition).alias("faulty"),
    )
    is_faulty = col("located") & col("faulty")
    return (
        assign_chunks(flags, order_by, size)
        .groupBy(CHUNK_ID)
        .agg(
            F.min(key).alias("first_row_seq"),
            F.max(key).alias("last_row_seq"),
            count("*").alias("rows_read"),
            count_if("located").alias("rows_processed"),
            count_if(is_faulty).alias("rows_faulty"),
            F.min(when(is_faulty, key)).alias("first_faulty_row_seq"),
        )
    )


def chunk_row_counts(
    df: DataFrame, order_by: str = ROW_SEQ, size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each chunk's key range and row counts. A chunk is ``skipped`` if none of its rows have coordinates."""
    return build_chunk_manifest(df, None, order_by, size).select(
        CHUNK_ID,
        "first_row_seq",
        "last_row_seq",
        "rows_read",
        "rows_processed",
        (col("rows_processed") == 0).alias("skipped"),
    )


def skip_empty_chunks(manifest: DataFrame) -> DataFrame:
    """Drop chunks with no rows to load. Chunks are not renumbered, so IDs may have gaps."""
    return manifest.where(col("rows_processed") > 0)


def has_fault() -> Column:
    """Return whether a chunk in the manifest has any faulty rows with coordinates."""
    return col("rows_faulty") > 0


def get_chunk_boundaries(manifest: DataFrame, step: int = 1) -> list[int]:
    """Return the sorted boundary keys that split the manifest into groups of ``step`` chunks."""
    start_keys = manifest.where(
        (col(CHUNK_ID) > 0) & (col(CHUNK_ID) % step == 0)
    ).select("first_row_seq")
    return sorted(key for (key,) in start_keys.collect())


def _make_bin_function(
    manifest: DataFrame, order_by: str
) -> Callable[[Column], Column]:
    """Return a key-to-bin function. ``FILE_POSITION`` is contiguous, so division by chunk size replaces the search."""
    if order_by == FILE_POSITION:
        [size] = manifest.selectExpr(
            f"max(IF({CHUNK_ID} > 0, first_row_seq DIV {CHUNK_ID}, last_row_seq + 1))"
        ).first()
        return lambda key: call_function("div", key, lit(size or 1))
    bounds = sample_range_bounds(manifest, ["first_row_seq"], MAX_SEGMENTS)
    return lambda key: range_index(key, bounds)


class ChunkIndex:
    """Maps rows, wherever they are stored, to the manifest chunks matching ``chunk_filter`` (all chunks by default).

    The range join runs as an equi-join on *bins* of the key. Bin boundaries are sampled from the chunks' first keys,
    so bins have similar row counts regardless of key distribution, and each chunk falls in a single bin. Records are
    not shuffled as long as the index (one row per selected chunk) is small enough to broadcast.
    """

    def __init__(
        self,
        manifest: DataFrame,
        chunk_filter: Column | None = None,
        order_by: str = ROW_SEQ,
    ):
        manifest = checkpoint(manifest)
        key = column(order_by)
        get_bin = _make_bin_function(manifest, order_by)
        chunks = manifest if chunk_filter is None else manifest.where(chunk_filter)
        key_ranges = chunks.selectExpr(
            CHUNK_ID, "first_row_seq AS _first", "last_row_seq AS _last"
        )
        self.entries = broadcast_if_small(
            key_ranges.withColumn("_bin", get_bin(col("_first")))
        )
        self._within = (get_bin(key) == col("_bin")) & key.between(
            col("_first"), col("_last")
        )

    def rows_inside(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` in the selected chunks, with their ``chunk_id``."""
        return df.join(self.entries, self._within).drop("_bin", "_first", "_last")

    def rows_outside(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are not in any selected chunk."""
        return df.join(self.entries, self._within, "left_anti")
