"""Ordered sources that can be read in batches at a cost independent of the number of batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64
from pyspark.sql.types import IntegralType

from tidesift import storage
from tidesift.functions.expressions import column
from tidesift.operators.alignment import require_columns
from tidesift.operators.chunks import (
    FILE_POSITION,
    build_chunk_manifest,
    get_chunk_boundaries,
)
from tidesift.operators.joins import LookupTable
from tidesift.operators.literals import empty_df
from tidesift.operators.ordering import range_index, with_running_sums, with_segment
from tidesift.scratch import checkpoint, checkpoint_with_total, get_scratch_root
from tidesift.session import temporary_setting
from tidesift.sources.parquet import ORIGIN_COLUMNS
from tidesift.vocabulary import COORDINATES

_BUCKETS_PER_CHUNK = 4
_MAX_OPEN_FILES = 16
_ROW_GROUP_BYTES = 8 << 20


class KeyRange(NamedTuple):
    """A half-open range ``[start, end)`` of sort keys. ``None`` leaves that side unbounded."""

    start: int | None = None
    end: int | None = None

    def filter(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` column is within the range."""
        df = df if self.start is None else df.where(column(key) >= self.start)
        return df if self.end is None else df.where(column(key) < self.end)


RangeReader = Callable[[KeyRange], DataFrame]


class ColumnOrderedSource:
    """A source ordered by one of its columns, regardless of physical row order."""

    def __init__(self, scan_df: DataFrame, key: str):
        if not isinstance(
            require_columns(scan_df, [key]).schema[key].dataType, IntegralType
        ):
            raise ValueError(
                f"{key} cannot order the load: it must be an integer column."
            )
        self.key = key
        self._scan = scan_df.drop(*ORIGIN_COLUMNS)

    def rows(self) -> DataFrame:
        """Return all rows."""
        return self._scan

    def ledger(self, df: DataFrame, is_invalid: Column, chunk_size: int) -> DataFrame:
        """Build the chunk manifest for ``df`` from a single pass that checkpoints its keys and validation flags.

        Rows with equal keys share a chunk. Raises ``ValueError`` if a key is null or has more than ``chunk_size`` rows.
        """
        flags_df, n_rows = checkpoint_with_total(
            df.select(
                *map(column, {self.key, *COORDINATES}), is_invalid.alias("_faulty")
            )
        )
        key = column(self.key)

        def has_null_or_oversized_group(group_key: Column) -> bool:
            counts_df = flags_df.groupBy(group_key.alias("group")).count()
            return (
                counts_df.where(
                    col("group").isNull() | (col("count") > chunk_size)
                ).count()
                > 0
            )

        # An oversized key implies an oversized hash bucket, so check buckets first to avoid shuffling valid keys.
        bucket = when(
            key.isNotNull(),
            pmod(xxhash64(key), lit(_BUCKETS_PER_CHUNK * n_rows // chunk_size + 1)),
        )
        if has_null_or_oversized_group(bucket) and has_null_or_oversized_group(key):
            raise ValueError(
                f"{self.key} cannot order the load: it has nulls, or a value that overfills a chunk."
            )
        return build_chunk_manifest(flags_df, col("_faulty"), self.key, chunk_size)

    def cuts(self, n_rows: int) -> list[int]:
        """Return the boundary keys that split the source into ranges of ``n_rows`` rows."""
        return get_chunk_boundaries(self.ledger(self._scan, lit(False), n_rows))

    @contextmanager
    def reader(self, ranges: Sequence[KeyRange]) -> Iterator[RangeReader]:
        """Yield a function that reads any of the given contiguous key ranges.

        A range may span every file, so with multiple ranges a single pass first partitions the rows by range into a
        temporary directory that is deleted on exit. This needs no shuffle: each task keeps one file open per range,
        and sorts its rows only if the number of ranges it encounters exceeds the open file limit.
        """
        if len(ranges) < 2:
            yield lambda key_range: key_range.filter(self._scan, self.key)
            return
        spark = self._scan.sparkSession
        schema = self._scan.schema
        filtered_df = KeyRange(ranges[0].start, ranges[-1].end).filter(
            self._scan, self.key
        )
        indexed_df = filtered_df.withColumn(
            "_range",
            range_index(
                column(self.key), [key_range.start for key_range in ranges[1:]]
            ),
        )
        writer = indexed_df.coalesce(
            spark.sparkContext.defaultParallelism
        ).write.partitionBy("_range")
        with storage.draft_in(spark, get_scratch_root(spark)) as temp_dir:
            with temporary_setting(
                spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
            ):
                writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(temp_dir)

            def read_range(key_range: KeyRange) -> DataFrame:
                partition_dir = f"{temp_dir}/_range={ranges.index(key_range)}"
                has_rows = storage.exists(spark, partition_dir)
                return (
                    spark.read.schema(schema).parquet(partition_dir)
                    if has_rows
                    else empty_df(spark, schema)
                )

            yield read_range


class FileOrderedSource:
    """A source ordered by file name and then by row index. The scan must include ``ORIGIN_COLUMNS``."""

    key = FILE_POSITION

    def __init__(self, scan_df: DataFrame):
        self._scan = scan_df

    @cached_property
    def _files(self) -> LookupTable:
        file_counts_df = with_segment(
            checkpoint(self._scan.groupBy("_file").count()), ["_file"]
        )
        offsets_df = with_running_sums(file_counts_df, ["_file"], _end=col("count"))
        return LookupTable(
            offsets_df.selectExpr(
                "_file", "_end - count AS _first", "_end - 1 AS _last"
            ),
            ["_file"],
        )

    def rows(self, key_range: KeyRange = KeyRange()) -> DataFrame:
        """Return the rows in ``key_range`` with their 0-based ``file_position``, reading only overlapping files."""
        return self.rows_of([self._scan], key_range)[0]

    def rows_of(
        self, scan_dfs: Sequence[DataFrame], key_range: KeyRange
    ) -> list[DataFrame]:
        """Return the :meth:`rows` for each of ``scan_dfs``, which each scan a subset of the files."""
        if key_range != KeyRange():
            files_in_range_df = KeyRange(key_range.start).filter(
                KeyRange(end=key_range.end).filter(self._files.table, "_first"), "_last"
            )
            file_predicate = col("_file").between(
                *files_in_range_df.agg(F.min("_file"), F.max("_file")).first()
            )
            scan_dfs = [scan_df.where(file_predicate) for scan_df in scan_dfs]
        return [
            key_range.filter(self._with_position(scan_df), self.key)
            for scan_df in scan_dfs
        ]

    def _with_position(self, scan_df: DataFrame) -> DataFrame:
        indexed_df = self._files.join(scan_df, "inner", spread_by="_index").withColumn(
            self.key, expr("_first + _index")
        )
        return indexed_df.drop(*ORIGIN_COLUMNS, "_first", "_last")

    def ledger(self, df: DataFrame, is_invalid: Column, chunk_size: int) -> DataFrame:
        """Build the chunk manifest for ``df``."""
        return build_chunk_manifest(df, is_invalid, self.key, chunk_size)

    def cuts(self, n_rows: int) -> list[int]:
        """Return the boundary positions that split the source into ranges of ``n_rows`` rows."""
        [last_position] = self._files.table.agg(F.max("_last")).first()
        return list(range(n_rows, (last_position or 0) + 1, n_rows))

    @contextmanager
    def reader(self, ranges: Sequence[KeyRange]) -> Iterator[RangeReader]:
        """Yield a function that reads any of the given key ranges directly, without a temporary copy."""
        yield self.rows


OrderedSource = ColumnOrderedSource | FileOrderedSource


def make_ordered_source(scan_df: DataFrame, order_by: str | None) -> OrderedSource:
    """Wrap a scan that has ``ORIGIN_COLUMNS`` in a source ordered by ``order_by``, or in file order if it is unset."""
    return (
        ColumnOrderedSource(scan_df, order_by)
        if order_by
        else FileOrderedSource(scan_df)
    )
