"""Bloom filtering of rows against an arbitrarily large key set, without shuffling the rows."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from tidesift.functions.expressions import column
from tidesift.scratch import checkpoint

KEY_HASH = "_key_hash"
MAX_WORDS = 1 << 21

_HASHES_PER_BLOCK = 1 << 20
_BUCKET_BITS = 12


def key_hashes(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``KEY_HASH`` of each row. Null is treated as a regular key value."""
    return df.select(_hash_key(key).alias(KEY_HASH))


def find_duplicate_hashes(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct ``KEY_HASH`` values that occur in more than one row.

    Most keys are unique, so an aggregation would hold an entry for nearly every row, ten times the size of its hash,
    and spill. Instead, tasks sort blocks of hashes and shuffle them as arrays, bucketed by their leading bits. Each
    block emits a hot key at most twice, and the receiving task scans one bucket at a time for duplicates.
    """

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch[KEY_HASH].to_numpy())
            n_buffered += len(batch)
            if n_buffered >= _HASHES_PER_BLOCK:
                yield np.concatenate(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield np.concatenate(buffer)

    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(np.sort, iter_blocks(batches)):
            hashes = np.concatenate([block[:2], block[2:][block[2:] != block[:-2]]])
            buckets, offsets = np.unique(
                hashes >> (64 - _BUCKET_BITS), return_index=True
            )
            arrays = pa.ListArray.from_arrays(np.append(offsets, len(hashes)), hashes)
            yield pa.record_batch({"bucket": buckets, "hashes": arrays})

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["hashes"])
        )
        for _, bucket in groupby(rows, itemgetter(0)):
            hashes = np.sort(
                np.concatenate([array.values.to_numpy() for _, array in bucket])
            )
            if len(duplicates := hashes[1:][hashes[1:] == hashes[:-1]]):
                yield pa.record_batch({KEY_HASH: np.unique(duplicates)})

    packed = key_hashes(df, key).mapInArrow(
        pack_buckets, "bucket bigint, hashes array<bigint>"
    )
    return (
        packed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_duplicates, f"{KEY_HASH} bigint")
    )


def _hash_key(key: Sequence[str]) -> Column:
    return xxhash64(*map(column, key))


def _word_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the index of a 64-bit word from the hash's low bits, and a mask of three positions from its high bits."""
    positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return key_hash.bitwiseAND(MAX_WORDS - 1), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


class KeyBloomFilter:
    """A Bloom filter of :func:`key_hashes`, stored in at most ``MAX_WORDS`` rows so that it can always be broadcast.

    Adding keys only raises the false positive rate, so matching rows still need an exact check. Their ``key`` columns
    must have the same types as those used to compute the hashes.
    """

    def __init__(self, hashes: DataFrame, key: Sequence[str]):
        word, mask = _word_index_and_mask(col(KEY_HASH))
        self._words = broadcast(
            checkpoint(
                hashes.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
            )
        )
        word, mask = _word_index_and_mask(_hash_key(key))
        self._matches = (word == col("_word")) & (
            col("_bits").bitwiseOR(mask) == col("_bits")
        )

    def matching(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the set, plus false positives. Equal keys always get the same result."""
        return df.join(self._words, self._matches, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded by :meth:`matching`, whose keys are definitely not in the set."""
        return df.join(self._words, self._matches, "left_anti")
