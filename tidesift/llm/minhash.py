"""Word shingle sets and MinHash LSH banding for finding similar sets (Broder, 1997; Indyk and Motwani, 1998)."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tidesift.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    run_start_mask,
    splitmix64_mix,
    random_keys,
    concat_ranges,
    segment_sums,
)
from tidesift.llm.words import Words, window_hashes


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit n-gram hashes, stored as a flat ``values`` array with offsets in ``bounds``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, ngram_size: int) -> "ShingleSets":
        """Build each text's set of word n-grams. A text under ``ngram_size`` words yields one; no words yield none."""
        words = Words(texts)
        padded_offsets = lengths_to_offsets(np.maximum(words.counts, ngram_size))
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        n_shingles = np.maximum(words.counts - ngram_size + 1, words.counts > 0)
        values = window_hashes(
            padded_hashes, concat_ranges(padded_offsets[:-1], n_shingles), ngram_size
        )
        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first_occurrence = run_start_mask(values)
        is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
        return cls(
            values[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.bounds)

    def take(self, selection: np.ndarray) -> "ShingleSets":
        """Return the sets selected by a boolean mask or an index array."""
        sizes = self.sizes[selection]
        return ShingleSets(
            self.values[concat_ranges(self.bounds[:-1][selection], sizes)],
            lengths_to_offsets(sizes),
        )

    def fingerprints(self) -> pa.Array:
        """Return a 16-byte fingerprint of each set, used to detect identical sets."""
        hash_sums = [
            segment_sums(values.view(np.int64), self.bounds)
            for values in (self.values, splitmix64_mix(self.values))
        ]
        return binary_array(
            np.column_stack(hash_sums).ravel(), 16 * np.arange(len(self.bounds))
        ).cast(pa.binary())


@dataclass(frozen=True)
class Banding:
    """LSH with ``n_bands`` bands of ``n_rows`` MinHash values. Two sets are candidates if any whole band matches."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the longest bands that achieve ``recall`` at ``threshold``, to minimise false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )
        best = None
        for n_rows in range(1, max_hashes + 1):
            n_bands = (
                math.ceil(math.log1p(-recall) / math.log1p(-(threshold**n_rows)))
                if threshold < 1
                else 1
            )
            if n_bands * n_rows > max_hashes:
                break
            best = cls(n_bands, n_rows)
        if best is None:
            raise ValueError(
                f"A recall of {recall} at {threshold} takes more than {max_hashes} hashes."
            )
        return best

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands

    def buckets(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one row per set with the 64-bit hash of each band. All sets must be non-empty."""
        shingles = (shingle_sets.values >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(shingles)
        # The values are already hashed, so multiplying by a random odd number is enough to permute them.
        multipliers = random_keys(0, self.n_bands * self.n_rows).astype(
            np.uint32
        ) | np.uint32(1)
        buckets = np.repeat(
            random_keys(1, self.n_bands)[:, None], len(shingle_sets.sizes), axis=1
        )
        for hash_index, multiplier in enumerate(multipliers):
            minhashes = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted),
                shingle_sets.bounds[:-1],
            )
            buckets[hash_index // self.n_rows] = splitmix64_mix(
                buckets[hash_index // self.n_rows] + minhashes
            )
        return buckets.T.view(np.int64)
