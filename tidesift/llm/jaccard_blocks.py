"""Pack candidates into bounded-size blocks and verify them by exact Jaccard similarity of their n-gram sets.

Neither step emits pairs. For each set, verification returns the number of linked documents and a representative of
its connected component.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidesift.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffers,
    run_start_mask,
    list_array,
    get_segment_ids,
    find_sorted_indices,
    segment_sums,
)
from tidesift.llm.minhash import ShingleSets

BLOCKS_SCHEMA = (
    "block bigint, family binary, is_clique boolean, ids array<bigint>, copies array<bigint>, "
    "buckets array<bigint>, sizes array<bigint>, shingles binary"
)
LINKS_SCHEMA = "id bigint, n_linked bigint, root bigint"

_COLUMNS_PER_BATCH = 2_048


class Block(NamedTuple):
    """A batch of shingle sets, each with its id, document count (``copies``) and row of LSH buckets."""

    ids: np.ndarray
    copies: np.ndarray
    buckets: np.ndarray
    sets: ShingleSets

    @classmethod
    def from_rows(cls, blocks: pa.Table) -> "Block":
        """Deserialise one or more ``BLOCKS_SCHEMA`` rows into a single block."""
        ids, doc_counts, buckets, sizes = (
            pc.list_flatten(blocks[name]).to_numpy()
            for name in ("ids", "copies", "buckets", "sizes")
        )
        shingles = to_byte_buffers(blocks["shingles"].combine_chunks())[0].view("<u8")
        return cls(
            ids,
            doc_counts,
            buckets.reshape(len(ids), -1),
            ShingleSets(shingles, lengths_to_offsets(sizes)),
        )

    def to_row(self, family: bytes, is_clique: bool) -> pa.Table:
        """Serialise the block as one ``BLOCKS_SCHEMA`` row."""
        list_columns = {
            "ids": self.ids,
            "copies": self.copies,
            "buckets": self.buckets.ravel(),
            "sizes": self.sets.sizes,
        }
        return pa.table(
            {"block": self.ids[:1], "family": [family], "is_clique": [is_clique]}
            | {
                name: list_array(values, np.array([0, len(values)]))
                for name, values in list_columns.items()
            }
            | {"shingles": [self.sets.values.astype("<u8").tobytes()]}
        )

    def take(self, mask: np.ndarray) -> "Block":
        """Return a block containing the sets selected by ``mask``."""
        return Block(
            self.ids[mask], self.copies[mask], self.buckets[mask], self.sets.take(mask)
        )


def pack_cell(cell: pa.Table, ngram_size: int, threshold: Fraction) -> pa.Table:
    """Split a cell of candidates into at most two blocks: a clique and the remaining sets.

    The cell's *centroid* is the set of n-grams found in more than half of its members. Jaccard distance satisfies the
    triangle inequality, so all sets within half the maximum distance of a centroid are linked to each other, even
    across cells. Their ``family`` key is the centroid's fingerprint. The remaining sets use the cell's
    ``neighbourhood`` as their ``family`` key.
    """
    sets = ShingleSets.of_texts(cell["text"].combine_chunks(), ngram_size)
    buckets = (
        cell["buckets"].combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
    )
    candidates = Block(cell["id"].to_numpy(), cell["copies"].to_numpy(), buckets, sets)
    unique_shingles, inverse_indices, shingle_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    in_centroid = 2 * shingle_counts > len(cell)
    centroid = ShingleSets(
        unique_shingles[in_centroid], np.array([0, in_centroid.sum()])
    )
    in_clique = _meets_threshold(
        segment_sums(in_centroid[inverse_indices], sets.bounds),
        sets.sizes,
        centroid.sizes,
        (1 + threshold) / 2,
    )
    block_specs = [
        (in_clique, centroid.fingerprints()[0].as_py(), True),
        (
            ~in_clique,
            cell["neighbourhood"][0].as_py().to_bytes(8, "big", signed=True),
            False,
        ),
    ]
    return pa.concat_tables(
        candidates.take(mask).to_row(*row_args)
        for mask, *row_args in block_specs
        if mask.any()
    )


def verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare a tile's left and right blocks, which may be the same, and return their links as ``LINKS_SCHEMA`` rows."""
    sides = [tile.filter(tile[name]) for name in ("is_left", "is_right")]
    if not all(map(len, sides)):
        return pa.table(
            dict.fromkeys(["id", "n_linked", "root"], pa.array([], pa.int64()))
        )
    left, right = map(Block.from_rows, sides)
    left, right = (
        block.take(np.isin(block.buckets, other.buckets).any(axis=1))
        for block, other in ((left, right), (right, left))
    )
    intersection_sizes = _intersection_sizes(left.sets, right.sets)
    is_link = _meets_threshold(
        intersection_sizes, left.sets.sizes[:, None], right.sets.sizes, threshold
    ) & (left.ids[:, None] != right.ids)
    ids, n_linked, (src, dst) = left.ids, is_link @ right.copies, np.nonzero(is_link)
    if tile["is_left"] != tile["is_right"]:
        ids = np.r_[ids, right.ids]
        n_linked = np.r_[n_linked, left.copies @ is_link]
        dst = dst + len(left.ids)
    roots = _find_component_roots(len(ids), src, dst)
    return pa.table({"id": ids, "n_linked": n_linked, "root": ids[roots]}).filter(
        n_linked > 0
    )


def _meets_threshold(
    intersection_sizes: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    return (
        intersection_sizes * threshold.denominator
        >= (left_sizes + right_sizes - intersection_sizes) * threshold.numerator
    )


def _intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the n-grams common to both sides."""
    sides = []
    for sets in (left, right):
        order = np.argsort(sets.values)
        sides.append(
            (sets.values[order], get_segment_ids(sets.bounds)[order], len(sets.sizes))
        )
    (left_values, _, n_left), (right_values, _, n_right) = sides
    common_shingles = left_values[
        run_start_mask(left_values)
        & (find_sorted_indices(right_values, left_values) >= 0)
    ]

    def build_incidence_matrix(
        columns: np.ndarray, values: np.ndarray, set_indices: np.ndarray, n_sets: int
    ) -> np.ndarray:
        value_slice = slice(
            np.searchsorted(values, columns[0]),
            np.searchsorted(values, columns[-1], side="right"),
        )
        column_indices = find_sorted_indices(columns, values[value_slice])
        matrix = np.zeros((n_sets, len(columns)), np.float32)
        matrix[
            set_indices[value_slice][column_indices >= 0],
            column_indices[column_indices >= 0],
        ] = 1
        return matrix

    intersection_sizes = np.zeros((n_left, n_right), np.int64)
    for start in range(0, len(common_shingles), _COLUMNS_PER_BATCH):
        left_matrix, right_matrix = (
            build_incidence_matrix(
                common_shingles[start : start + _COLUMNS_PER_BATCH], *side
            )
            for side in sides
        )
        intersection_sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return intersection_sizes


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        needs_merge = root[src] != root[dst]
        src = root[src[needs_merge]]
        dst = root[dst[needs_merge]]
    return root
