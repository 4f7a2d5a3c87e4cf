"""BPE-dropout (Provilkov, Emelianenko and Voita, ACL 2020), made deterministic with a keyed hash.

A priority queue (the *agenda*) holds every adjacent symbol pair that can merge into a vocabulary piece. Pairs are
popped in order of piece rank, with ties going to the leftmost. A merge is dropped if the hash of its position and piece
is below the dropout rate. Otherwise it is applied, and the pairs formed with its two new neighbours are enqueued.

A merge never spans two characters that are not adjacent in any piece, so a text splits into short, independent *runs*.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from tidesift.llm.arrays import splitmix64_mix

TOMBSTONE = -1

# Runs are bucketed by length, padded to these widths and merged in vectorised batches. That is quadratic in the run
# length, so the rare longer runs fall back to a per-run heap. Both paths produce the same result.
_WIDTHS = (2, 4, 6, 8, 12, 16, 32, 64)
_CELLS_PER_BATCH = 1 << 17


class PairTable:
    """An immutable map from id pairs to ids, with vectorised lookup. Missing pairs map to ``n_ids``.

    Each left id has its own hash table, sized so that its right ids do not collide.
    """

    def __init__(self, pairs: Mapping[tuple[int, int], int], n_ids: int):
        right_ids_by_left = defaultdict(list)
        for left, right in pairs:
            right_ids_by_left[left].append(right)
        self._sizes = np.ones(n_ids + 1, np.int32)
        for left, right_ids in right_ids_by_left.items():
            size = len(right_ids)
            while len({right % size for right in right_ids}) < len(right_ids):
                size += 1 + size // 8
            self._sizes[left] = size
        self._bases = np.cumsum(self._sizes, dtype=np.intp) - self._sizes
        self._absent = np.int32(n_ids)
        self._rights, self._values = np.full((2, self._sizes.sum()), n_ids, np.int32)
        left, right = np.array(list(pairs), np.int32).reshape(-1, 2).T
        slots = self._slots(left, right)
        self._rights[slots], self._values[slots] = right, list(pairs.values())

    def _slots(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._bases[left] + right % self._sizes[left]

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the value of each pair. Either id may be the ``n_ids`` sentinel."""
        slots = self._slots(left, right)
        return np.where(self._rights[slots] == right, self._values[slots], self._absent)


class BpeMerger:
    """Applies a vocabulary's BPE merges. ``no_piece`` is the sentinel id for out-of-vocabulary characters."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray):
        self.no_piece = len(scores)
        self._ranks = np.r_[
            np.unique(-scores, return_inverse=True)[1], self.no_piece
        ].astype(np.int32)
        merges = {
            (ids[piece[:split_at]], ids[piece[split_at:]]): merged_id
            for piece, merged_id in ids.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in ids and piece[split_at:] in ids
        }
        adjacent_pairs = {
            (ids[a], ids[b]): 0
            for piece in ids
            for a, b in pairwise(piece)
            if a in ids and b in ids
        }
        self._merges = PairTable(merges, self.no_piece)
        self._side_by_side = PairTable(adjacent_pairs, self.no_piece)

    def merge(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        position_keys: np.ndarray,
        dropout: float,
    ) -> None:
        """Merge the symbols of several texts in place, storing each piece at its first position.

        The piece's other positions are set to ``TOMBSTONE``. ``position_keys`` holds the hash key of each position.
        """
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._side_by_side.get(symbols[:-1], symbols[1:]) == self.no_piece
        )
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        starts = run_offsets[:-1]
        lengths = np.diff(run_offsets)
        for prev_width, width in pairwise((1, *_WIDTHS)):
            runs = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for batch_start in range(0, len(runs), _CELLS_PER_BATCH // width):
                batch = runs[batch_start : batch_start + _CELLS_PER_BATCH // width]
                self._merge_in_step(
                    symbols,
                    starts[batch],
                    lengths[batch],
                    width,
                    position_keys,
                    dropout,
                )
        for run in np.flatnonzero(lengths > _WIDTHS[-1]):
            run_slice = slice(run_offsets[run], run_offsets[run + 1])
            symbols[run_slice] = self._merge_by_heap(
                symbols[run_slice].tolist(), position_keys[run_slice], dropout
            )

    def _merge_in_step(
        self, symbols, starts, lengths, width: int, position_keys, dropout: float
    ) -> None:
        """Merge a batch of runs, stored as grid columns padded at both ends. Each iteration pops one pair per run."""
        n_runs, n_rows = len(starts), width + 2
        rows = np.arange(n_rows, dtype=np.int32)[:, None]
        has_symbol = (rows > 0) & (rows <= lengths)
        positions = (starts - 1 + rows)[has_symbol]
        grid = np.full((n_rows, n_runs), self.no_piece, np.int32)
        grid[has_symbol] = symbols[positions]
        empty_entry = self.no_piece * n_rows
        queues = np.full_like(grid, empty_entry)
        queues[1:-2] = (
            self._ranks[self._merges.get(grid[1:-2], grid[2:-1])] * n_rows + rows[1:-2]
        )

        cells, entries = grid.ravel(), queues.ravel()
        next_index = np.arange(n_runs, grid.size + n_runs)
        prev_index = np.arange(-n_runs, grid.size - n_runs)
        while len(
            active_runs := np.flatnonzero(
                (min_entries := queues.min(axis=0)) < empty_entry
            )
        ):
            row = min_entries[active_runs] % n_rows
            left = row * n_runs + active_runs
            right = next_index[left]
            pieces = self._merges.get(cells[left], cells[right])
            entries[left] = empty_entry
            accepted = np.flatnonzero(
                ~is_merge_dropped(
                    position_keys[starts[active_runs] + row - 1], pieces, dropout
                )
            )
            row = row[accepted]
            left = left[accepted]
            right = right[accepted]
            pieces = pieces[accepted]
            before = prev_index[left]
            after = next_index[right]
            cells[left], cells[right], entries[right] = pieces, TOMBSTONE, empty_entry
            next_index[left], prev_index[after] = after, left
            entries[before] = (
                self._ranks[self._merges.get(cells[before], pieces)] * n_rows
                + before // n_runs
            )
            entries[left] = (
                self._ranks[self._merges.get(pieces, cells[after])] * n_rows + row
            )
        symbols[positions] = grid[has_symbol]

    def _merge_by_heap(
        self, run: list[int], position_keys: np.ndarray, dropout: float
    ) -> list[int]:
        """Merge a single run of any length using a heap. Stale entries are discarded lazily when popped."""
        cells = [self.no_piece, *run, self.no_piece]
        next_index = list(range(1, len(cells) + 1))
        prev_index = list(range(-1, len(cells) - 1))
        heap, merge_cache = [], {}

        def enqueue_pair(left: int) -> None:
            pair = cells[left], cells[next_index[left]]
            if pair not in merge_cache:
                piece = int(self._merges.get(*pair))
                merge_cache[pair] = int(self._ranks[piece]), piece
            rank, piece = merge_cache[pair]
            if piece != self.no_piece:
                heapq.heappush(heap, (rank, left, pair, piece))

        for position in range(1, len(run)):
            enqueue_pair(position)
        while heap:
            _, left, pair, piece = heapq.heappop(heap)
            right = next_index[left]
            if (cells[left], cells[right]) != pair or is_merge_dropped(
                position_keys[left - 1 : left], piece, dropout
            )[0]:
                continue
            cells[left], cells[right] = piece, TOMBSTONE
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            enqueue_pair(prev_index[left])
            enqueue_pair(left)
        return cells[1:-1]


def is_merge_dropped(
    position_keys: np.ndarray, pieces: np.ndarray | int, dropout: float
) -> np.ndarray:
    """Return a mask of the merges skipped by dropout, based on a hash of each position key and merged piece."""
    hashes = splitmix64_mix(
        position_keys + (np.asarray(pieces, np.uint64) << np.uint64(32))
    )
    return hashes >> np.uint64(32) < np.uint64(dropout * 2**32)
