"""NumPy helpers for ragged arrays, stored as flat values plus the *offsets* that delimit each segment."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def random_keys(seed: int, count: int) -> np.ndarray:
    """Generate ``count`` pseudorandom unsigned 64-bit keys deterministically from ``seed``."""
    initial_state = splitmix64_mix(np.array([seed % 2**64], np.uint64))
    return splitmix64_mix(
        initial_state
        + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to offsets, starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def get_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, modulo 2^64. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal true runs in ``mask``, split at segment boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the ascending array ``sorted_values``, or -1 if not found."""
    if not len(sorted_values):
        return np.full(values.shape, -1)
    indices = np.searchsorted(sorted_values, values)
    return np.where(sorted_values.take(indices, mode="clip") == values, indices, -1)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into one or more contiguous slices, each exceeding ``budget`` by at most its last item's size."""
    split_points = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // budget)
    )[1:]
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of an Arrow string array. Nulls are treated as empty strings."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer or bytes(8), np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from data bytes and offsets. Inverse of :func:`to_byte_buffers`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the Arrow lists within ``lists.flatten()``. Nulls are treated as empty lists."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
