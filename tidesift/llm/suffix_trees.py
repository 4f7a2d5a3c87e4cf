"""Select the suffixes for one partition of a sparse word-level suffix tree and find the repeats within it.

A full suffix tree would shuffle every word once for each window that contains it. Instead, the tree only indexes
suffixes that start at an *anchor* (minimizer): the position of the n-gram with the smallest hash in a window. The
anchor depends only on the window's words, so identical windows have their anchors at the same offset and no repeat is
missed. Adjacent windows usually share an anchor.

Each suffix is shuffled with its *context*: the words of the windows that selected it. ``lead`` is the number of context
words before the anchor. Hashes are only used to select anchors and groups; passages are compared on their actual words.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tidesift.llm.arrays import run_start_mask, find_sorted_indices
from tidesift.llm.words import Words, window_hashes

_CORPUS_ORDER = [("rank", "ascending"), ("tie", "ascending"), ("start", "ascending")]
_SPAN_COLUMNS = ["rank", "tie", "start", "end"]
_LEAF = -1


def anchor_width(window: int) -> int:
    """Return the anchor n-gram size: the number of words every window is guaranteed to contain from its anchor."""
    return max(1, window // 4)


class AnchoredTexts:
    """The sliding windows of a batch of texts and the anchor of each window."""

    def __init__(self, texts: pa.Array, window: int):
        self._words, self._window = Words(texts), window
        self._hashes = self._words.hashes()
        self._starts = self._words.window_starts(window)

        width = anchor_width(window)
        positions = np.arange(max(len(self._hashes) - width + 1, 0))
        minimizers = (
            window_hashes(self._hashes, positions, width).view(np.int64) >> 32 << 32
        ) | positions
        n_covered, n_candidates = 1, window - width + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step
        self._anchor_of_window = minimizers[self._starts] & 0xFFFFFFFF
        self._is_new_anchor = run_start_mask(self._anchor_of_window)
        self.anchors = self._anchor_of_window[self._is_new_anchor]

    def prefixes(self, anchors: np.ndarray, length: int) -> np.ndarray:
        """Hash the first ``length`` words of each suffix starting at ``anchors``."""
        return window_hashes(self._hashes, anchors, length).view(np.int64)

    def suffixes(
        self, frequent_prefixes: np.ndarray, n_groups: int, group_range: range
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return the suffixes whose group is in ``group_range``; ``text`` is the index of the source text.

        Each suffix is grouped by its shortest prefix that is not in ``frequent_prefixes``. If every prefix up to the
        anchor width is frequent, each of its windows is emitted separately and grouped by the hash of the full window.
        """
        prefixes = np.empty(len(self.anchors), np.int64)
        skewed = np.arange(len(self.anchors))
        for length in range(1, anchor_width(self._window) + 1):
            prefixes[skewed] = self.prefixes(self.anchors[skewed], length)
            skewed = skewed[
                find_sorted_indices(frequent_prefixes, prefixes[skewed]) >= 0
            ]
        anchor_ids = np.cumsum(self._is_new_anchor) - 1
        needs_split = np.isin(anchor_ids, skewed, kind="table")
        first_window = np.flatnonzero(self._is_new_anchor | needs_split)
        first_word = self._starts[first_window]
        is_split = needs_split[first_window]
        end_word = (
            first_word
            + np.diff(first_window, append=len(self._starts))
            + (self._window - 1)
        )
        keys = prefixes[anchor_ids[first_window]]
        keys[is_split] = self.prefixes(first_word[is_split], self._window)

        group_ids = keys % n_groups
        selected = np.flatnonzero(
            (group_ids >= group_range.start) & (group_ids < group_range.stop)
        )
        first_word = first_word[selected]
        end_word = end_word[selected]
        text_ids = np.searchsorted(self._words.bounds, first_word, side="right") - 1
        word_bytes, word_offsets = self._words.spaced()
        byte_ranges = zip(
            word_offsets[first_word].tolist(), word_offsets[end_word].tolist()
        )
        return {
            "text": text_ids,
            "group": group_ids[selected].astype(np.int32),
            "start": (first_word - self._words.bounds[text_ids]).astype(np.int32),
            "end": (end_word - self._words.bounds[text_ids]).astype(np.int32),
            "lead": (
                self._anchor_of_window[first_window[selected]] - first_word
            ).astype(np.int32),
            "context": pa.array(
                [word_bytes[start:end] for start, end in byte_ranges], pa.binary()
            ),
        }


def split_duplicate_contexts(suffixes: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Deduplicate suffixes by context, returning the first occurrences and the later duplicates."""
    sorted_suffixes = suffixes.sort_by(_CORPUS_ORDER)
    context_ids = (
        sorted_suffixes["context"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    first_rows = np.unique(context_ids, return_index=True)[1]
    positions = _corpus_positions(sorted_suffixes)
    return sorted_suffixes.take(first_rows), sorted_suffixes.filter(
        positions > positions[first_rows[context_ids]]
    )


def find_repeats_in_group(
    batches: Iterable[pa.RecordBatch], window: int, group_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans in a group's contexts that duplicate earlier text.

    The buffer is deduplicated whenever the group exceeds its size limit, so memory use does not grow with the number
    of times a passage is repeated across the corpus.
    """
    buffer, limit = None, 4 * group_size
    for batch in batches:
        incoming = pa.table(batch)
        yield from incoming.filter(incoming["context"].is_null()).select(
            _SPAN_COLUMNS
        ).to_batches()
        buffer = (
            incoming.drop_null()
            if buffer is None
            else pa.concat_tables([buffer, incoming.drop_null()])
        )
        if len(buffer) > limit:
            buffer, duplicates = split_duplicate_contexts(buffer)
            limit = max(limit, 2 * len(buffer))
            yield from duplicates.select(_SPAN_COLUMNS).to_batches()
    if buffer:
        yield from _find_repeats_in_subtree(
            buffer.sort_by(_CORPUS_ORDER), window
        ).to_batches()


def _corpus_positions(sorted_suffixes: pa.Table) -> np.ndarray:
    """Return a sortable corpus position for the first word of each context. The input must be in corpus order."""
    is_new_doc = run_start_mask(sorted_suffixes["rank"].to_numpy()) | run_start_mask(
        sorted_suffixes["tie"].to_numpy()
    )
    return (np.cumsum(is_new_doc) << 32) + sorted_suffixes["start"].to_numpy()


def _find_repeats_in_subtree(suffixes: pa.Table, window: int) -> pa.Table:
    """Find the longest span around each suffix's anchor that is covered by windows seen earlier in the corpus.

    Suffixes under an internal node share a prefix whose length is the node's depth. A second tree, built from the words
    before each anchor in reverse, extends these matches to the left. When the two depths sum to the window size, every
    suffix that shares both nodes is a repeat, except for the earliest.
    """
    words = Words(suffixes["context"].combine_chunks())
    codes, _ = words.encode()
    lead = suffixes["lead"].to_numpy()
    anchors = words.bounds[:-1] + lead
    width = anchor_width(window)
    right_nodes = _build_internal_nodes(codes, anchors, +1, words.counts - lead, window)
    candidate_rows = np.flatnonzero(right_nodes[width] != _LEAF)
    right_nodes = right_nodes[:, candidate_rows]
    lead = lead[candidate_rows]
    left_nodes = _build_internal_nodes(
        codes, anchors[candidate_rows] - 1, -1, lead, window - width
    )

    positions = _corpus_positions(suffixes)[candidate_rows] + lead
    n_left, n_right = np.zeros((2, len(candidate_rows)), np.int32)
    for left in range(window - width + 1):
        shared = np.flatnonzero(
            (left_nodes[left] != _LEAF) & (right_nodes[window - left] != _LEAF)
        )
        _, match_ids = np.unique(
            left_nodes[left, shared] << 32 | right_nodes[window - left, shared],
            return_inverse=True,
        )
        first_positions = np.full(len(shared), np.iinfo(np.int64).max)
        np.minimum.at(first_positions, match_ids, positions[shared])
        duplicates = shared[positions[shared] > first_positions[match_ids]]
        n_left[duplicates], n_right[duplicates] = left, np.maximum(
            n_right[duplicates], window - left
        )

    keys = suffixes.select(["rank", "tie", "start"]).take(candidate_rows)
    anchor = keys["start"].to_numpy() + lead
    return pa.table(
        [keys["rank"], keys["tie"], anchor - n_left, anchor + n_right], _SPAN_COLUMNS
    ).filter(n_right > 0)


def _build_internal_nodes(
    codes: np.ndarray, starts: np.ndarray, step: int, lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Build a trie of word sequences top-down, one level at a time.

    Entry ``[d, i]`` is the ID of the node that sequence ``i`` reaches after ``d`` words. It is ``_LEAF`` once the
    sequence has ended or no longer shares its path, after which the sequence is skipped.
    """
    nodes = np.full((depth + 1, len(starts)), _LEAF, np.int64)
    nodes[0] = 0
    active = np.arange(len(starts))
    for level in range(depth):
        active = active[lengths[active] > level]
        edges = nodes[level, active] << 32 | codes[starts[active] + step * level]
        _, child_ids, n_leaves = np.unique(
            edges, return_inverse=True, return_counts=True
        )
        is_shared = n_leaves[child_ids] > 1
        active = active[is_shared]
        nodes[level + 1, active] = child_ids[is_shared]
    return nodes
