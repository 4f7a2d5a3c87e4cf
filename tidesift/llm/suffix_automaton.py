"""A generalised suffix automaton over the words of many test items (Blumer et al., 1987).

It accepts every word n-gram that occurs in any item, and has fewer than two states per word. Scanning a text gives,
at each word, the length of the longest n-gram ending there that occurs in an item.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidesift.llm.arrays import find_true_runs
from tidesift.llm.words import LETTERS_AND_DIGITS, Words

_ROOT, _NO_STATE = 0, -1


class WindowMatches(NamedTuple):
    """Occurrences of item windows in a batch of texts. ``matched`` is the length of the longest match up to ``end``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    matched: np.ndarray
    state: np.ndarray


class ItemAutomaton:
    """Matches item *windows*: n-grams of ``window`` words from an item, or the whole item if it is shorter."""

    def __init__(self, item_ids: Sequence[str], texts: pa.Array, window: int):
        words = Words(texts, LETTERS_AND_DIGITS)
        codes, self._vocabulary = words.encode(lower_ascii=True)
        items = [codes[start:end].tolist() for start, end in pairwise(words.bounds)]
        self._edges: list[dict[int, int]] = [{}]
        self._links, self._lengths = [_NO_STATE], [0]
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)

        # Each state represents at most one window, because a short item is the longest string of its state.
        self._widths = [0] * len(self._edges)
        self.items_at: dict[int, set[str]] = defaultdict(set)
        for item_id, item in zip(item_ids, items):
            self._mark_windows(item_id, item, min(window, len(item)))
        self._shortest_window = min(filter(None, self._widths), default=window)
        self._nearest_window = [_ROOT] * len(self._edges)
        for state in np.argsort(self._lengths)[1:].tolist():
            self._nearest_window[state] = (
                state
                if self._widths[state]
                else self._nearest_window[self._links[state]]
            )

    def _new_state(self, edges: dict[int, int], length: int, suffix_link: int) -> int:
        self._edges.append(edges)
        self._lengths.append(length)
        self._links.append(suffix_link)
        return len(self._edges) - 1

    def _extend(self, last_state: int, word: int) -> int:
        """Append ``word`` to the item prefix that ends in ``last_state``, and return the resulting state."""
        if word in self._edges[last_state]:
            return self._solid_target(last_state, word)
        new_state = self._new_state({}, self._lengths[last_state] + 1, _ROOT)
        state = last_state
        while state != _NO_STATE and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._links[state]
        if state != _NO_STATE:
            self._links[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state reached from ``state`` on ``word``, cloning it first if longer strings also reach it."""
        target = self._edges[state][word]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._new_state(
            dict(self._edges[target]), self._lengths[state] + 1, self._links[target]
        )
        self._links[target] = clone
        while state != _NO_STATE and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._links[state]
        return clone

    def _mark_windows(self, item_id: str, item: list[int], width: int) -> None:
        state = _ROOT
        for n_read, word in enumerate(item, start=1):
            state = self._edges[state][word]
            while self._lengths[self._links[state]] >= width:
                state = self._links[state]
            if n_read >= width:
                self._widths[state] = width
                self.items_at[state].add(item_id)

    def hits(self, words: Words) -> WindowMatches:
        """Find every occurrence of an item window.

        An out-of-vocabulary word resets the automaton to its root, so this scans only the runs of in-vocabulary words
        that are long enough to contain a window.
        """
        codes, batch_vocab = words.encode(lower_ascii=True)
        word_ids = (
            pc.index_in(batch_vocab, self._vocabulary).fill_null(-1).to_numpy()[codes]
        )
        starts, ends = find_true_runs(word_ids >= 0, words.bounds)
        is_long_enough = ends - starts >= self._shortest_window
        matches = []
        for start, end in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
        ):
            matches += self._read(word_ids[start:end].tolist(), start)
        start, end, match_length, state = np.array(matches, np.int64).reshape(-1, 4).T
        text_idx = np.searchsorted(words.bounds, start, side="right") - 1
        return WindowMatches(
            text_idx,
            start - words.bounds[text_idx],
            end - words.bounds[text_idx],
            match_length,
            state,
        )

    def _read(self, word_ids: list[int], start: int) -> list[tuple[int, int, int, int]]:
        edges = self._edges
        links = self._links
        widths = self._widths
        nearest_window = self._nearest_window
        matches, state, match_length = [], _ROOT, 0
        for end, word in enumerate(word_ids, start + 1):
            while word not in edges[state]:
                state = links[state]
                match_length = self._lengths[state]
            state = edges[state][word]
            match_length = match_length + 1
            suffix = nearest_window[state]
            while suffix != _ROOT:
                if widths[suffix] <= match_length:
                    matches.append((end - widths[suffix], end, match_length, suffix))
                suffix = nearest_window[links[suffix]]
        return matches
