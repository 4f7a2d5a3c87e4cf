"""Vectorized word splitting on the UTF-8 bytes of a batch of texts, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tidesift.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    list_array,
    get_list_offsets,
    splitmix64_mix,
    get_segment_ids,
    concat_ranges,
    segment_sums,
    find_true_runs,
)

# ASCII whitespace, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"
SPANS_TYPE = "array<struct<start: int, end: int>>"

# Alphabets: lookup tables that flag which byte values are part of a word.
NOT_WHITE_SPACE = np.array([not bytes([value]).isspace() for value in range(256)])
LETTERS_AND_DIGITS = np.array(
    [value > 127 or bytes([value]).isalnum() for value in range(256)]
)


class Words:
    """The words (maximal runs of alphabet bytes) in each text, indexed consecutively across the batch.

    The words of text ``i`` have indices from ``bounds[i]`` to ``bounds[i + 1]``, exclusive.
    """

    def __init__(self, texts: pa.Array, alphabet: np.ndarray = NOT_WHITE_SPACE):
        self._data, self._byte_bounds = to_byte_buffers(texts)
        self._inside = np.frombuffer(
            self._data.tobytes().translate(alphabet.tobytes()), bool
        )
        self._starts, self._ends = find_true_runs(self._inside, self._byte_bounds)
        self.bounds = np.searchsorted(self._starts, self._byte_bounds)
        self.counts = np.diff(self.bounds)

    def encode(self, lower_ascii: bool = False) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the dictionary of distinct words as bytes."""
        word_bytes = self._data[self._inside]
        if lower_ascii:
            word_bytes = np.frombuffer(word_bytes.tobytes().lower(), np.uint8)
        encoded = binary_array(
            word_bytes, lengths_to_offsets(self._ends - self._starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        codes, distinct_words = self.encode()
        return string_hashes(distinct_words)[codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate all words, each followed by one space, and return the bytes and the word offsets."""
        offsets = lengths_to_offsets(self._ends - self._starts + 1)
        is_word_byte = np.ones(offsets[-1], bool)
        is_word_byte[offsets[1:] - 1] = False
        buffer = np.full(offsets[-1], ord(" "), np.uint8)
        buffer[is_word_byte] = self._data[self._inside]
        return buffer.tobytes(), offsets

    def without(self, spans: "Spans") -> list[bytes | None]:
        """Return each text with the byte ranges of its spans removed, or ``None`` for a text with no spans."""
        first_words = self.bounds[spans.text]
        span_starts = self._starts[first_words + spans.start]
        span_ends = self._ends[first_words + spans.end - 1]
        data = self._data.data
        span_offsets = spans.bounds()
        cleaned_texts = [None] * spans.n_texts
        for i in np.flatnonzero(np.diff(span_offsets)):
            rows = slice(span_offsets[i], span_offsets[i + 1])
            keep_ranges = zip(
                [self._byte_bounds[i], *span_ends[rows]],
                [*span_starts[rows], self._byte_bounds[i + 1]],
            )
            cleaned_texts[i] = b"".join(data[start:end] for start, end in keep_ranges)
        return cleaned_texts


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    return np.fromiter(
        map(xxh3_64_intdigest, strings.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a 64-bit hash of the window of ``width`` words at each start index."""
    combined = np.full(len(starts), width, np.uint64)
    for offset in range(width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += word_hashes[offset:][starts]
    return splitmix64_mix(combined)


@dataclass(frozen=True)
class Spans:
    """Word ranges in a batch of texts. Word indices are zero-based within each text, and ``end`` is exclusive."""

    n_texts: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def from_arrow(cls, span_lists: pa.Array) -> "Spans":
        """Build spans from an Arrow column of ``SPANS_TYPE``."""
        start, end = (
            span_lists.flatten().field(name).to_numpy().astype(np.int64)
            for name in ("start", "end")
        )
        return cls(
            len(span_lists), get_segment_ids(get_list_offsets(span_lists)), start, end
        )

    def to_arrow(self) -> pa.Array:
        """Convert the spans to an Arrow column of ``SPANS_TYPE``."""
        fields = [self.start.astype(np.int32), self.end.astype(np.int32)]
        return list_array(
            pa.StructArray.from_arrays(fields, ["start", "end"]), self.bounds()
        )

    def bounds(self) -> np.ndarray:
        """Return the offsets that delimit each text's spans. The spans must be sorted by text."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))

    def n_words(self) -> np.ndarray:
        """Return the total length of each text's spans, in words."""
        return segment_sums(self.end - self.start, self.bounds())

    def where(self, selection: np.ndarray) -> "Spans":
        """Select spans by boolean mask or index array."""
        return Spans(
            self.n_texts,
            self.text[selection],
            self.start[selection],
            self.end[selection],
        )

    def plus(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> "Spans":
        """Return a copy with the given spans appended."""
        return Spans(
            self.n_texts,
            np.r_[self.text, text],
            np.r_[self.start, start],
            np.r_[self.end, end],
        )

    def merged(self) -> "Spans":
        """Return the spans sorted, with overlapping or adjacent spans merged."""
        sorted_spans = self.where(np.lexsort((self.start, self.text)))
        base = sorted_spans.text << 32
        max_end = np.maximum.accumulate(base + sorted_spans.end)
        is_first = base + sorted_spans.start > np.r_[-1, max_end][:-1]
        is_last = np.roll(is_first, -1)
        return Spans(
            self.n_texts,
            sorted_spans.text[is_first],
            sorted_spans.start[is_first],
            (max_end - base)[is_last],
        )
