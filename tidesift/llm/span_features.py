"""Span-level features for PII detection: the shape, length and context of each candidate span."""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tidesift.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    splitmix64_mix,
    get_segment_ids,
)
from tidesift.llm.words import string_hashes

MAX_SPAN_TOKENS = 12
N_TEMPLATES = 15
# Indices into the feature list built by ``Tokens.features``.
SHAPES_TEMPLATE = 1
FORMS_TEMPLATE = 2
_DIGITS_TEMPLATE = 3
_CUED_TEMPLATES = [6, 7, 8]
_OPENING_TEMPLATES = [0, 5, 9, 11, 13]

# Keywords that precede or form part of PII, grouped by word class, in English, German, French and Spanish.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sr sra".split(),
    "name": "name surname signed sincerely regards nom appelle nombre llamo".split(),
    "secret": "password passwd pwd passwort contraseña secret token apikey key bearer".split(),
    "dot": ["dot"],
}
OTHER_WORDS = {
    "at": ["at"],
    "is": "is ist est es".split(),
    "birth": "born birth birthday dob geboren né née nacido nacida".split(),
    "phone": "phone tel telephone mobile fax call telefon téléphone teléfono".split(),
    "street": "street road avenue lane drive boulevard straße strasse weg platz rue calle avenida".split(),
    "month": "january february march april may june july august september october november december".split(),
}

_WORD_CLASSES = {
    word: name for name, words in (CUE_WORDS | OTHER_WORDS).items() for word in words
}
_HEX_PATTERN = re.compile(r"[0-9a-f]+|[0-9A-F]+")
_CONTEXT_SIZE = 4
_MAX_EXACT_DIGITS = 6
_GLUED, _SPACED, _ON_NEW_LINE = range(3)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEMPLATE_BITS = np.uint64(4)


def _token_attributes(tokens: pa.Array) -> list[np.ndarray]:
    """Return each token's word hash, prefix hash and :func:`_shape_features`. Plain words share a shape per case."""
    words = pc.utf8_lower(tokens)
    is_plain = pc.and_(pc.utf8_is_alpha(tokens), pc.greater(pc.utf8_length(tokens), 1))
    is_plain = pc.and_not(is_plain, pc.is_in(words, pa.array(_WORD_CLASSES)))
    normalised = tokens
    for has_case, placeholder in ((pc.utf8_is_lower, "xx"), (pc.utf8_is_title, "Xx")):
        normalised = pc.if_else(
            pc.and_(is_plain, has_case(tokens)), placeholder, normalised
        )
    encoded = normalised.dictionary_encode()
    shapes = np.array(
        [*map(_shape_features, encoded.dictionary.to_pylist())], np.uint64
    )[encoded.indices.to_numpy()]
    return [
        string_hashes(words),
        string_hashes(pc.utf8_slice_codeunits(tokens, 0, 4)),
        *shapes.T,
    ]


def _shape_features(token: str) -> tuple[int, int, int, int]:
    """Return a token's form hash, shape hash (form plus length), digit count and word class hash (0 if none)."""
    word_class = _WORD_CLASSES.get(token.lower())
    n_digits = sum(map(str.isdigit, token))
    size_bucket = _MAX_EXACT_DIGITS + 1 + (len(token) // 3).bit_length()
    if word_class or not token.isalnum():
        form, size = word_class or token, 0
    elif not n_digits:
        form = "Aa" if token.istitle() else "A" if token.isupper() else "a"
        size = size_bucket if form == "A" else len(token) > 1
    elif n_digits < len(token):
        form = (
            "hexadecimal"
            if _HEX_PATTERN.fullmatch(token)
            else f"mixed {token.islower()} {token.isupper()}"
        )
        size = size_bucket
    else:
        form = "9"
        size = n_digits if n_digits <= _MAX_EXACT_DIGITS else size_bucket
    form_hash = xxh3_64_intdigest(form.encode())
    return form_hash, form_hash ^ size, n_digits, form_hash if word_class else 0


class Tokens:
    """A batch of passages tokenized into alphanumeric runs and single symbols, with padding tokens between passages.

    ``passage`` is -1 for padding tokens; ``start`` and ``end`` are code point offsets within the passage.
    """

    def __init__(self, passages: Iterable[str]):
        passages = list(passages)
        offsets = lengths_to_offsets([*map(len, passages)])
        starts, ends, gaps, encoded = _tokenize("".join(passages), offsets)
        passage_ids = get_segment_ids(np.searchsorted(starts, offsets))
        padded_idx = np.arange(len(passage_ids)) + _CONTEXT_SIZE * (passage_ids + 1)

        def pad(
            values: np.ndarray, fill_value: int, dtype: type = np.int32
        ) -> np.ndarray:
            result = np.full(
                len(values) + _CONTEXT_SIZE * len(offsets), fill_value, dtype
            )
            result[padded_idx] = values
            return result

        self.passage = pad(passage_ids, -1)
        self._gap = pad(gaps, _ON_NEW_LINE, np.uint8)
        self.start, self.end = (
            pad(positions - offsets[passage_ids], 0) for positions in (starts, ends)
        )
        vocab = pa.concat_arrays(
            [
                pa.array([""], pa.large_string()),
                encoded.dictionary.cast(pa.large_string()),
            ]
        )
        codes = pad(encoded.indices.to_numpy() + 1, 0, np.intp)
        attributes = (column.take(codes) for column in _token_attributes(vocab))
        self._word, self._head, self._form, self._shape, n_digits, word_class = (
            attributes
        )
        self._digits_before = lengths_to_offsets(n_digits.view(np.int64))
        self._cue, self._path_from_cue = _cue_features(word_class, self._form)
        self._powers, inverse_powers = (
            np.full(
                len(self), pow(int(_HASH_MULTIPLIER), sign, 2**64), np.uint64
            ).cumprod()
            for sign in (1, -1)
        )
        self._shape_sums = (
            splitmix64_mix(self._shape + self._gap * _HASH_MULTIPLIER) * inverse_powers
        ).cumsum()
        self._form_sums = (
            splitmix64_mix(self._form + self._gap * _HASH_MULTIPLIER) * inverse_powers
        ).cumsum()

    def __len__(self) -> int:
        return len(self.passage)

    def spans_from(self, first_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each first token and length from 1, return the span's last token and whether it fits in one passage."""
        last_idx = np.minimum(
            first_idx[:, None] + np.arange(MAX_SPAN_TOKENS), len(self) - 1
        )
        passage_ids = self.passage[first_idx, None]
        return last_idx, (passage_ids >= 0) & (
            self.passage.take(last_idx) == passage_ids
        )

    def span_features(self, first_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`spans_from`, but return each span's feature hashes instead of its last token."""
        last_idx, is_valid = self.spans_from(first_idx)
        return self.features(first_idx[:, None], last_idx), is_valid

    def forms(self, first_idx: np.ndarray, last_idx: np.ndarray) -> np.ndarray:
        """Return only the ``FORMS_TEMPLATE`` feature hash of each span."""
        return _tag_with_template(
            self._spelled_out(self._form, self._form_sums, first_idx, last_idx),
            FORMS_TEMPLATE,
        )

    def features(self, first_idx: np.ndarray, last_idx: np.ndarray) -> np.ndarray:
        """Return one feature hash per template for each span."""
        form = self._form
        gap = self._gap
        cue = self._cue[first_idx]
        path_from_cue = self._path_from_cue[first_idx]

        def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
            return values.take(indices, mode="clip")

        shapes = self._spelled_out(self._shape, self._shape_sums, first_idx, last_idx)
        forms = self._spelled_out(form, self._form_sums, first_idx, last_idx)
        left_boundary = _combine_hashes(
            gather(form, first_idx - 1), gap[first_idx], form[first_idx]
        )
        right_boundary = _combine_hashes(
            form[last_idx], gather(gap, last_idx + 1), gather(form, last_idx + 1)
        )
        features = [
            np.zeros_like(shapes),
            shapes,
            forms,
            np.minimum(
                self._digits_before[last_idx + 1] - self._digits_before[first_idx], 30
            ).astype(np.uint64),
            np.clip((self.end[last_idx] - self.start[first_idx]) // 4, 0, 16).astype(
                np.uint64
            ),
            path_from_cue,
            _combine_hashes(cue, shapes) * (cue > 0),
            _combine_hashes(cue, forms) * (cue > 0),
            _combine_hashes(path_from_cue, forms) * (cue > 0),
            _combine_hashes(self._head[first_idx], self._shape[first_idx]),
            _combine_hashes(
                self._word[first_idx], gather(form, first_idx + 1), form[last_idx]
            ),
            left_boundary,
            right_boundary,
            _combine_hashes(
                gather(form, first_idx - 2),
                gather(gap, first_idx - 1),
                splitmix64_mix(left_boundary),
            ),
            _combine_hashes(
                right_boundary, gather(gap, last_idx + 2), gather(form, last_idx + 2)
            ),
        ]
        return np.stack(
            np.broadcast_arrays(*map(_tag_with_template, features, range(N_TEMPLATES))),
            axis=-1,
        )

    def fixed_templates(self, first_idx: np.ndarray) -> np.ndarray:
        """For each first token and template, return whether the feature is guaranteed not to depend on span length."""
        is_fixed = np.zeros((len(first_idx), N_TEMPLATES), bool)
        is_fixed[:, _OPENING_TEMPLATES] = True
        is_fixed[:, _CUED_TEMPLATES] = self._cue[first_idx, None] == 0
        digits_before_max_end = self._digits_before.take(
            first_idx + MAX_SPAN_TOKENS, mode="clip"
        )
        is_fixed[:, _DIGITS_TEMPLATE] = (
            digits_before_max_end == self._digits_before[first_idx]
        )
        return is_fixed

    def _spelled_out(
        self,
        values: np.ndarray,
        sums: np.ndarray,
        first_idx: np.ndarray,
        last_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute a rolling hash of each span's values and inner gaps, in constant time per span."""
        return (
            values[first_idx]
            + (sums.take(last_idx) - sums[first_idx]) * self._powers[first_idx]
        )


def template_ids(features: np.ndarray) -> np.ndarray:
    """Extract the template id from each feature hash."""
    return (features % (np.uint64(1) << _TEMPLATE_BITS)).astype(np.intp)


def _tag_with_template(hashes: np.ndarray, template: int) -> np.ndarray:
    return hashes << _TEMPLATE_BITS | np.uint64(template)


def _tokenize(
    text: str, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Tokenize the passages concatenated in ``text``, returning each token's start, end, preceding gap and text."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    charset = np.arange(code_points.max(initial=0) + 1, dtype="<u4").view("<U1")
    is_alnum = np.char.isalnum(charset).take(code_points)
    is_nonspace = ~np.char.isspace(charset).take(code_points)
    mid_token = np.zeros(len(code_points) + 1, bool)
    mid_token[1:-1] = is_alnum[1:] & is_alnum[:-1]
    mid_token[offsets] = False
    starts = np.flatnonzero(is_nonspace & ~mid_token[:-1])
    ends = np.flatnonzero(is_nonspace & ~mid_token[1:]) + 1

    gaps = np.where(np.r_[starts, 0] > np.r_[0, ends], _SPACED, _GLUED)
    gaps[
        np.searchsorted(
            starts, np.r_[offsets, np.flatnonzero(code_points == ord("\n"))]
        )
    ] = _ON_NEW_LINE
    utf8 = np.frombuffer(
        code_points[is_nonspace].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    byte_offsets = np.flatnonzero(np.r_[utf8 & 0xC0 != 0x80, True])
    return (
        starts,
        ends,
        gaps[:-1],
        binary_array(
            utf8, byte_offsets[lengths_to_offsets(ends - starts)]
        ).dictionary_encode(),
    )


def _cue_features(
    word_class: np.ndarray, form: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest cue word class in each token's left context, alone and hashed with the forms in between."""
    cue, path = np.zeros((2, len(form)), np.uint64)
    cue_idx = np.flatnonzero(word_class)
    for distance in range(_CONTEXT_SIZE, 0, -1):
        cue[cue_idx + distance] = word_class[cue_idx]
        path[cue_idx + distance] = _combine_hashes(
            word_class[cue_idx], *(form[cue_idx + step] for step in range(1, distance))
        )
    return cue, path


def _combine_hashes(acc: np.ndarray, *others: np.ndarray) -> np.ndarray:
    for other in others:
        acc = acc * _HASH_MULTIPLIER + other
    return acc
