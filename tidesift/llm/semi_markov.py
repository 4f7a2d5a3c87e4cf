"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004).

A labelling splits a passage into segments: entities of up to ``MAX_SPAN_TOKENS`` tokens, and single non-entity tokens.
An entity's score is the sum of its span-level feature weights for its type, plus a transition weight if it directly
follows another entity. A non-entity token scores 0. Dynamic programming decodes boundaries and types jointly.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidesift.llm.span_features import (
    FORMS_TEMPLATE,
    MAX_SPAN_TOKENS,
    N_TEMPLATES,
    SHAPES_TEMPLATE,
    Tokens,
    template_ids,
)

_OUTSIDE = 0
_IMPOSSIBLE = -1e4
_TOKENS_PER_BATCH = 4_096
_FILTER_BITS = 18
_BATCH_SIZE = 32
_LEARNING_RATE = 0.4
_MIN_ENTITIES = 4
# Feature dropout: training randomly treats features as unknown, so that no single feature can rule out an entity.
_DROPOUT = 0.1
# Training adds this cost to incorrect entities to enforce a margin from the gold ones (Gimpel and Smith, NAACL 2010).
_MARGIN = 3.0


class Span(NamedTuple):
    """An entity span, as code point offsets into a text. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    """A training example: a short text annotated with all its entities."""

    text: str
    spans: Sequence[Span]


class _Batch(NamedTuple):
    """A training mini-batch. ``grid`` holds one padded row of token indices per example.

    Each row of ``entities`` is (example index, first token, length - 1, label, label of the preceding segment).
    """

    tokens: Tokens
    grid: np.ndarray
    entities: np.ndarray


class _Path(NamedTuple):
    """A partial Viterbi path: its score, its last entity as (first token, end, type), and a backpointer."""

    score: float
    entity: tuple[int, int, int] | None
    before: "_Path | None"


@dataclass(frozen=True)
class SegmentModel:
    """Feature weights for each entity type in ``kinds``, and transition weights between adjacent entities.

    ``features`` holds the sorted hashes of the features seen in several training entities. All other features of a
    template share one weight, so the model also learns how to score an unknown shape or context.
    """

    kinds: Sequence[str]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def find(self, passages: Sequence[str]) -> list[list[Span]]:
        """Return the entities in the highest-scoring labelling of each passage."""
        tokens = Tokens(passages)
        spans_by_passage = [[] for _ in passages]
        path = self._best_path(tokens)
        while path.entity:
            start, end, kind = path.entity
            span = Span(
                self.kinds[kind], int(tokens.start[start]), int(tokens.end[end - 1])
            )
            spans_by_passage[tokens.passage[start]].append(span)
            path = path.before
        return [spans[::-1] for spans in spans_by_passage]

    def scores(self, hashes: np.ndarray) -> np.ndarray:
        """Score spans for each entity type, given their feature hashes."""
        return _sum_weights(self.weights, _lookup_weight_rows(self.features, hashes))

    def _candidates(self, tokens: Tokens) -> Iterator[tuple[int, int, int, float]]:
        """Yield scored candidate entities in order, pruning those that can never outscore the outside label."""
        gains = self.transitions.clip(min=0)
        thresholds = -gains.max(axis=0, initial=0) - gains.max(axis=1, initial=0)
        for first_idx, last_idx in self._contenders(tokens, thresholds):
            scores = self.scores(tokens.features(first_idx, last_idx))
            for span, kind in np.argwhere(scores > thresholds).tolist():
                yield int(first_idx[span]), int(last_idx[span]) + 1, kind, float(
                    scores[span, kind]
                )

    def _contenders(
        self, tokens: Tokens, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in order, the first and last token indices of the spans that may score above ``thresholds``.

        Most spans of prose have an unknown form sequence, and hence an unknown shape sequence. Such spans with the same
        first token share an upper bound: the weights that token determines, plus each other template's maximum weight.
        """
        templates = np.r_[np.arange(N_TEMPLATES), template_ids(self.features)]
        max_weights = np.array(
            [
                self.weights[templates == template].max(axis=0)
                for template in range(N_TEMPLATES)
            ]
        )
        max_weights[[SHAPES_TEMPLATE, FORMS_TEMPLATE]] = self.weights[
            [SHAPES_TEMPLATE, FORMS_TEMPLATE]
        ]
        weights = np.vstack([self.weights, max_weights])
        max_weight_rows = len(self.weights) + np.arange(N_TEMPLATES)
        known_form_filter = np.zeros(1 << _FILTER_BITS, bool)
        known_form_filter[
            _filter_slots(self.features[template_ids(self.features) == FORMS_TEMPLATE])
        ] = True

        for offset in range(0, len(tokens), _TOKENS_PER_BATCH):
            first_idx = np.arange(offset, min(offset + _TOKENS_PER_BATCH, len(tokens)))
            last_idx, is_valid = tokens.spans_from(first_idx)
            rows = _lookup_weight_rows(
                self.features, tokens.features(first_idx, first_idx)
            )
            upper_bound = _sum_weights(
                weights,
                np.where(tokens.fixed_templates(first_idx), rows, max_weight_rows),
            )
            maybe_known = known_form_filter.take(
                _filter_slots(tokens.forms(first_idx[:, None], last_idx))
            )
            spans = np.nonzero(
                is_valid
                & (maybe_known | (upper_bound > thresholds).any(axis=1, keepdims=True))
            )
            yield first_idx[spans[0]], last_idx[spans]

    def _best_path(self, tokens: Tokens) -> _Path:
        """Run Viterbi decoding. ``best_outside`` tracks the best path that ends with a non-entity token."""
        best_outside = _Path(0.0, None, None)
        paths_by_end = defaultdict(list)
        for start, end, kind, score in self._candidates(tokens):
            for prev_end in [pos for pos in paths_by_end if pos < start]:
                best_outside = _best([best_outside, *paths_by_end.pop(prev_end)])
            adjacent = paths_by_end.get(start, [])
            predecessors = [
                (best_outside, 0.0),
                *((path, self.transitions[path.entity[2], kind]) for path in adjacent),
            ]
            extensions = (
                _Path(path.score + weight + score, (start, end, kind), path)
                for path, weight in predecessors
            )
            paths_by_end[end].append(_best(extensions))
        return _best(
            [best_outside, *(path for paths in paths_by_end.values() for path in paths)]
        )


def train_segment_model(examples: Sequence[Example], n_epochs: int = 1) -> SegmentModel:
    """Minimise the softmax-margin loss with AdaGrad, processing the examples in order in the calling process.

    Raises a ``ValueError`` if a span is not aligned to token boundaries or has too many tokens.
    """
    kinds = sorted({span.kind for example in examples for span in example.spans})
    batches = [
        _build_batch(examples[offset : offset + _BATCH_SIZE], kinds)
        for offset in range(0, len(examples), _BATCH_SIZE)
    ]
    features = _select_frequent_features(batches)
    rng = np.random.default_rng(0)
    weights, weight_sq_grads = np.zeros(
        (2, N_TEMPLATES + len(features), len(kinds)), np.float32
    )
    transitions, transition_sq_grads = np.zeros((2, len(kinds) + 1, len(kinds) + 1))
    for tokens, grid, entities in batches * n_epochs:
        hashes, is_valid = (
            part.reshape(*grid.shape, *part.shape[1:])
            for part in tokens.span_features(grid.ravel())
        )
        rows = _lookup_weight_rows(features, hashes[is_valid])
        rows = np.where(
            rng.random(rows.shape, np.float32) < _DROPOUT, np.arange(N_TEMPLATES), rows
        )
        scores = np.full((*is_valid.shape, len(kinds) + 1), _IMPOSSIBLE)
        scores[:, :, 0, _OUTSIDE] = 0
        scores[is_valid, 1:] = _sum_weights(weights, rows) + _MARGIN
        example_idx, start, length_idx, label, prev_label = entities.T
        scores[example_idx, start, length_idx, label] -= _MARGIN

        segment_errors, transition_errors = expected_counts(scores, transitions)
        segment_errors[example_idx, start, length_idx, label] -= 1
        np.subtract.at(transition_errors, (prev_label, label), 1)
        errors = segment_errors[is_valid, 1:]
        is_significant = np.abs(errors).max(axis=1, initial=0) > 1e-4
        gradient = np.zeros_like(weights)
        np.add.at(
            gradient,
            rows[is_significant],
            errors[is_significant, None, :].astype(np.float32),
        )
        _adagrad_step(weights, weight_sq_grads, gradient)
        _adagrad_step(
            transitions[1:, 1:], transition_sq_grads[1:, 1:], transition_errors[1:, 1:]
        )
    return SegmentModel(kinds, features, weights, transitions[1:, 1:])


def _build_batch(examples: Sequence[Example], kinds: list[str]) -> _Batch:
    tokens = Tokens(example.text for example in examples)
    token_indices = [
        np.flatnonzero(tokens.passage == example_idx)
        for example_idx in range(len(examples))
    ]
    entities = []
    for example_idx, (example, indices) in enumerate(zip(examples, token_indices)):
        label_by_end = {}
        for span in sorted(example.spans, key=lambda span: span.start):
            start, end = _token_extent(
                span, tokens.start[indices].tolist(), tokens.end[indices].tolist()
            )
            label_by_end[end] = label = kinds.index(span.kind) + 1
            entities.append(
                (
                    example_idx,
                    start,
                    end - start - 1,
                    label,
                    label_by_end.get(start, _OUTSIDE),
                )
            )
    width = max(map(len, token_indices)) + 1
    grid = np.array(
        [np.pad(indices, (0, width - len(indices))) for indices in token_indices]
    )
    return _Batch(tokens, grid, np.array(entities, np.intp).reshape(-1, 5))


def _select_frequent_features(batches: list[_Batch]) -> np.ndarray:
    feature_counts = Counter()
    for tokens, grid, entities in batches:
        example_idx, start, length_idx = entities.T[:3]
        hashes, _ = tokens.span_features(grid[example_idx, start])
        feature_counts.update(
            hashes[np.arange(len(length_idx)), length_idx].ravel().tolist()
        )
    return np.array(
        sorted(
            feature
            for feature, count in feature_counts.items()
            if count >= _MIN_ENTITIES
        ),
        np.uint64,
    )


def expected_counts(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginal probabilities and expected transition counts with the forward-backward algorithm.

    ``scores`` is indexed by (sequence, first token, length - 1, label).
    """
    n_sequences, n_tokens, max_length, n_labels = scores.shape
    alpha, beta = np.full(
        (2, n_sequences, n_tokens + max_length + 1, n_labels), _IMPOSSIBLE
    )
    alpha_start, beta_start = np.empty((2, n_sequences, n_tokens, n_labels))
    alpha[:, 0, _OUTSIDE] = beta[:, n_tokens] = 0
    for pos in range(n_tokens):
        alpha_start[:, pos] = _logsumexp(alpha[:, pos, :, None] + transitions, axis=1)
        lengths = np.arange(min(pos + 1, max_length))
        alpha[:, pos + 1] = _logsumexp(
            alpha_start[:, pos - lengths] + scores[:, pos - lengths, lengths], axis=1
        )
    segment_beta = np.empty_like(scores)
    for pos in reversed(range(n_tokens)):
        segment_beta[:, pos] = scores[:, pos] + beta[:, pos + 1 : pos + 1 + max_length]
        beta_start[:, pos] = _logsumexp(segment_beta[:, pos], axis=1)
        beta[:, pos] = _logsumexp(transitions + beta_start[:, pos, None, :], axis=2)
    log_z = beta[:, 0, _OUTSIDE, None, None, None]
    edge_scores = alpha[:, :n_tokens, :, None] + transitions + beta_start[:, :, None, :]
    return np.exp(alpha_start[:, :, None, :] + segment_beta - log_z), np.exp(
        edge_scores - log_z
    ).sum(axis=(0, 1))


def _logsumexp(log_values: np.ndarray, axis: int) -> np.ndarray:
    max_value = log_values.max(axis=axis, keepdims=True)
    return np.log(np.exp(log_values - max_value).sum(axis=axis)) + max_value.squeeze(
        axis
    )


def _best(paths: Iterable[_Path]) -> _Path:
    return max(paths, key=lambda path: path.score)


def _lookup_weight_rows(features: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    indices = (
        pc.index_in(hashes.ravel(), pa.array(features))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )
    return np.where(indices >= 0, N_TEMPLATES + indices, np.arange(N_TEMPLATES))


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _sum_weights(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return sum(
        weights.take(rows[..., template], axis=0) for template in range(N_TEMPLATES)
    )


def _token_extent(span: Span, starts: list[int], ends: list[int]) -> tuple[int, int]:
    if (
        span.start in starts
        and span.end in ends[starts.index(span.start) :][:MAX_SPAN_TOKENS]
    ):
        return starts.index(span.start), ends.index(span.end) + 1
    raise ValueError(f"{span} is not a run of 1 to {MAX_SPAN_TOKENS} whole tokens.")


def _adagrad_step(
    params: np.ndarray, sq_grads: np.ndarray, gradient: np.ndarray
) -> None:
    """Apply an AdaGrad update in place. Clipping stops large early gradients from stalling frequent features."""
    gradient = gradient.clip(-1, 1)
    sq_grads += gradient**2
    params -= _LEARNING_RATE * gradient / np.sqrt(sq_grads + 0.1)
