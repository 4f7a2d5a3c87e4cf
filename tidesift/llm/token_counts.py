"""Count WordPiece tokens in linear time without materializing them (Song et al., "Fast WordPiece", 2021)."""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tidesift.llm.arrays import segment_sums
from tidesift.llm.documents import to_working_df, apply_arrow_udf, with_results
from tidesift.llm.words import Words

CONTINUATION_PREFIX = "##"

# A word is a single punctuation mark or ASCII symbol, or a maximal run of other non-whitespace characters.
_WORD_PATTERN = regex.compile(r"[^\p{White_Space}\p{P}!-/:-@\[-`{-~]+|\P{White_Space}")
_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_DEAD_END = -1


def read_vocabulary(path: str) -> list[str]:
    """Read a WordPiece vocabulary, with continuation pieces prefixed by ``##``.

    The file is either plain text with one piece per line or a SentencePiece ``.model``. In a model, pieces with a
    leading space marker start a word, all other pieces are continuations, and single characters can be both.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        if not (
            model.is_byte(piece_id)
            or model.is_control(piece_id)
            or model.is_unknown(piece_id)
        ):
            piece = model.id_to_piece(piece_id)
            if piece.startswith("▁"):
                pieces.add(piece.lstrip("▁"))
            else:
                pieces.update(
                    [CONTINUATION_PREFIX + piece, piece]
                    if len(piece) == 1
                    else [CONTINUATION_PREFIX + piece]
                )
    return sorted(pieces - {""})


class WordPieceCounter:
    """A token counter backed by a vocabulary trie with failure links.

    When a node has no edge for the next character, greedy matching pops complete pieces off the front of the node's
    string and matches the remainder as a continuation. The failure link points to the node for that remainder, and
    the number of popped pieces is precomputed, so matching never backtracks.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self._links = [_DEAD_END] * len(self._edges)
        self._pops = [0] * len(self._edges)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                failure = (
                    (_CONTINUATION_ROOT, 1)
                    if node in terminal_nodes
                    else self._failure(parent, character)
                )
                self._links[node], self._pops[node] = failure
                queue.append(node)

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _CONTINUATION_ROOT if is_continuation else _WORD_ROOT
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _failure(self, parent: int, character: str) -> tuple[int, int]:
        """Compute the failure link and pop count for a non-terminal child node."""
        node = self._links[parent]
        pops = self._pops[parent]
        while node != _DEAD_END and character not in self._edges[node]:
            node, pops = self._links[node], pops + self._pops[node]
        return (
            (_DEAD_END, 0)
            if node == _DEAD_END
            else (self._edges[node][character], pops)
        )

    def count(self, word: str) -> int:
        """Count the pieces in ``word`` using greedy longest-match-first, or return 0 if it cannot be tokenized."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, n_pieces = _WORD_ROOT, 0
        for character in word:
            while (child := edges[node].get(character)) is None:
                n_pieces += pops[node]
                if (node := links[node]) == _DEAD_END:
                    return 0
            node = child
        while node != _CONTINUATION_ROOT:
            n_pieces += pops[node]
            if (node := links[node]) == _DEAD_END:
                return 0
        return n_pieces

    def tally(self, text: str) -> tuple[int, int, int]:
        """Return the word, token and unknown-word counts for ``text``. Each unknown word counts as one token."""
        counts = (
            [self.count(text)]
            if text.isalnum()
            else [self.count(word) for word in _WORD_PATTERN.findall(text)]
        )
        n_unknown = counts.count(0)
        return len(counts), sum(counts) + n_unknown, n_unknown


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add the WordPiece counts ``n_words``, ``n_tokens`` and ``n_unknown`` for each text.

    Text is split on whitespace and punctuation, as in BERT, and case is preserved. A word that cannot be tokenized
    counts as one unknown token; there is no maximum word length. Null or empty texts have zero counts. See the package
    docs for other edge cases. No shuffle is required, and words repeated within a batch are tokenized only once.
    """
    counter = WordPieceCounter(vocabulary)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        chunks = Words(texts)
        codes, distinct_chunks = chunks.encode()
        chunk_counts = map(
            counter.tally,
            distinct_chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False),
        )
        return [
            segment_sums(col[codes], chunks.bounds)
            for col in np.array(list(chunk_counts), np.int64).reshape(-1, 3).T
        ]

    counts = apply_arrow_udf(
        count_batch, "n_words bigint, n_tokens bigint, n_unknown bigint", "text"
    )
    return with_results(
        to_working_df(docs).select("*", counts), "n_words", "n_tokens", "n_unknown"
    )
