"""A byte-level BPE tokenizer that handles arbitrary text."""

import base64
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken

# Pre-tokenization pattern used by public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHAR_RUN_PATTERN = re.compile(r"\S+|\s+")
_MAX_RUN_CHARS = 10_000


class ByteTokenizer:
    """Tokenizer loaded from a ``.tiktoken`` rank file.

    ``end_id``, the first id after the vocabulary, is the end-of-document token.
    """

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        lines = (
            line.rpartition(b" ")
            for line in Path(rank_file).read_bytes().splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        self.encoding = tiktoken.Encoding(
            rank_file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self.end_id = max(ranks.values()) + 1
        self.token_type = "<u2" if self.end_id < 2**16 else "<u4"

    def encode_document(self, text: str | None) -> bytes:
        """Encode ``text`` as token ids followed by ``end_id``, packed as ``token_type``.

        Returns empty bytes for null or empty text.

        tiktoken overflows its stack on very long runs of whitespace or non-whitespace characters. To avoid this, the
        text is split after each window of ``_MAX_RUN_CHARS`` characters that is a single run. No characters are lost.
        """
        if not text:
            return b""
        window_ends = range(_MAX_RUN_CHARS, len(text), _MAX_RUN_CHARS)
        split_points = [
            end
            for end in window_ends
            if _CHAR_RUN_PATTERN.fullmatch(text, end - _MAX_RUN_CHARS, end)
        ]
        chunks = (
            text[start:end] for start, end in pairwise([0, *split_points, len(text)])
        )
        token_ids = [
            self.encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in chunks
        ]
        return np.concatenate(
            [*token_ids, [self.end_id]], dtype=self.token_type, casting="unsafe"
        ).tobytes()
