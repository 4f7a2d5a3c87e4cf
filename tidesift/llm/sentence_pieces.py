"""Encode and decode text with a SentencePiece BPE model, with deterministic BPE-dropout."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from tidesift.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    to_byte_buffers,
    list_array,
    get_list_offsets,
    concat_ranges,
)
from tidesift.llm.documents import to_working_df, own, apply_arrow_udf, with_results
from tidesift.llm.merge_agenda import TOMBSTONE, BpeMerger

_SPACE_MARK = "▁"
_PROBE_TEXT = "  Unbelievably long-winded internationalisation:\t1984 ﬁsh, été 海\n"


class PieceModel:
    """A tokenizer for a SentencePiece BPE model with byte fallback and no text normalisation.

    Any other model raises a ``ValueError``, because it could not round-trip text losslessly.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        vocab, piece_bytes = {}, []
        self._byte_ids = np.full(256, TOMBSTONE, np.int32)
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                piece_bytes.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                piece_bytes.append(b"")
            else:
                vocab[piece] = piece_id
                piece_bytes.append(piece.encode())
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._merger = BpeMerger(
            vocab,
            np.array([model.get_score(piece_id) for piece_id in range(len(model))]),
        )
        code_point_to_id = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._character_ids = np.full(
            max(code_point_to_id) + 2, self._merger.no_piece, np.int32
        )
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        probe_ids = self.encode(
            pa.array([_PROBE_TEXT]), np.zeros(1, np.int64), dropout=0
        )
        if TOMBSTONE in self._byte_ids or probe_ids.to_pylist() != [
            model.encode(_PROBE_TEXT)
        ]:
            raise ValueError(
                f"{model_file} is not a lossless merge-type model with byte fallback."
            )

    def encode(self, texts: pa.Array, seeds: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as piece ids. Its seed, a 64-bit integer, determines which merges are dropped."""
        prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in prefixed_texts], np.int64)
        code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
        symbols = self._character_ids.take(code_points, mode="clip")
        offsets = lengths_to_offsets(lengths)
        self._merger.merge(
            symbols, offsets, concat_ranges(seeds, lengths).view(np.uint64), dropout
        )

        is_unknown = symbols == self._merger.no_piece
        unknown_code_points = code_points[is_unknown]
        n_ids = (symbols != TOMBSTONE).astype(np.intp)
        n_ids[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_code_points, side="right"
        )
        ids = np.repeat(symbols, n_ids)
        unknown_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._merger.no_piece] = self._byte_ids[unknown_bytes]
        return list_array(ids, lengths_to_offsets(n_ids)[offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes, skipping control, null and out-of-vocabulary ids."""
        ids = id_lists.flatten().fill_null(TOMBSTONE).to_numpy()
        piece_bytes = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        data, piece_offsets = to_byte_buffers(piece_bytes)
        decoded = binary_array(data, piece_offsets[get_list_offsets(id_lists)])
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, ""),
            decoded,
        )


def encode_pieces(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``is_lossless`` (whether the ids decode to exactly the original text).

    Each candidate merge is skipped with probability ``dropout``, based on a hash of ``seed``, the document, the
    position and the piece. The segmentation therefore varies by seed but is stable across retries and repartitioning.
    Without dropout the ids match SentencePiece's, except that a literal U+2581 is encoded as bytes and so round-trips.

    A null or empty text produces no ids. See the package docstring for other edge cases. No shuffle is needed, and
    ``model_file`` is read only by the calling process.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must lie between 0 and 1.")
    model = PieceModel(model_file)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> tuple:
        ids = model.encode(texts, seeds.to_numpy(), dropout)
        return (
            ids,
            ids.value_lengths(),
            pc.equal(model.decode(ids), binary_array(*to_byte_buffers(texts))),
        )

    schema = "token_ids array<int>, n_tokens bigint, is_lossless boolean"
    encoded_col = apply_arrow_udf(
        encode_batch, schema, "text", xxhash64(lit(seed).cast("bigint"), "rank", "tie")
    )
    return with_results(
        to_working_df(docs).select("*", encoded_col),
        "token_ids",
        "n_tokens",
        "is_lossless",
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``token_ids`` of each ``doc_id`` into a ``text`` column. Null ids produce an empty text.

    Byte pieces that are not valid UTF-8 are replaced with U+FFFD.
    """
    model = PieceModel(model_file)
    working_df = to_working_df(encoded.withColumn("text", lit(None)))
    bytes_col = apply_arrow_udf(
        lambda ids: [model.decode(ids)],
        "spelled binary",
        own("token_ids").cast("array<int>"),
    )
    decoded_df = working_df.select("*", bytes_col).withColumn(
        "text", make_valid_utf8(col("spelled").cast("string"))
    )
    return with_results(decoded_df)
