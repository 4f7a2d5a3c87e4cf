import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tidesift.llm import queries
from tidesift.llm.merge_agenda import is_merge_dropped
from tidesift.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces

LONG_RUNS = ["thequickbrownfox" * 40, " " * 200 + "end", "ab" * 33, "=" * 64, "=" * 65]


@pytest.fixture(scope="module")
def model(piece_model) -> PieceModel:
    return PieceModel(piece_model)


@pytest.fixture(scope="module")
def library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


def brute_force_bpe_encode(
    processor: SentencePieceProcessor, text: str, key: int, dropout: float
) -> list[int]:
    """Encode by repeatedly applying the highest-scoring merge in the text that dropout does not skip."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    while True:
        candidates = [
            (-processor.get_score(piece_id), index)
            for index, ((offset, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := processor.piece_to_id(left + right)) != processor.unk_id()
            and not is_merge_dropped(
                np.array([key + offset], np.uint64), piece_id, dropout
            )[0]
        ]
        if not candidates:
            return [processor.piece_to_id(piece) for _, piece in symbols]
        _, index = min(candidates)
        symbols[index : index + 2] = [
            (symbols[index][0], symbols[index][1] + symbols[index + 1][1])
        ]


def test_token_ids_match_sentencepiece_without_dropout(
    spark, piece_model, library, sample_texts
):
    texts = [*EDGE_CASE_TEXTS, *LONG_RUNS, *sample_texts[:200]]
    encoded_df = encode_pieces(documents(spark, texts), piece_model, dropout=0)
    assert collect_by_doc_id(encoded_df, "token_ids") == library.encode(
        [text or "" for text in texts]
    )


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_brute_force_bpe(model, library, dropout):
    texts = [
        "the  international   theatre of understanding",
        "thequickbrownfox" * 6,
        "a" * 70,
        " " * 40 + "x",
    ]
    keys = np.array([3, 2**40, 17, 99])
    expected = [
        brute_force_bpe_encode(library, text, key, dropout)
        for text, key in zip(texts, keys)
    ]
    assert model.encode(pa.array(texts), keys, dropout).to_pylist() == expected


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text() | st.text("the ▁\n"), max_size=4),
    st.floats(0, 1),
    st.integers(-(2**63), 2**63 - 1),
)
def test_model_and_sentencepiece_decode_any_text_losslessly(
    model, library, texts, dropout, key
):
    encoded = model.encode(
        pa.array(texts, pa.string()), np.full(len(texts), key), dropout
    )
    assert model.decode(encoded).to_pylist() == [text.encode() for text in texts]
    assert [library.decode(token_ids) for token_ids in encoded.to_pylist()] == texts


def test_merges_are_skipped_at_dropout_rate(model, library):
    [token_ids] = model.encode(
        pa.array([" ".join("a" * 20_000)]), np.array([5]), 0.1
    ).to_pylist()
    assert token_ids.count(library.piece_to_id("a")) == pytest.approx(2_000, rel=0.1)


def test_segmentation_is_deterministic_and_varies_by_document_and_seed(
    spark, piece_model, sample_texts
):
    docs = documents(spark, [max(sample_texts[:20], key=len)] * 4)
    baseline, coalesced, reseeded = (
        collect_by_doc_id(encode_pieces(df, piece_model, seed=seed), "token_ids")
        for df, seed in [(docs, 1), (docs.coalesce(1), 1), (docs, 2)]
    )
    assert baseline == coalesced
    assert len({tuple(token_ids) for token_ids in baseline + reseeded}) == 8


def test_edge_case_and_very_long_texts_round_trip(spark, piece_model):
    texts = [*EDGE_CASE_TEXTS, *LONG_RUNS, "a▁b ▁", "many words " * 150_000]
    encoded_df = encode_pieces(documents(spark, texts), piece_model, dropout=0.3)
    decoded_df = decode_pieces(encoded_df.drop("text"), piece_model)
    assert collect_by_doc_id(decoded_df, "text", "is_lossless") == [
        (text or "", True) for text in texts
    ]


def test_decode_skips_non_text_ids_and_replaces_invalid_utf8(
    spark, piece_model, library
):
    word_id = library.piece_to_id("▁sea")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [
        (0, None),
        (1, [library.bos_id(), word_id, None, -7, 10**6, library.eos_id()]),
        (2, [word_id, invalid_byte_id]),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, token_ids array<long>"), piece_model
    )
    assert collect_by_doc_id(decoded_df, "text") == ["", "sea", "sea�"]


def test_query_encodes_every_document_losslessly(
    spark, data_dir, library, sample_texts
):
    actual = collect_by_doc_id(
        queries.dropout_encoding(spark, data_dir),
        "token_ids",
        "n_tokens",
        "is_lossless",
    )
    assert [library.decode(token_ids) for token_ids, _, _ in actual] == sample_texts
    assert all(
        len(token_ids) == n_tokens and is_lossless
        for token_ids, n_tokens, is_lossless in actual
    )
