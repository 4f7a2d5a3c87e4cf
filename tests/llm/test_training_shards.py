import hashlib
from pathlib import Path

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tidesift.llm import queries
from tidesift.llm.byte_tokenizer import ByteTokenizer
from tidesift.llm.documents import get_tokenizer_path
from tidesift.llm.feistel import Permutation
from tidesift.llm.training_shards import (
    read_sequences,
    stream_sequences,
    write_training_shards,
)

SMALL_SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 50}


@pytest.fixture(scope="module")
def tokenizer() -> ByteTokenizer:
    return ByteTokenizer(get_tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def texts(sample_texts) -> list:
    return [*EDGE_CASE_TEXTS, *sample_texts[:20]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer, texts) -> str:
    shard_dir = str(tmp_path_factory.mktemp("shards") / "with space")
    write_training_shards(
        documents(spark, texts), shard_dir, tokenizer, seed=7, **SMALL_SHARD_OPTIONS
    )
    return shard_dir


def pack_sequences(
    tokenizer: ByteTokenizer, texts: list, sequence_length: int
) -> np.ndarray:
    tokens = [
        token
        for text in texts
        if text
        for token in [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id]
    ]
    return np.array(
        tokens + [tokenizer.end_id] * (-len(tokens) % sequence_length), "<u2"
    ).reshape(-1, sequence_length)


def read_shard_bytes(shard_dir) -> list[bytes]:
    return [file.read_bytes() for file in sorted(Path(shard_dir).glob("*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-3)
    permuted = permutation.forward(np.arange(size))
    assert (
        sorted(permuted) == list(range(size)) == permutation.backward(permuted).tolist()
    )


def test_large_permutation_is_uncorrelated_across_adjacent_indices_and_seeds():
    indices = np.arange(5_000)
    permuted, reseeded = (Permutation(10**13, seed).forward(indices) for seed in (1, 2))
    for other in (indices, np.roll(permuted, 1), reseeded):
        assert abs(np.corrcoef(permuted, other)[0, 1]) < 0.05
    with pytest.raises(ValueError):
        Permutation(5, 0).forward(np.array([5]))


def test_shards_store_every_sequence_at_its_permuted_slot(folder, tokenizer, texts):
    sequences = pack_sequences(tokenizer, texts, 64)
    shards = read_shard_bytes(folder)
    stored = np.frombuffer(b"".join(shards), "<u2").reshape(-1, 64)
    assert stored.shape == sequences.shape and len(shards) > 2
    assert {len(shard) for shard in shards[:-1]} == {50 * 64 * 2}
    assert (
        stored[Permutation(len(sequences), 7).forward(np.arange(len(sequences)))]
        == sequences
    ).all()


@pytest.mark.parametrize("first_slot", [0, 49, 50, 123, 10**6])
def test_reading_resumes_at_any_slot(spark, folder, first_slot):
    expected = b"".join(read_shard_bytes(folder))[first_slot * 128 :]
    assert (
        b"".join(
            sequence.tobytes() for sequence in stream_sequences(folder, first_slot)
        )
        == expected
    )
    assert (
        b"".join(
            read_sequences(spark, folder, first_slot)
            .toArrow()
            .sort_by("slot")["tokens"]
            .to_pylist()
        )
        == expected
    )


def test_shard_bytes_are_independent_of_partitioning_and_pass_count(
    spark, folder, tmp_path, tokenizer, texts
):
    docs = documents(spark, texts).orderBy("text").coalesce(1)
    write_training_shards(
        docs,
        str(tmp_path / "again"),
        tokenizer,
        seed=7,
        n_passes=3,
        **SMALL_SHARD_OPTIONS,
    )
    assert read_shard_bytes(tmp_path / "again") == read_shard_bytes(folder)


def test_null_ids_duplicate_rows_and_long_character_runs_round_trip(
    spark, tmp_path, tokenizer
):
    texts = ["last", " " * 1_200_000, "twice", "twice", "y" * 300_000]
    doc_ids = [None, 1, 2, 2, 3]
    docs = documents(spark, texts, doc_ids, shard=["a"] * 5, tokens=["b"] * 5)
    write_training_shards(docs, str(tmp_path / "odd"), tokenizer)
    stored = (
        read_sequences(spark, str(tmp_path / "odd"))
        .toArrow()
        .sort_by("sequence")
        .to_pylist()
    )
    token_stream = np.concatenate(
        [np.frombuffer(row["tokens"], "<u2")[: row["n_tokens"]] for row in stored]
    )
    tokens_per_doc = np.split(
        token_stream, np.flatnonzero(token_stream == tokenizer.end_id) + 1
    )[:-1]
    assert [
        tokenizer.encoding.decode(tokens[:-1].tolist()) for tokens in tokens_per_doc
    ] == [*texts[1:], "last"]


def test_empty_input_writes_no_shards_and_existing_output_raises(
    spark, tmp_path, tokenizer
):
    shard_dir = str(tmp_path / "empty")
    assert (
        write_training_shards(documents(spark, []), shard_dir, tokenizer).n_shards == 0
    )
    assert read_sequences(spark, shard_dir).count() == 0
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, ["text"]), shard_dir, tokenizer)


def test_query_lists_every_sequence_in_corpus(spark, data_dir, tokenizer, sample_texts):
    actual = queries.training_order(spark, data_dir).toArrow().sort_by("sequence")
    digests = [
        hashlib.sha256(sequence).hexdigest()
        for sequence in pack_sequences(tokenizer, sample_texts, 2_048)
    ]
    assert actual["tokens_sha256"].to_pylist() == digests
    assert sorted(actual["slot"].to_pylist()) == list(range(len(digests)))
