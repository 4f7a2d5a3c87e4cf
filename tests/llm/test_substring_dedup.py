import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_words,
    assert_matches_statement,
    collect_by_doc_id,
    documents,
    generate_random_words,
)
from tidesift.llm import queries
from tidesift.llm.substring_dedup import remove_repeated_passages
from tidesift.llm.suffix_trees import AnchoredTexts


def brute_force_substring_dedup(texts: list, window: int):
    seen_ngrams = set()
    for words in map(ascii_words, texts):
        duplicate_indices = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            duplicate_indices.update(
                range(start, start + window) if ngram in seen_ngrams else []
            )
            seen_ngrams.add(ngram)
        yield [word for i, word in enumerate(words) if i not in duplicate_indices], len(
            words
        ), len(duplicate_indices)


def assert_matches_brute_force(spark, texts: list, window: int, **options) -> None:
    actual = collect_by_doc_id(
        remove_repeated_passages(documents(spark, texts), window, **options),
        "text",
        "n_words",
        "n_removed",
    )
    assert [(ascii_words(text), *counts) for text, *counts in actual] == list(
        brute_force_substring_dedup(texts, window)
    )


@pytest.mark.parametrize(
    ("window", "alphabet"), [(1, "abcdefgh"), (7, "abc"), (12, "ab"), (20, "aaaaaaab")]
)
def test_repetitive_random_texts_match_brute_force(spark, window, alphabet):
    rng = random.Random(window)
    texts = [
        rng.choice([" ", "\n ", "\t"]).join(rng.choices(alphabet, k=rng.randrange(400)))
        for _ in range(120)
    ]
    assert_matches_brute_force(
        spark, [*texts, *EDGE_CASE_TEXTS], window, group_size=100, n_passes=3
    )


def test_duplicates_frequent_passage_and_very_long_text_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_random_words(rng, 30)
    long_text = generate_random_words(rng, 150_000)
    texts = [
        generate_random_words(rng, 9)
        + passage[rng.randrange(15) :]
        + generate_random_words(rng, 9)
        for _ in range(3_000)
    ]
    texts += [
        long_text + long_text[500:900],
        long_text[77:97],
        long_text[200:219],
        ["la"] * 5_000,
        *[passage] * 1_500,
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, [" ".join(words) for words in texts], window=20)


def test_reports_full_duplicate_span_and_preserves_remaining_whitespace(spark):
    passage = " ".join(generate_random_words(random.Random(2), 60))
    deduped_df = remove_repeated_passages(
        documents(spark, [passage, f"Title\n\n{passage}\n\tThe  end", None])
    )
    assert collect_by_doc_id(deduped_df, "text", "removed_spans") == [
        (passage, []),
        ("Title\n\n\n\tThe  end", [{"start": 1, "end": 61}]),
        (None, []),
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_last(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, ["a b c"] * 5, ids=[None, 7, 7, 7, 7]), window=2
    )
    assert collect_by_doc_id(deduped_df, "doc_id", "n_removed") == [
        *[(7, 0)] * 4,
        (None, 3),
    ]


def test_frequent_prefix_is_extended_to_reduce_suffix_group_skew():
    words = generate_random_words(random.Random(3), 20_000)
    anchored = AnchoredTexts(pa.array([" the ".join(words)]), window=20)
    prefixes, counts = np.unique(
        anchored.prefixes(anchored.anchors, 1), return_counts=True
    )
    max_group_fractions = [
        np.bincount(anchored.suffixes(frequent_prefixes, 50, range(50))["group"]).max()
        / len(anchored.anchors)
        for frequent_prefixes in (prefixes[:0], prefixes[counts > 100])
    ]
    assert max_group_fractions[0] > 0.4 and max_group_fractions[1] < 0.04


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        queries.substring_dedup(spark, data_dir), "substring_dedup", data_dir
    )
