import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    collect_by_doc_id,
    documents,
    generate_random_words,
)
from tidesift.llm import queries
from tidesift.llm.decontamination import decontaminate


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if tokenize_words(item)
    ):
        ngram_size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("automaton_bytes", [10**6, 200])
def test_single_and_multi_pass_match_brute_force(spark, automaton_bytes):
    rng = random.Random(1)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbcdÉé7") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [
        (item_id, generate_text(rng.choice([0, 3, 4, 5, 6, 12, 25])))
        for item_id in range(25)
    ]
    texts = [*(generate_text(rng.randrange(120)) for _ in range(200)), *EDGE_CASE_TEXTS]
    result = decontaminate(
        documents(spark, texts),
        benchmark(spark, items),
        window=5,
        automaton_bytes=automaton_bytes,
    )
    expected = [brute_force_contamination(text, items, window=5) for text in texts]
    assert (
        collect_by_doc_id(result, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_removes_long_or_high_coverage_spans(spark):
    rng = random.Random(2)
    question, filler = (
        " ".join(generate_random_words(rng, count)) for count in (20, 100_000)
    )
    question_prefix = " ".join(question.split()[:12])
    texts = [
        f"{filler} <{question}> end",
        f"{filler} Blue whale!",
        "A blue, WHALE sings",
        question_prefix,
        None,
    ]
    result = decontaminate(
        documents(spark, texts), benchmark(spark, [(1, question), (2, "blue whale")])
    )
    assert collect_by_doc_id(
        result, "text", "n_hit", "longest_match", "contaminated"
    ) == [
        (f"{filler} <> end", 20, 20, False),
        (texts[1], 2, 2, False),
        ("A  sings", 2, 2, True),
        (question_prefix, 0, 0, False),
        (None, 0, 0, False),
    ]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    result = decontaminate(
        documents(spark, ["kelp" + " x" * 19, "kelp" + " x" * 20]),
        benchmark(spark, [(1, "kelp")]),
    )
    assert collect_by_doc_id(result, "contaminated") == [True, False]


def test_handles_edge_case_items_and_empty_benchmark(spark):
    docs = documents(spark, ["sea kelp forest"])
    items = [
        (9, "kelp"),
        (9, "kelp"),
        (10, "Sea kelp"),
        (None, "forest"),
        (3, None),
        (4, "?!"),
    ]
    assert collect_by_doc_id(
        decontaminate(docs, benchmark(spark, items)), "item_ids"
    ) == [["10", "9", "null"]]
    assert collect_by_doc_id(
        decontaminate(docs, benchmark(spark, [])), "text", "n_words", "n_hit"
    ) == [("sea kelp forest", 3, 0)]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        queries.benchmark_contamination(spark, data_dir),
        "benchmark_contamination",
        data_dir,
    )
