import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_words,
    assert_matches_statement,
    collect_by_doc_id,
    documents,
    generate_random_words,
    generate_prose,
)
from tidesift.llm import queries
from tidesift.llm.quality import (
    BASE_METRIC_COLUMNS,
    fit_references,
    js_distance,
    judge_quality,
)
from tidesift.sources.tables import read_table

GERMAN_STOPWORDS = ("der", "die", "und")


def measured_by_hand(text: str | None) -> tuple:
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    """Fit language references on a corpus in which half the documents are copies of one spam text."""
    rng = random.Random(1)
    texts = [generate_prose(rng, 300) for _ in range(20)] + [
        generate_prose(rng, 300, GERMAN_STOPWORDS) for _ in range(20)
    ]
    texts += [*["buy now " * 500] * 41, generate_prose(rng, 300)]
    return fit_references(
        documents(spark, texts, lang=["en"] * 20 + ["de"] * 61 + ["rare"])
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "b ", "🐙\n", "\n", "#<\t", "\r\n", "é| "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    ngram = generate_random_words(rng, 5)
    filler = generate_random_words(rng, 200_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *(" ".join(ngram + filler[:count] + ngram) for count in (39, 40, 200_000)),
    ]
    assert collect_by_doc_id(
        judge_quality(documents(spark, texts), []), *BASE_METRIC_COLUMNS
    ) == list(map(measured_by_hand, texts))


@pytest.mark.parametrize(
    "counts", [[2, 2, 4, 0], [1, 0, 0, 7], [0, 0, 0, 8], [5, 1, 1, 1]]
)
def test_js_distance_is_square_root_of_jensen_shannon_divergence(spark, counts):
    def entropy(probabilities):
        return -sum(prob * np.log2(prob) for prob in probabilities if prob)

    p = np.array(counts) / 8
    q = np.array([0.25, 0.25, 0.5, 0.0])
    [distance] = (
        spark.range(1).select(js_distance(lit(counts), lit(8), lit(q.tolist()))).first()
    )
    assert distance**2 == pytest.approx(
        entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    )


def test_references_are_fitted_on_prose_for_languages_with_enough_text(references):
    assert {reference.lang: set(reference.words) for reference in references} == {
        "de": set(GERMAN_STOPWORDS),
        "en": {"the", "of", "and"},
    }
    assert all(
        reference.word_shares[-1] == pytest.approx(0.7, abs=0.03)
        for reference in references
    )


def test_histograms_reject_low_quality_text_and_guards_prevent_false_positives(
    spark, references
):
    rng = random.Random(3)
    cases = [
        (generate_prose(rng, 400), "en", True),
        (generate_prose(rng, 400, GERMAN_STOPWORDS), "en", True),
        (generate_prose(rng, 400), None, True),
        (generate_prose(rng, 400).upper(), "en", False),
        (generate_prose(rng, 400).replace(" ", "### "), None, False),
        (" ".join(generate_random_words(rng, 400)), "en", False),
        (" ".join(generate_random_words(rng, 40)), "en", True),
        ("A B C D E F G H I J K", "en", True),
        (" ".join(generate_random_words(rng, 400)), "rare", True),
        (None, None, False),
        (
            f"{generate_prose(rng, 5_000)} {generate_prose(rng, 5_000, GERMAN_STOPWORDS)}",
            "de",
            True,
        ),
    ]
    texts, langs, expected = zip(*cases)
    scored_df = judge_quality(documents(spark, texts, lang=langs), references)
    assert collect_by_doc_id(scored_df, "kept") == list(expected)
    assert collect_by_doc_id(
        scored_df.where("doc_id IN (0, 1, 8, 9)"), "nearest_lang"
    ) == ["en", "de", None, None]


def test_rejects_low_quality_text_in_languages_without_reference(spark, references):
    rng = random.Random(4)
    numeric_text = " ".join(str(rng.randrange(10**6)) for _ in range(400))
    texts = [
        generate_prose(rng, 400).replace(" ", "### "),
        generate_prose(rng, 400).upper(),
        numeric_text,
        generate_prose(rng, 400, ("ja", "on")),
    ]
    scored_df = judge_quality(
        documents(spark, texts, lang=["und", "und", "und", "fi"]), references
    )
    assert collect_by_doc_id(scored_df, "base_failed", "kept") == [
        (False, False)
    ] * 3 + [(False, True)]


def test_filtered_plan_has_no_python_udfs_shuffles_or_recomputation(
    spark, data_dir, references, capsys
):
    judge_quality(read_table(spark, data_dir, "documents"), references).where(
        "kept"
    ).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("regexp_extract_all") == 2


def test_query_matches_reference_sql_and_labels(spark, data_dir):
    scored_df = queries.quality_divergence(spark, data_dir)
    assert_matches_statement(scored_df, "base_quality_measures", data_dir)
    labelled_df = scored_df.where("NOT base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1
