import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)
from tidesift.llm import queries
from tidesift.llm.pu_learning import (
    SparseRows,
    corrected_risks,
    fit_positive_unlabelled,
)
from tidesift.llm.toxicity import score_toxicity, train_toxicity_model

# These insults are made up for the test.
INSULTS = ["grubnork", "grubnorkish", "snarfwit", "blatherslug"]


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(*np.nonzero(matrix), matrix[np.nonzero(matrix)], matrix.shape)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of 1,000 texts (every fifth one toxic), 500 duplicates of the first, and the edge cases."""
    rng = random.Random(1)
    texts = [
        " ".join([generate_prose(rng, 60), *rng.sample(INSULTS, 2 * (doc_id % 5 == 0))])
        for doc_id in range(1_000)
    ]
    return documents(spark, [*texts, *[texts[0]] * 500, *EDGE_CASE_TEXTS])


@pytest.fixture(scope="module")
def confirmed(spark):
    return labels(
        spark, [(doc_id, 1) for doc_id in [*range(0, 300, 5), *range(1_000, 1_500)]]
    )


@pytest.fixture(scope="module")
def model(corpus, confirmed):
    return train_toxicity_model(corpus, confirmed, prior=0.2)


def test_prior_correction_recovers_true_probabilities_without_negative_labels():
    rng = np.random.default_rng(2)
    is_toxic = np.r_[np.full(4_000, True), rng.random(40_000) < 0.25]
    has_word = rng.random(len(is_toxic)) < np.where(is_toxic, 0.6, 0.1)
    classifier = fit_positive_unlabelled(
        to_sparse_rows(has_word[:, None] * 1.0),
        np.arange(len(is_toxic)) < 4_000,
        prior=0.25,
    )
    assert classifier.probabilities(
        to_sparse_rows(np.array([[0.0], [1.0]]))
    ) == pytest.approx([0.1 / 0.775, 2 / 3], abs=0.03)


def test_negative_class_risk_stays_near_zero_when_model_can_overfit_positives():
    features = to_sparse_rows(np.eye(200))
    is_positive = np.arange(200) < 50
    classifier = fit_positive_unlabelled(features, is_positive, prior=0.3, penalty=0)
    _, negative_risk = corrected_risks(
        features.times(classifier.weights) + classifier.bias, is_positive, 0.3
    )
    assert abs(negative_risk) < 0.02


def test_detects_unlabelled_toxic_texts(corpus, model):
    scores = collect_by_doc_id(score_toxicity(corpus, model), "toxicity")
    assert [score >= 0.3 for score in scores[:1_000]] == [
        doc_id % 5 == 0 for doc_id in range(1_000)
    ]
    assert set(scores[1_500:]) == {min(scores)}


def test_score_reflects_unseen_word_forms_case_variants_and_end_of_long_text(
    spark, model
):
    long_text = generate_prose(random.Random(3), 200_000)
    texts = ["GRUBNORKERS, Snarfwitted!", long_text, f"{long_text} snarfwit"]
    variant_score, clean_score, insult_score = collect_by_doc_id(
        score_toxicity(documents(spark, texts), model), "toxicity"
    )
    assert variant_score > 0.5 and insult_score > clean_score


def test_term_frequency_separates_classes_when_word_is_in_every_text(spark):
    rng = random.Random(4)
    texts = [
        generate_prose(rng, 200) + " sludge" * (1 if doc_id % 5 else 5)
        for doc_id in range(500)
    ]
    docs = documents(spark, texts)
    labels_df = labels(spark, [(doc_id, 1) for doc_id in range(0, 200, 5)])
    scores = collect_by_doc_id(
        score_toxicity(docs, train_toxicity_model(docs, labels_df, prior=0.2)),
        "toxicity",
    )
    assert [score >= 0.3 for score in scores] == [
        doc_id % 5 == 0 for doc_id in range(500)
    ]


def test_model_is_independent_of_partitioning(corpus, confirmed, model):
    retrained = train_toxicity_model(
        corpus.repartition(5), confirmed.coalesce(1), prior=0.2
    )
    assert np.array_equal(retrained.features, model.features)
    assert np.array_equal(retrained.classifier.weights, model.classifier.weights)


@pytest.mark.parametrize(
    "rows", [[], [(0, 0), (1, None), (None, 1), (99, 1)], [(0, 1), (0, 0), (0, 1)]]
)
def test_degenerate_labels_produce_constant_score(spark, rows):
    docs = documents(spark, EDGE_CASE_TEXTS)
    [score] = set(
        collect_by_doc_id(
            score_toxicity(docs, train_toxicity_model(docs, labels(spark, rows))),
            "toxicity",
        )
    )
    assert 0 < score < 1


def test_query_is_accurate_on_holdout_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    large_data_dir = Path(data_dir).with_name("sf0.1")
    scored = (
        queries.toxicity_scores(spark, str(large_data_dir)).toArrow().sort_by("doc_id")
    )
    labelled = (
        pq.read_table(large_data_dir / "labels.parquet")
        .to_pandas()
        .merge(scored.to_pandas())
    )
    assert labelled.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labelled.doc_id
    ]
    held_out = labelled[labelled.held_out]
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.85
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.03

    labelled.loc[labelled.held_out, "toxic"] = 1 - held_out.toxic
    labelled[["doc_id", "toxic"]].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(large_data_dir / "documents.parquet")
    assert (
        queries.toxicity_scores(spark, str(tmp_path))
        .toArrow()
        .sort_by("doc_id")
        .equals(scored)
    )
