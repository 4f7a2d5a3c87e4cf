"""Toxicity scoring with positive-unlabelled (PU) learning, which needs only toxic examples and unlabelled text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    lit,
    ln,
    when,
    xxhash64,
)

from tidesift.llm.arrays import (
    list_array,
    get_list_offsets,
    get_segment_ids,
    find_sorted_indices,
)
from tidesift.llm.documents import to_working_df, apply_arrow_udf, with_results
from tidesift.llm.pu_learning import (
    LinearClassifier,
    SparseRows,
    fit_positive_unlabelled,
)
from tidesift.llm.words import LETTERS_AND_DIGITS, Words, string_hashes
from tidesift.scratch import passing_tables

_STEM_LENGTHS = (4, 5, 6, 7)
# A repeated term that occurs at least once per this many words also yields a *dense* feature, marked by an odd hash.
_DENSE_WORDS = 100
# Long texts contain more terms by chance, so presence features are down-weighted as texts grow past this word count.
_DAMPING_WORDS = 100
# A feature must be more frequent in toxic texts at about the 0.05% significance level and meet the minimum precision.
_MIN_LIKELIHOOD_RATIO = 12.0
_MIN_PRECISION = 0.3
_WEIGHT_PENALTY = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier over the presence and density of words and stems. ``features`` holds the sorted feature hashes."""

    features: np.ndarray
    classifier: LinearClassifier


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = 5_000,
    max_unlabelled: int = 20_000,
    max_features: int = 4_096,
) -> ToxicityModel:
    """Train a PU classifier whose positives are the documents marked 1 in ``labels`` (``doc_id``, ``toxic``).

    All documents form the unlabelled set; none is treated as a negative. Other labels are only used to estimate
    ``prior``, the toxic fraction of distinct texts, if it is not given. Null labels and labels of unknown documents are
    ignored, and a 1 overrides a 0 for the same text. With no positives, the model predicts the prior for every text.

    The classifier is fitted on the driver, on at most ``max_positives`` and ``max_unlabelled`` distinct texts, sampled
    by hash and limited to ``max_features`` features each. Duplicates therefore count once, and the model does not
    depend on partitioning.
    """
    texts = to_working_df(docs).select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") == 1).alias("is_toxic")
    )
    with passing_tables(docs.sparkSession) as materialize:
        labelled = texts.drop("text").join(doc_labels, "doc_id", "left")
        distinct_texts = materialize(
            labelled.groupBy("text_hash").agg(F.max("is_toxic").alias("is_toxic"))
        )
        n_texts, n_labelled, n_toxic = distinct_texts.agg(
            F.count("*"), F.count("is_toxic"), count_if("is_toxic")
        ).first()
        prior = (n_toxic + 0.1) / (n_labelled + 1) if prior is None else prior

        positives = (
            distinct_texts.where("is_toxic").orderBy("text_hash").limit(max_positives)
        )
        unlabelled = distinct_texts.orderBy("text_hash").limit(max_unlabelled)
        sample_keys = positives.withColumn("is_toxic", lit(True)).union(
            unlabelled.withColumn("is_toxic", lit(False))
        )
        sample = texts.join(broadcast(sample_keys), "text_hash").dropDuplicates(
            ["text_hash", "is_toxic"]
        )
        schema = "features array<bigint>, n_words bigint"
        examples = materialize(
            sample.select(
                "text_hash",
                "is_toxic",
                apply_arrow_udf(_extract_features, schema, "text"),
            )
        )

        sample_sizes = min(n_toxic, max_positives), min(n_texts, max_unlabelled)
        features = _select_features(examples, *sample_sizes, prior, max_features)
        feature_indices = apply_arrow_udf(
            lambda hashes: [_places(hashes, features)], "places array<int>", "features"
        )
        table = examples.select(
            "text_hash", "is_toxic", "n_words", feature_indices
        ).toArrow()
    table = table.sort_by([("is_toxic", "ascending"), ("text_hash", "ascending")])
    matrix = _build_feature_matrix(
        table["places"].combine_chunks(), table["n_words"].to_numpy(), features
    )
    classifier = fit_positive_unlabelled(
        matrix, table["is_toxic"].to_numpy(), prior, _WEIGHT_PENALTY
    )
    return ToxicityModel(features, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1, computed solely from each document's full text.

    Null or empty texts get the model's lowest score. See the package docs for other edge cases. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        features, n_words = _extract_features(texts, model.features)
        matrix = _build_feature_matrix(
            _places(features, model.features), n_words, model.features
        )
        return [model.classifier.probabilities(matrix)]

    return with_results(
        to_working_df(docs).select(
            "*", apply_arrow_udf(score_batch, "toxicity double", "text")
        ),
        "toxicity",
    )


def _extract_features(
    texts: pa.Array, among: np.ndarray | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Return the feature hashes of each text's lowercased words and stems, along with its word count."""
    words = Words(texts, LETTERS_AND_DIGITS)
    codes, distinct_words = words.encode(lower_ascii=True)
    lowercased = pc.utf8_lower(distinct_words.cast(pa.large_string()))
    forms = [
        lowercased,
        *(pc.utf8_slice_codeunits(lowercased, 0, length) for length in _STEM_LENGTHS),
    ]
    encoded = pa.concat_arrays(forms).dictionary_encode()
    hashes = string_hashes(encoded.dictionary).view(np.int64) & ~1
    is_selected = (
        np.full(len(hashes), True)
        if among is None
        else find_sorted_indices(among & ~1, hashes) >= 0
    )

    term_ids = encoded.indices.to_numpy().reshape(len(forms), -1)
    is_counted = is_selected[term_ids]
    is_counted[1:] &= term_ids[1:] != term_ids[0]
    form, word = np.nonzero(is_counted[:, codes])
    pairs, term_counts = np.unique(
        get_segment_ids(words.bounds)[word] << 32 | term_ids[form, codes[word]],
        return_counts=True,
    )
    rows = pairs >> 32
    term_hashes = hashes[pairs & 0xFFFFFFFF]
    dense = np.flatnonzero(
        (term_counts > 1) & (term_counts * _DENSE_WORDS >= words.counts[rows])
    )
    offsets = np.searchsorted(
        np.insert(rows, dense, rows[dense]), np.arange(len(texts) + 1)
    )
    return (
        list_array(np.insert(term_hashes, dense, term_hashes[dense] | 1), offsets),
        words.counts,
    )


def _places(hash_lists: pa.Array, features: np.ndarray) -> pa.Array:
    """Map each list of hashes to indices into ``features``, dropping hashes that are not found."""
    indices = find_sorted_indices(features, hash_lists.flatten().to_numpy())
    matched = np.flatnonzero(indices >= 0)
    return list_array(
        indices[matched].astype(np.int32),
        np.searchsorted(matched, get_list_offsets(hash_lists)),
    )


def _build_feature_matrix(
    feature_indices: pa.Array, n_words: np.ndarray, features: np.ndarray
) -> SparseRows:
    """Build the sparse feature matrix. Entries are sorted so that sums are bitwise identical regardless of batching."""
    rows = get_segment_ids(get_list_offsets(feature_indices))
    columns = feature_indices.flatten().to_numpy()
    columns = columns[np.lexsort((columns, rows))]
    values = np.where(
        features[columns] & 1, 1, 1 / np.sqrt(1 + n_words[rows] / _DAMPING_WORDS)
    )
    return SparseRows(rows, columns, values, (len(feature_indices), len(features)))


def _select_features(
    examples: DataFrame, n_toxic: int, n_unlabelled: int, prior: float, limit: int
) -> np.ndarray:
    """Return the sorted hashes of the features most associated with toxic texts, using a likelihood-ratio test."""

    def g_test_term(count: Column, n_examples: int) -> Column:
        expected = (
            (col("toxic") + col("unlabelled"))
            * n_examples
            / max(n_toxic + n_unlabelled, 1)
        )
        return when(count > 0, 2 * count * ln(count / expected)).otherwise(0.0)

    occurrences = examples.select("is_toxic", explode("features").alias("feature"))
    counts = occurrences.groupBy("feature").agg(
        count_if("is_toxic").alias("toxic"),
        count_if(~col("is_toxic")).alias("unlabelled"),
    )
    ratio = g_test_term(col("toxic"), n_toxic) + g_test_term(
        col("unlabelled"), n_unlabelled
    )
    is_precise = prior * n_unlabelled * col("toxic") >= max(
        prior, _MIN_PRECISION
    ) * n_toxic * col("unlabelled")
    selected = (
        counts.where(is_precise & (ratio >= _MIN_LIKELIHOOD_RATIO))
        .orderBy(ratio.desc(), "feature")
        .limit(limit)
    )
    return np.sort(np.array([row.feature for row in selected.collect()], np.int64))
