import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_words,
    collect_by_doc_id,
    documents,
    generate_random_words,
)
from tidesift.llm import queries
from tidesift.llm.jaccard_join import JoinSettings, drop_near_duplicates, jaccard_join
from tidesift.llm.minhash import Banding, ShingleSets


def brute_force_jaccard_join(texts: list) -> list[tuple[int, int]]:
    """Return each text's cluster id and link count, computed from exact all-pairs Jaccard similarity."""
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in map(ascii_words, texts)
    ]
    inverted_index = defaultdict(list)
    for index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(index)
    adjacency = []
    for index, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != index
        )
        adjacency.append(
            [
                other
                for other, n in overlaps.items()
                if 5 * n >= 4 * (len(shingles) + len(shingle_sets[other]) - n)
            ]
        )
    cluster_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (index := stack.pop()) not in cluster_ids:
                cluster_ids[index] = root
                stack += adjacency[index]
    return [(cluster_ids[index], len(adjacency[index])) for index in range(len(texts))]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        [edited_words[index]] = generate_random_words(rng, 1)
    return edited_words


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.999, max_hashes=128)
    assert (
        banding.recall(0.8)
        >= 0.999
        > Banding(banding.n_bands - 1, banding.n_rows).recall(0.8)
    )
    assert Banding(128 // (banding.n_rows + 1), banding.n_rows + 1).recall(0.8) < 0.999
    with pytest.raises(ValueError):
        Banding.for_recall(0.01, 0.999, max_hashes=16)


def test_band_collision_rate_matches_theoretical_probability():
    rng = random.Random(1)
    banding = Banding(n_bands=5, n_rows=6)
    word_lists = [generate_random_words(rng, 104) for _ in range(3_000)]
    left, right = (
        banding.buckets(
            ShingleSets.of_texts(
                pa.array([" ".join(words[word_slice]) for words in word_lists]), 5
            )
        )
        for word_slice in (slice(10, None), slice(None, -10))
    )
    assert (left == right).mean() == pytest.approx(0.8**6, abs=0.015)
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.03
    )


@pytest.mark.parametrize("block_size", [2_000, 20_000])
def test_clusters_chains_and_edge_cases_match_brute_force_with_small_blocks(
    spark, block_size
):
    rng = random.Random(2)
    dense_base, sparse_base, chain_base, boundary_base, long_text = (
        generate_random_words(rng, count) for count in (150, 100, 400, 54, 60_000)
    )
    texts = [
        apply_random_edits(rng, dense_base, rng.choice([0, 1, 1, 1, 2, 3]))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng, sparse_base, rng.randint(1, 4)) for _ in range(80)
    ]
    texts += [chain_base[start : start + 100] for start in range(0, 300, 8)]
    texts += [
        boundary_base,
        boundary_base[:44],
        boundary_base[11:],
        long_text,
        apply_random_edits(rng, long_text, 500),
        ["la"] * 9,
        ["la"] * 90,
    ]
    texts = [*(" ".join(words) for words in texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    result = jaccard_join(documents(spark, texts), JoinSettings(block_size=block_size))
    assert collect_by_doc_id(result, "class_id", "n_links") == brute_force_jaccard_join(
        texts
    )


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(3)
    words = generate_random_words(rng, 200)
    original = " ".join(words)
    near_duplicate = " ".join(apply_random_edits(rng, words, 1))
    texts = [near_duplicate, original, original, original, "other", None]
    ids = [5, None, 3, 3, None, 8]
    docs = documents(spark, texts, ids, source=list("azcbde"))
    assert collect_by_doc_id(
        drop_near_duplicates(docs), "doc_id", "text", "source"
    ) == [
        (3, original, "b"),
        (8, None, "e"),
        (None, "other", "d"),
    ]


def test_query_matches_brute_force(spark, data_dir, sample_texts):
    actual = collect_by_doc_id(
        queries.near_duplicate_classes(spark, data_dir),
        "doc_id",
        "class_id",
        "n_links",
        "is_first",
    )
    ids = [doc_id for doc_id, *_ in actual]
    expected = zip(ids, brute_force_jaccard_join(sample_texts))
    assert actual == [
        (doc_id, ids[root], n_links, doc_id == ids[root])
        for doc_id, (root, n_links) in expected
    ]
