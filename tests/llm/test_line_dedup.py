import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    collect_by_doc_id,
    documents,
)
from tidesift.llm import queries
from tidesift.llm.line_dedup import remove_repeated_lines


def brute_force_line_dedup(texts: list, window: int):
    seen = set()
    for text in texts:
        lines = (text or "").split("\n")
        non_blank_indices = [
            index for index, line in enumerate(lines) if line.encode().strip()
        ]
        duplicate_indices = set()
        for start in range(len(non_blank_indices) - window + 1):
            window_indices = non_blank_indices[start : start + window]
            key = tuple(lines[index].encode().strip() for index in window_indices)
            duplicate_indices.update(window_indices if key in seen else [])
            seen.add(key)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in duplicate_indices
        )
        yield None if text is None else deduplicated_text, len(non_blank_indices), len(
            duplicate_indices
        )


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    texts = [
        "a\nb\nc\nd",
        "x\na\n b\r\n\nc\nd\ny",
        "a\nb\nz\nc\nd",
        "a\nb",
        "a\nb\nc\nd",
        "r\nr\nr\nr\nr",
    ]
    assert collect_by_doc_id(
        remove_repeated_lines(documents(spark, texts)),
        "text",
        "n_lines",
        "n_lines_removed",
    ) == [
        ("a\nb\nc\nd", 4, 0),
        ("x\n\ny", 6, 4),
        ("a\nb\nz\nc\nd", 5, 0),
        ("a\nb", 2, 0),
        ("", 4, 4),
        ("r", 5, 4),
    ]


@pytest.mark.parametrize("window", [1, 3])
def test_random_edge_case_and_long_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    lines = ["menu", " menu\r", "", "\t", "ab", "a", "b", "é", "footer"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(str(number % 30_000) for number in range(50_000)),
    ]
    result = remove_repeated_lines(documents(spark, texts), window)
    assert collect_by_doc_id(result, "text", "n_lines", "n_lines_removed") == list(
        brute_force_line_dedup(texts, window)
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    result = remove_repeated_lines(documents(spark, ["a\nb\nc"] * 3, ids=[None, 7, 7]))
    assert collect_by_doc_id(result, "doc_id", "text") == [
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (None, ""),
    ]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_statement(
        queries.line_dedup(spark, data_dir), "line_dedup", data_dir
    )
