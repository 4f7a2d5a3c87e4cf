"""Contract tests for all operators and pipeline stages: empty tables, edge-case rows and column name collisions."""

import random

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose
from tidesift.llm.decontamination import decontaminate
from tidesift.llm.documents import get_tokenizer_path
from tidesift.llm.jaccard_join import jaccard_join
from tidesift.llm.line_dedup import remove_repeated_lines
from tidesift.llm.personal_data import find_personal_data
from tidesift.llm.quality import judge_quality
from tidesift.llm.queries import PIECE_MODEL
from tidesift.llm.sentence_pieces import decode_pieces, encode_pieces
from tidesift.llm.substring_dedup import remove_repeated_passages
from tidesift.llm.token_counts import count_tokens
from tidesift.llm.toxicity import score_toxicity, train_toxicity_model

INTERNAL_COLUMN_NAMES = [
    "rank",
    "tie",
    "own_text",
    "row",
    "id",
    "salt",
    "lines",
    "words",
    "spans",
    "remains",
    "col",
    "a.b `c`",
]
RESULT_COLUMN_NAMES = [
    "N_WORDS",
    "n_tokens",
    "n_lines",
    "kept",
    "contaminated",
    "toxicity",
    "masked_text",
    "class_id",
]
OPERATORS = {
    "pieces": lambda docs: decode_pieces(
        encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)),
        get_tokenizer_path(PIECE_MODEL),
    ),
    "lines": remove_repeated_lines,
    "jaccard": jaccard_join,
    "counts": lambda docs: count_tokens(docs, ["word", "##s"]),
    "passages": remove_repeated_passages,
    "quality": judge_quality,
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, docs.selectExpr("doc_id", "1 AS toxic"))
    ),
    "contamination": lambda docs: decontaminate(
        docs, docs.selectExpr("doc_id AS item_id", "'word' AS text")
    ),
    "personal": find_personal_data,
}


@pytest.fixture(scope="module")
def odd_table(spark):
    """Build a table with edge-case texts, invalid UTF-8, null and duplicate ids, duplicate rows and name collisions."""
    rng = random.Random(1)
    duplicate_text = generate_prose(rng, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        duplicate_text,
        duplicate_text,
        generate_prose(rng, 30_000),
        generate_prose(rng, 80),
        generate_prose(rng, 80),
        "broken",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None, None, -(2**63)]
    extra_columns = {
        name: [name] * len(texts)
        for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
    }
    return documents(
        spark, texts, ids, lang=[None] * len(texts), **extra_columns
    ).withColumns(
        {
            "text": expr("IF(text = 'broken', CAST(X'61FF20C3' AS string), text)"),
            "n_chars": lit(None).cast("int"),
            "details": expr("map('nested', array(doc_id))"),
        }
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_rows_and_passthrough_columns(odd_table, name):
    result = OPERATORS[name](odd_table).toArrow()
    assert sorted(map(str, result["doc_id"])) == sorted(
        map(str, odd_table.select("doc_id").toArrow()["doc_id"])
    )
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    for passthrough_column in INTERNAL_COLUMN_NAMES if name != "jaccard" else []:
        assert set(result[passthrough_column].to_pylist()) == {passthrough_column}

    empty_result = OPERATORS[name](odd_table.where("length(text) < 0")).toArrow()
    assert empty_result.num_rows == 0 and empty_result.schema == result.schema


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_clean_rows_and_input_columns(
    spark, data_dir, odd_table, name, stage
):
    result = stage(spark, odd_table, data_dir)
    clean_rows = result.where("doc_id IS NULL OR doc_id = 50").toArrow()
    assert clean_rows.num_rows == (4 if name == "near_duplicates" else 5)
    if stage is not corpus_pipeline.encode:
        assert result.dtypes == odd_table.dtypes
        assert all(
            set(clean_rows[column].to_pylist()) == {column}
            for column in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
        )
    assert stage(spark, odd_table.where("length(text) < 0"), data_dir).collect() == []
