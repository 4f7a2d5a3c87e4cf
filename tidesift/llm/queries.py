"""Predefined queries, each applying one operator with production settings to all documents in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from tidesift.llm.byte_tokenizer import ByteTokenizer
from tidesift.llm.decontamination import decontaminate
from tidesift.llm.documents import get_tokenizer_path
from tidesift.llm.jaccard_join import jaccard_join
from tidesift.llm.line_dedup import remove_repeated_lines
from tidesift.llm.personal_data import RULE_KINDS, find_personal_data
from tidesift.llm.quality import (
    BASE_METRIC_COLUMNS,
    FILTER_RESULT_COLUMNS,
    judge_quality,
)
from tidesift.llm.sentence_pieces import encode_pieces
from tidesift.llm.substring_dedup import remove_repeated_passages
from tidesift.llm.token_counts import count_tokens, read_vocabulary
from tidesift.llm.toxicity import score_toxicity, train_toxicity_model
from tidesift.llm.training_shards import read_sequences, write_training_shards
from tidesift.llm.words import WHITE_SPACE
from tidesift.scratch import new_scratch_path
from tidesift.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3


def dropout_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with 10% BPE-dropout and report whether the token ids decode to the original text."""
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "is_lossless")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus from each document."""
    deduplicated_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "n_lines", "n_lines_removed")


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        read_vocabulary(get_tokenizer_path(PIECE_MODEL)),
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard similarity >= 0.8)."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled shards of 2,048-token sequences, then read them back and hash each sequence."""
    output_dir = new_scratch_path(spark, "training-shards")
    write_training_shards(
        read_table(spark, data_dir, "documents"),
        output_dir,
        ByteTokenizer(get_tokenizer_path(BYTE_RANKS)),
    )
    return (
        read_sequences(spark, output_dir)
        .withColumn("tokens_sha256", sha2("tokens", 256))
        .drop("tokens")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 20+ words and return each document's word counts and a hash of the retained words."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    retained_text = array_join(
        regexp_extract_all(coalesce("text", lit("")), lit(f"[^{WHITE_SPACE}]+"), 0), " "
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2(retained_text, 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark word overlap, the count and hash of matched items, and a contamination flag."""
    contamination_df = decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, distances to the nearest language reference, and quality filter result."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *BASE_METRIC_COLUMNS, *FILTER_RESULT_COLUMNS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with 25% of the documents and their labels held out from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_toxicity_model(docs.where(~is_held_out), labels.where(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a hash of each document's rule-based PII spans, plus all rule and model spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("personal_spans", lambda span: span.by_rule)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_rule_spans, RULE_KINDS),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("personal_spans")).alias("spans"),
    )
