"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents for training.

Each stage takes the Spark session, the output of the previous stage, and the data directory. Every stage except the
last preserves its input columns. See ``tidesift.llm`` for how null ids and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidesift.llm.decontamination import decontaminate
from tidesift.llm.documents import apply_and_filter, get_tokenizer_path
from tidesift.llm.jaccard_join import drop_near_duplicates
from tidesift.llm.line_dedup import remove_repeated_lines
from tidesift.llm.quality import judge_quality
from tidesift.llm.queries import PIECE_MODEL
from tidesift.llm.sentence_pieces import encode_pieces
from tidesift.scratch import passing_tables, materialize_to_parquet
from tidesift.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, too repetitive or too far from their language's reference."""
    return apply_and_filter(docs, judge_quality, keep=col("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and drop documents that lose every line. Null and empty texts are kept."""
    n_removed = col("n_lines_removed")
    return apply_and_filter(
        docs,
        remove_repeated_lines,
        keep=(n_removed == 0) | (n_removed < col("n_lines")),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Null and empty texts never match and are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove long benchmark matches from the rest. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_and_filter(
        docs, lambda df: decontaminate(df, benchmark), keep=~col("contaminated")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its piece ids, encoded with merge dropout. Null and empty texts produce no ids."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", remove_benchmark_text),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with passing_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_parquet(final_stage(spark, docs, sf_dir))
