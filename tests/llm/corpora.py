"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.comparison import assert_same_table
from tidesift.llm.statements import load_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c\n",
    "word",
    "  two  spaces\tand a tab\r\n",
    "nul\x00inside, no-break space and line separator",
    "Ünïcödé ß İ 海洋生物 🐙🐙 é ﬁ",
    "<s> </s> <unk> <0x41> <|endoftext|> ##ing",
    "x" * 5_000,
]


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Create a documents DataFrame with three partitions. Ids count up from 0 unless ``ids`` is given."""
    ids = list(range(len(texts))) if ids is None else ids
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            **extra_columns,
        }
    )
    return spark.createDataFrame(table).repartition(3)


def collect_by_doc_id(df: DataFrame, *column_names: str) -> list:
    """Collect the given columns ordered by ``doc_id``, as values for one column or tuples for several."""
    table = df.toArrow().sort_by("doc_id")
    columns = [table[name].to_pylist() for name in column_names]
    return columns[0] if len(column_names) == 1 else list(zip(*columns))


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate words from random letters. Duplicates are possible but rare."""
    return [
        "".join(rng.choices("abcdefghiklmnoprstuäé", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def generate_prose(
    rng: random.Random, n_words: int, stopwords: tuple[str, ...] = ("the", "of", "and")
) -> str:
    """Generate a line of random words, about 30% of which are ``stopwords``."""
    return " ".join(
        rng.choice(stopwords) if rng.random() < 0.3 else word
        for word in generate_random_words(rng, n_words)
    )


def ascii_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def assert_matches_statement(
    result: DataFrame, statement_name: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = connection.sql(load_sql(statement_name)).to_arrow_table()
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)
