"""Detect and remove passages of training documents that overlap with evaluation benchmarks."""

import math
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tidesift.llm.documents import DOC_KEY, to_working_df, apply_arrow_udf, with_results
from tidesift.llm.suffix_automaton import ItemAutomaton
from tidesift.llm.words import LETTERS_AND_DIGITS, SPANS_TYPE, Spans, Words
from tidesift.scratch import materialize_to_parquet

_RESULT_COLUMNS = [
    "n_words",
    "n_hit",
    "longest_match",
    "hit_spans",
    "item_ids",
    "contaminated",
]
_PREVIOUS_HITS_TYPE = (
    f"struct<spans: {SPANS_TYPE}, item_ids: array<string>, longest_match: bigint>"
)
_SCHEMA = (
    f"n_words bigint, n_hit bigint, longest_match bigint, hit_spans {SPANS_TYPE}, item_ids array<string>, "
    "contaminated boolean, remains string"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_span_words: int = 12,
    coverage_limit: float = 0.05,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove passages that match ``benchmark`` (``item_id``, ``text``) and add contamination metrics.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each benchmark item is
    split into n-grams of ``window`` words; a shorter item is a single n-gram. A document word is a *hit* if it is part
    of a matching n-gram. A document is ``contaminated`` if it has hits and they cover at least ``coverage_limit`` of
    its words. All hit spans are removed from contaminated documents; in other documents, only spans longer than
    ``max_span_words`` are removed.

    Adds ``n_words`` and ``n_hit`` (both before removal), ``hit_spans`` (word offsets), ``longest_match`` (the longest
    run of words that a hit shares with one item), ``item_ids`` (sorted strings) and ``contaminated``. Null or empty
    text has no hits and is returned unchanged. Items without words match nothing, duplicate items count once, and a
    null item id is reported as the string ``null``. See the package docstring for other edge cases.

    The automaton is sent to every task and needs about 70 times the size of its items in memory, so the benchmark is
    split into shards of about ``automaton_bytes``, with one pass over the corpus per shard. A single shard needs no
    shuffle of the corpus. Otherwise, earlier passes materialise only their hits, which are joined into the final pass
    in a single join.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")

    def match_shard(df: DataFrame, shard: DataFrame) -> DataFrame:
        items = shard.toArrow()
        automaton = ItemAutomaton(
            items["item_id"].to_pylist(), items["text"].combine_chunks(), window
        )
        match_fn = partial(
            _match_benchmark,
            automaton,
            max_span_words,
            Fraction(coverage_limit).limit_denominator(),
        )
        return df.select("*", apply_arrow_udf(match_fn, _SCHEMA, "text", "earlier"))

    working_df = to_working_df(docs)
    input_df = working_df.withColumn("earlier", lit(None).cast(_PREVIOUS_HITS_TYPE))
    *earlier_shards, last_shard = _parts(benchmark, automaton_bytes)
    if earlier_shards:
        hits = struct("hit_spans", "item_ids", "longest_match").alias("hits")
        hit_dfs = [
            materialize_to_parquet(
                match_shard(input_df, shard).where("n_hit > 0").select(*DOC_KEY, hits)
            )
            for shard in earlier_shards
        ]
        array_aggs = (
            flatten(collect_set(f"hits.{name}")) for name in ("hit_spans", "item_ids")
        )
        earlier = (
            struct(*array_aggs, F.max("hits.longest_match"))
            .cast(_PREVIOUS_HITS_TYPE)
            .alias("earlier")
        )
        input_df = working_df.join(
            reduce(DataFrame.union, hit_dfs).groupBy(*DOC_KEY).agg(earlier),
            DOC_KEY,
            "left",
        )
    annotated_df = match_shard(input_df, last_shard)
    return with_results(
        annotated_df.withColumn("text", coalesce("remains", "text")), *_RESULT_COLUMNS
    )


def _parts(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into shards of about ``shard_bytes``."""
    item_id = coalesce(col("item_id").cast("string"), lit("null"))
    items = benchmark.select(
        item_id.alias("item_id"), col("text").cast("string")
    ).distinct()
    [n_bytes] = items.agg(F.sum(octet_length(concat_ws("", "item_id", "text")))).first()
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    return [
        items.where(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    ]


def _match_benchmark(
    automaton: ItemAutomaton,
    max_span_words: int,
    coverage_limit: Fraction,
    texts: pa.Array,
    earlier: pa.Array,
) -> tuple:
    """Merge this automaton's hits with those of earlier passes, and return contamination metrics and cleaned texts."""
    earlier_spans, earlier_item_ids, earlier_longest_match = earlier.flatten()
    words = Words(texts, LETTERS_AND_DIGITS)
    hits = automaton.hits(words)
    spans = (
        Spans.from_arrow(earlier_spans).plus(hits.text, hits.start, hits.end).merged()
    )
    longest_match = earlier_longest_match.fill_null(0).to_numpy().copy()
    np.maximum.at(longest_match, hits.text, hits.matched)
    matched_item_ids = [
        set(item_ids or []) for item_ids in earlier_item_ids.to_pylist()
    ]
    for text_index, state in set(zip(hits.text.tolist(), hits.state.tolist())):
        matched_item_ids[text_index] |= automaton.items_at[state]

    n_hit = spans.n_words()
    contaminated = (n_hit > 0) & (
        n_hit * coverage_limit.denominator >= words.counts * coverage_limit.numerator
    )
    cleaned_texts = words.without(
        spans.where(
            (spans.end - spans.start > max_span_words) | contaminated[spans.text]
        )
    )
    return (
        words.counts,
        n_hit,
        longest_match,
        spans.to_arrow(),
        list(map(sorted, matched_item_ids)),
        contaminated,
        cleaned_texts,
    )
