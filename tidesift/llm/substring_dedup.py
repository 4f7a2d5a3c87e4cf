"""Exact substring deduplication: remove passages that occur earlier in the corpus, at any position in a text.

The corpus's suffix tree is partitioned into subtrees by variable-length prefix, as in ERA (Mansour et al., VLDB 2011):
a prefix with too many suffixes for one task's memory is extended by a word. Each task builds the subtrees for one
group of prefixes and finds the repeats at their deep internal nodes. See ``suffix_trees`` for details.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, struct

from tidesift.llm.arrays import splitmix64_mix
from tidesift.llm.documents import (
    DOC_KEY,
    split_batches,
    to_working_df,
    apply_arrow_udf,
    with_results,
)
from tidesift.llm.suffix_trees import (
    AnchoredTexts,
    anchor_width,
    find_repeats_in_group,
    split_duplicate_contexts,
)
from tidesift.llm.words import SPANS_TYPE, Spans, Words
from tidesift.scratch import passing_tables, materialize_to_parquet

_SPAN_SCHEMA = "rank bigint, tie bigint, start int, end int"
_SUFFIX_SCHEMA = (
    "rank bigint, tie bigint, group int, start int, end int, lead int, context binary"
)
_SAMPLE_FRACTION = 1 / 256
_MAX_FREQUENT_PER_LENGTH = 1 << 22


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, group_size: int = 50_000, n_passes: int = 2
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. "Earlier" means by corpus order, then by position in the
    text; all windows are matched against the original input. Whitespace around a removed passage is preserved.

    Returns the documents with the deduplicated ``text``, ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (the maximal repeated passages, as word offsets). Texts that are null, empty or shorter than a
    window are unchanged. See the package docstring for other edge cases.

    The other two parameters do not affect the result. ``group_size`` is the number of suffixes a task holds in memory,
    at about 2 KB each. The groups are processed in ``n_passes`` passes over the corpus, each releasing its shuffle
    data before the next begins; the total shuffle volume is about three times the size of the text.
    """
    if min(window, group_size, n_passes) < 1:
        raise ValueError(
            "The window, the group size and the number of passes must be positive."
        )
    working_df = to_working_df(docs)
    texts = working_df.select(*DOC_KEY, "text")
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_prefixes, n_groups = _plan_groups(
        texts, window, group_size, n_passes * n_partitions
    )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_repeats_in_group(batches, window, group_size)

    span_dfs = []
    for pass_idx in range(n_passes):
        group_ids = range(
            n_groups * pass_idx // n_passes, n_groups * (pass_idx + 1) // n_passes
        )
        suffixes_df = _build_suffixes(
            texts, window, hot_prefixes, n_groups, group_ids
        ).repartitionById(n_partitions, "group")
        span_dfs.append(
            materialize_to_parquet(
                suffixes_df.groupBy("group").applyInArrow(find_repeats, _SPAN_SCHEMA)
            )
        )

    spans_df = (
        reduce(DataFrame.union, span_dfs)
        .groupBy(*DOC_KEY)
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    schema = (
        f"remains string, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    )
    deduped_df = working_df.join(spans_df, DOC_KEY, "left").select(
        "*", apply_arrow_udf(_remove_duplicate_spans, schema, "text", "spans")
    )
    return with_results(
        deduped_df.withColumn("text", coalesce("remains", "text")),
        "n_words",
        "n_removed",
        "removed_spans",
    )


def _plan_groups(
    texts: DataFrame, window: int, group_size: int, n_tasks: int
) -> tuple[np.ndarray, int]:
    """Return sorted hashes of the hot prefixes that would fill half a group, and a group count divisible by ``n_tasks``.

    Like range partition bounds, these are estimated from a sample and only affect which group a suffix is assigned to.
    There are at most ``_MAX_FREQUENT_PER_LENGTH`` hot prefixes per length, which bounds the data sent to the tasks.
    """
    spark = texts.sparkSession
    width = anchor_width(window)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            anchored = AnchoredTexts(batch["text"], window)
            random_values = np.random.default_rng(len(anchored.anchors)).random(
                len(anchored.anchors)
            )
            anchors = anchored.anchors[random_values < _SAMPLE_FRACTION]
            prefixes = [
                anchored.prefixes(anchors, length) for length in range(1, width + 1)
            ]
            yield pa.record_batch({"prefix": np.concatenate(prefixes)})

    with passing_tables(spark) as materialize:
        sample_df = materialize(texts.mapInArrow(sample_prefixes, "prefix bigint"))
        n_sampled = sample_df.count() / width
        n_groups = n_tasks * max(
            1, math.ceil(n_sampled / _SAMPLE_FRACTION / group_size / n_tasks)
        )
        threshold = max(2.0, n_sampled / min(2 * n_groups, _MAX_FREQUENT_PER_LENGTH))
        hot_prefixes = (
            sample_df.groupBy("prefix")
            .count()
            .where(col("count") > threshold)
            .select("prefix")
            .toArrow()
        )
    return np.sort(hot_prefixes["prefix"].to_numpy()), n_groups


def _build_suffixes(
    texts: DataFrame,
    window: int,
    hot_prefixes: np.ndarray,
    n_groups: int,
    group_ids: range,
) -> DataFrame:
    """Build the suffix rows for the groups in ``group_ids``.

    Duplicates within a batch are resolved map-side. They are shuffled without their context and assigned to a group by
    position rather than by prefix, so a very common passage does not cause data skew.
    """

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            columns = AnchoredTexts(batch["text"], window).suffixes(
                hot_prefixes, n_groups, group_ids
            )
            doc_keys = batch.select(DOC_KEY).take(columns.pop("text"))
            earliest, duplicates = split_duplicate_contexts(
                pa.table({name: doc_keys[name] for name in DOC_KEY} | columns)
            )
            duplicate_columns = {
                name: duplicates[name] for name in duplicates.column_names
            }
            salts = (
                splitmix64_mix(duplicates["rank"].to_numpy().view(np.uint64)).view(
                    np.int64
                )
                + duplicates["start"].to_numpy()
            )
            duplicate_columns["group"] = (
                group_ids.start + salts % len(group_ids)
            ).astype(np.int32)
            duplicate_columns["context"] = pa.nulls(len(duplicates), pa.binary())
            yield from pa.concat_tables(
                [earliest, pa.table(duplicate_columns)]
            ).to_batches()

    return texts.mapInArrow(extract_suffixes, _SUFFIX_SCHEMA)


def _remove_duplicate_spans(texts: pa.Array, repeats: pa.Array) -> tuple:
    words = Words(texts)
    spans = Spans.from_arrow(repeats).merged()
    return words.without(spans), words.counts, spans.n_words(), spans.to_arrow()
