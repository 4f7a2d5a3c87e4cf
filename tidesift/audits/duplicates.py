"""Duplicate detection for observations that were delivered or republished more than once."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, posexplode

from tidesift.operators.components import connected_components
from tidesift.operators.joins import LookupTable
from tidesift.operators.key_filter import KEY_HASH, KeyBloomFilter, key_hashes
from tidesift.scratch import checkpoint

IDENTIFIERS = ("record_id", "occurrenceID", "catalogNumber")
HASHES_PER_TASK = 1_000_000


def duplicate_record_clusters(
    raw: DataFrame, id_columns: Sequence[str] = IDENTIFIERS
) -> DataFrame:
    """Assign each row that shares an identifier with another row to a cluster, using connected components.

    Null and empty identifiers are ignored. Each row is linked only to the first row with the same identifier, so an
    identifier on n rows produces n - 1 edges rather than all pairs. A Bloom filter of duplicate hashes limits string
    comparison to identifiers that may be duplicated.
    """
    id_values = array(*(col(name).cast("string") for name in id_columns))
    id_rows = raw.select(
        "row_seq", "dataset_id", posexplode(id_values).alias("kind", "value")
    ).where("value <> ''")
    duplicate_hashes = _find_duplicate_hashes(
        key_hashes(id_rows, ["kind", "value"]), at_most=raw.count() * len(id_columns)
    )
    id_rows = checkpoint(
        KeyBloomFilter(duplicate_hashes, ["kind", "value"]).matching(id_rows)
    )
    duplicate_ids = (
        id_rows.groupBy("kind", "value")
        .agg(F.min("row_seq").alias("first_row"), count("*").alias("n_rows"))
        .where(col("n_rows") > 1)
        .drop("n_rows")
    )
    links = LookupTable(duplicate_ids, ["kind", "value"]).join(
        id_rows, "inner", spread_by="row_seq"
    )
    links = checkpoint(links.select("row_seq", "dataset_id", "first_row"))

    edges = links.where(col("row_seq") != col("first_row")).selectExpr(
        "row_seq AS a", "first_row AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "row_seq")
    members = checkpoint(
        links.select("row_seq", "dataset_id").distinct().join(components, "row_seq")
    )
    clusters = members.groupBy("component").agg(
        F.min("row_seq").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_distinct("dataset_id").alias("n_datasets"),
    )
    return (
        LookupTable(clusters, ["component"])
        .join(members, "inner", spread_by="row_seq")
        .select("row_seq", "cluster_id", "cluster_size", "n_datasets")
    )


def _find_duplicate_hashes(hashes: DataFrame, at_most: int) -> DataFrame:
    """Return the hashes that occur more than once. ``at_most`` is an upper bound on the input row count.

    A map-side partial aggregate would hold all of a task's hashes in memory, and nearly all are distinct. Counting per
    Arrow batch pre-aggregates hot keys without that cost, and the shuffle partition count scales with the input size.
    """

    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                batch.column(0).value_counts().flatten(), names=[KEY_HASH, "n_rows"]
            )

    n_partitions = max(
        hashes.sparkSession.sparkContext.defaultParallelism,
        at_most // HASHES_PER_TASK + 1,
    )
    counts = hashes.mapInArrow(
        count_in_batches, f"{KEY_HASH} bigint, n_rows bigint"
    ).repartition(n_partitions, KEY_HASH)
    return (
        counts.groupBy(KEY_HASH)
        .agg(F.sum("n_rows").alias("n_rows"))
        .where(col("n_rows") > 1)
    )
