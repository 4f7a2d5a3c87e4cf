"""Find near-duplicate documents with a self-join on the Jaccard similarity of their word n-grams.

1. Documents with identical n-grams are deduplicated into one *set*, so exact duplicates add no downstream work.
2. Sets are shuffled on their MinHash band hashes (LSH *buckets*). Sets that share a bucket are candidates.
3. Candidates are grouped by ``neighbourhood``, the minimum hashed set id across their buckets, and each group is
   hash-partitioned into bounded-size *cells*. Each text is thus fetched once, however many buckets it shares.
4. Cells are packed into blocks, which are grouped by a ``family`` key. A block that shares a bucket with a larger
   family (the ``host``) is also assigned to it as an *external* block (``of_guests``). A family's own blocks and its
   external blocks are separately partitioned into bounded-size *sides*. Each pair of sides to compare forms a *tile*,
   which is verified on the full n-gram sets.
5. Links are counted, and their connected components form the duplicate clusters (``class_id``).

Buckets are never truncated, and no task compares more than two sides at a time. In a large group of near duplicates,
those close to the original form a clique and take linear time (see ``jaccard_blocks``). Counting links for the rest
takes quadratic time, distributed evenly across tiles.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tidesift.llm.arrays import lengths_to_offsets, list_array
from tidesift.llm.documents import (
    DOC_KEY,
    to_working_df,
    own,
    get_input_columns,
    apply_arrow_udf,
    with_results,
)
from tidesift.llm.groups import SaltedGroups
from tidesift.llm.jaccard_blocks import (
    BLOCKS_SCHEMA,
    LINKS_SCHEMA,
    pack_cell,
    verify_tile,
)
from tidesift.llm.minhash import Banding, ShingleSets
from tidesift.operators.components import connected_components
from tidesift.scratch import Materializer, passing_tables, materialize_to_parquet

_SETS_PER_CELL = 64
_SETS_PER_SIDE = 512


@dataclass(frozen=True)
class JoinSettings:
    """Similarity, recall and partition size settings for the Jaccard join.

    Two documents are linked if their sets of ``width``-word n-grams have a Jaccard similarity of at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability. There are no false positives. ``block_size`` is the target number of n-grams per cell or side.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 288
    block_size: int = 1 << 19


def jaccard_join(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``n_links`` and ``is_first`` for each document.

    ``n_links`` counts the other rows linked to the document, including exact duplicates and repeated rows. A cluster
    is a connected component of the link graph. Its ``class_id`` is the id of its first document in corpus order,
    which is flagged by ``is_first``.

    Words are split on ASCII whitespace and compared exactly. A text shorter than an n-gram is treated as a single
    n-gram. A null, empty or blank text has no links and forms its own cluster. See the package docstring for other
    edge cases.
    """
    return _cluster_documents(to_working_df(docs), settings).drop(*DOC_KEY)


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep only the first document of each cluster found by :func:`jaccard_join`.

    Among rows with the same id and text, keep the one whose other columns sort first as JSON.
    """
    working_df = to_working_df(docs)
    representative_keys = (
        _cluster_documents(working_df, settings)
        .where("is_first")
        .select(*DOC_KEY)
        .distinct()
    )
    input_row = struct(*map(own, get_input_columns(working_df)))
    unique_docs = working_df.groupBy(*DOC_KEY).agg(
        first("text").alias("text"), min_by(input_row, to_json(input_row)).alias("row")
    )
    return with_results(
        unique_docs.join(representative_keys, DOC_KEY, "left_semi").select(
            "text", "row.*"
        )
    )


def _cluster_documents(working_df: DataFrame, settings: JoinSettings) -> DataFrame:
    with passing_tables(working_df.sparkSession) as materialize:
        sketches = materialize(_compute_sketches(working_df, settings))
        fingerprint_groups = SaltedGroups(
            sketches.where("size > 0"), "fingerprint", spread_by="rank"
        )
        summaries = fingerprint_groups.summarise(
            first=F.min(struct(*DOC_KEY, "doc_id")),
            copies=count("*"),
            size=first("size"),
            buckets=first("buckets"),
        )
        sets = materialize(summaries.withColumn("id", monotonically_increasing_id()))
        blocks = materialize(_build_blocks(sets, working_df, settings, materialize))
        links = materialize(_compute_clique_links(blocks)).union(
            materialize(
                _compute_tile_links(
                    blocks, materialize(_assign_comparison_groups(blocks)), settings
                )
            )
        )

        components = connected_components(
            links.selectExpr("id AS a", "root AS b").where("a != b")
        )
        sets_with_components = (
            sets.drop("size", "buckets")
            .join(components.withColumnRenamed("node", "id"), "id", "left")
            .join(
                links.groupBy("id").agg(F.sum("n_linked").alias("n_linked")),
                "id",
                "left",
            )
            .withColumn("component", coalesce("component", "id"))
        )
        clusters = SaltedGroups(
            materialize(sets_with_components), "component", spread_by="id"
        ).with_aggregates(leader=F.min("first"))
        clustered_docs = fingerprint_groups.attach(clusters).selectExpr(
            *DOC_KEY,
            "doc_id",
            "leader.doc_id AS class_id",
            "copies - 1 + coalesce(n_linked, 0) AS n_links",
            "rank = leader.rank AND tie = leader.tie AS is_first",
        )
        empty_docs = sketches.where("size = 0").selectExpr(
            *DOC_KEY, "doc_id", "doc_id", "0", "true"
        )
        return materialize_to_parquet(clustered_docs.union(empty_docs))


def _compute_sketches(working_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute the ``fingerprint``, ``size`` and LSH ``buckets`` of each document's n-gram set."""
    banding = Banding.for_recall(
        settings.threshold, settings.recall, settings.max_hashes
    )

    def sketch_batch(texts: pa.Array) -> tuple:
        sets = ShingleSets.of_texts(texts, settings.width)
        has_words = sets.sizes > 0
        buckets = banding.buckets(ShingleSets(sets.values, np.unique(sets.bounds)))
        return (
            sets.fingerprints(),
            sets.sizes,
            list_array(
                buckets.ravel(), lengths_to_offsets(has_words * banding.n_bands)
            ),
        )

    schema = "fingerprint binary, size bigint, buckets array<bigint>"
    return working_df.select(
        *DOC_KEY, "doc_id", apply_arrow_udf(sketch_batch, schema, "text")
    )


def _build_blocks(
    sets: DataFrame,
    working_df: DataFrame,
    settings: JoinSettings,
    materialize: Materializer,
) -> DataFrame:
    """Pack sets that share a bucket into blocks with their n-grams, co-locating most candidate pairs."""
    bucket_groups = SaltedGroups(
        sets.select("id", explode("buckets").alias("bucket")), "bucket", spread_by="id"
    )
    shared_buckets = bucket_groups.summarise(
        n_sets=count("*"), first_set=F.min(xxhash64("id"))
    ).where("n_sets > 1")
    neighbourhoods = (
        bucket_groups.attach(shared_buckets)
        .groupBy("id")
        .agg(F.min("first_set").alias("neighbourhood"))
    )
    candidates = sets.select("id", "first.*", "copies", "size", "buckets").join(
        materialize(neighbourhoods), "id"
    )

    n_cells = _num_partitions(count("*"), _SETS_PER_CELL, F.sum("size"), settings)
    with_cell_counts = SaltedGroups(
        candidates, "neighbourhood", spread_by="id"
    ).with_aggregates(n_cells=n_cells)
    cells = with_cell_counts.withColumn(
        "cell", pmod(xxhash64("tie", "rank"), "n_cells")
    )
    cell_groups = cells.join(
        working_df.select(*DOC_KEY, "text").dropDuplicates(DOC_KEY), DOC_KEY
    ).groupBy("neighbourhood", "cell")
    ngram_size = settings.width
    threshold = Fraction(settings.threshold).limit_denominator()
    return cell_groups.applyInArrow(
        lambda cell: pack_cell(cell, ngram_size, threshold), BLOCKS_SCHEMA
    )


def _num_partitions(
    n_sets: Column, sets_per_partition: int, n_shingles: Column, settings: JoinSettings
) -> Column:
    return ceil(greatest(n_sets / sets_per_partition, n_shingles / settings.block_size))


def _compute_clique_links(blocks: DataFrame) -> DataFrame:
    """Count the links within each clique as ``LINKS_SCHEMA`` rows. No pairwise verification is needed."""
    members = blocks.where("is_clique").select(
        "family", inline(arrays_zip("ids", "copies")).alias("id", "copies")
    )
    cliques = SaltedGroups(members, "family", spread_by="id").with_aggregates(
        total=F.sum("copies"), root=F.min("id")
    )
    return cliques.selectExpr("id", "total - copies AS n_linked", "root")


def _assign_comparison_groups(blocks: DataFrame) -> DataFrame:
    """Assign each ``block`` to its comparison groups (``party``).

    A block belongs to its own family's group and to the external group of each larger family it shares a bucket with.
    """
    size_exprs = [
        "size(sizes) AS n_sets",
        "aggregate(sizes, 0L, (so_far, size) -> so_far + size) AS n_shingles",
    ]
    block_stats = blocks.selectExpr(
        "family", "is_clique", "block", "buckets", *size_exprs
    )
    weighted_blocks = SaltedGroups(
        block_stats, "family", spread_by="block"
    ).with_aggregates(weight=F.sum("n_shingles"))
    block_buckets = weighted_blocks.withColumn(
        "bucket", explode(array_distinct("buckets"))
    )
    family_buckets = block_buckets.selectExpr(
        "bucket", "weight AS host_weight", "family AS host"
    ).distinct()
    external_blocks = block_buckets.join(family_buckets, "bucket").where(
        "weight < host_weight OR (weight = host_weight AND family < host)"
    )
    block_columns = ["block", "is_clique", "n_sets", "n_shingles"]
    internal_blocks = block_stats.selectExpr(
        "struct(family AS host, false AS of_guests) AS party", *block_columns
    )
    return internal_blocks.union(
        external_blocks.select("host", *block_columns)
        .distinct()
        .selectExpr("struct(host, true AS of_guests)", *block_columns)
    )


def _compute_tile_links(
    blocks: DataFrame, group_assignments: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compare each family with its external blocks and, unless it is a clique, with itself.

    Returns ``LINKS_SCHEMA`` rows. Each pair is compared in at most one tile.
    """
    comparison_groups = SaltedGroups(group_assignments, "party", spread_by="block")
    n_sides = _num_partitions(
        F.sum("n_sets"), _SETS_PER_SIDE, F.sum("n_shingles"), settings
    )
    group_stats = comparison_groups.summarise(
        n_sides=n_sides, is_loose=expr("any(NOT is_clique AND NOT party.of_guests)")
    )
    sides = group_stats.withColumn("number", expr("explode(sequence(0, n_sides - 1))"))
    same_group_sides = sides.selectExpr(
        "party", "is_loose", "struct(party, number) AS other"
    )
    cross_group_sides = same_group_sides.withColumn(
        "party", expr("struct(party.host, NOT party.of_guests AS of_guests)")
    )
    tiles = (
        comparison_groups.attach(group_stats)
        .selectExpr(
            "party",
            "block",
            "struct(party, pmod(xxhash64(block), n_sides) AS number) AS side",
        )
        .join(cross_group_sides.union(same_group_sides.where("is_loose")), "party")
        .withColumn("tile", to_json(sort_array(array("side", "other"))))
        .selectExpr(
            "tile", "block", "side <= other AS is_left", "side >= other AS is_right"
        )
        .join(blocks.drop("family", "is_clique"), "block")
    )
    threshold = Fraction(settings.threshold).limit_denominator()
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: verify_tile(tile, threshold), LINKS_SCHEMA
    )
