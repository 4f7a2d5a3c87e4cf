"""Taxonomy audits: lineage conflicts, missing ranks and rollups in the records. Rank IDs are coerced to integers."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    grouping_id,
    lit,
    min_by,
    posexplode,
    struct,
)

from tidesift.operators.cleaning import coerce_integers, drop_missing_coordinates
from tidesift.operators.joins import LookupTable
from tidesift.scratch import checkpoint
from tidesift.vocabulary import MAIN_TAXONOMIC_RANKS

_RANK_IDS = [f"{rank}id" for rank in MAIN_TAXONOMIC_RANKS]
_ROLLUP_IDS = ["kingdomid", "phylumid", "classid", "orderid", "familyid"]


def get_most_common_parents(raw_df: DataFrame) -> DataFrame:
    """Return each taxon's most common parent and the number of rows that name a different one.

    Ties are broken by the smallest parent ID. Taxa with no parent in any row are excluded.
    """
    edges = [
        struct(col(child).alias("taxon_id"), col(parent).alias("parent_id"))
        for child, parent in pairwise(_RANK_IDS)
    ]
    lineages_df = coerce_integers(raw_df, _RANK_IDS).groupBy(*_RANK_IDS).count()
    return (
        lineages_df.select("count", posexplode(array(*edges)).alias("rank_no", "link"))
        .where(col("link.taxon_id").isNotNull() & col("link.parent_id").isNotNull())
        .groupBy("rank_no", "link.taxon_id", "link.parent_id")
        .agg(F.sum("count").alias("votes"))
        .groupBy("rank_no", "taxon_id")
        .agg(
            count("*").alias("n_parents"),
            min_by("parent_id", struct(-col("votes"), "parent_id")).alias(
                "usual_parent_id"
            ),
            F.sum("votes").alias("n_rows"),
            (F.sum("votes") - F.max("votes")).alias("n_dissenting"),
        )
    )


def taxon_lineage_conflicts(raw_df: DataFrame) -> DataFrame:
    """Return the taxa that appear with more than one parent."""
    conflicts_df = get_most_common_parents(raw_df).where(col("n_parents") > 1)
    return conflicts_df.select(
        lit(list(MAIN_TAXONOMIC_RANKS))[col("rank_no")].alias("taxon_rank"), "*"
    ).drop("rank_no")


def taxon_lineage_fill(raw_df: DataFrame) -> DataFrame:
    """Impute each missing rank with the most common parent of the taxon below it, and return only the changed rows.

    Filling a rank can only enable filling the next one up, so one pass from genus to kingdom reaches the fixed point.
    """
    parent_lookup = LookupTable(
        get_most_common_parents(raw_df).select(
            "rank_no", "taxon_id", "usual_parent_id"
        ),
        ["rank_no", "taxon_id"],
    )
    has_missing_parent = greatest(
        *(
            col(child).isNotNull() & col(parent).isNull()
            for child, parent in pairwise(_RANK_IDS)
        )
    )
    lineages_df = (
        coerce_integers(raw_df.select("row_seq", *_RANK_IDS))
        .where(has_missing_parent)
        .withColumn("n_filled", lit(0))
    )
    for rank_no, (child, parent) in enumerate(pairwise(_RANK_IDS)):
        if not parent_lookup.is_small:
            # A salted join reads its input twice, so checkpoint to avoid recomputing all upstream joins.
            lineages_df = checkpoint(lineages_df)
        keyed_df = lineages_df.withColumns(
            {"rank_no": lit(rank_no), "taxon_id": col(child)}
        )
        is_filled = col(parent).isNull() & col("usual_parent_id").isNotNull()
        updates = {
            parent: coalesce(parent, "usual_parent_id"),
            "n_filled": col("n_filled") + is_filled.cast("int"),
        }
        lineages_df = (
            parent_lookup.join(keyed_df, "left", spread_by="row_seq")
            .withColumns(updates)
            .drop("usual_parent_id")
        )
    return lineages_df.where(col("n_filled") > 0).select(
        "row_seq", *_RANK_IDS[1:], "n_filled"
    )


def taxon_rollup(raw_df: DataFrame) -> DataFrame:
    """Count rows with coordinates, species and datasets at each ``level`` from grand total (0) to family (5).

    A null ID within a level forms its own group. Rows are pre-aggregated before the rollup expands them.
    """
    return (
        coerce_integers(drop_missing_coordinates(raw_df), _RANK_IDS)
        .groupBy(*_ROLLUP_IDS, "speciesid", "dataset_id")
        .count()
        .rollup(*_ROLLUP_IDS)
        .agg(
            (len(_ROLLUP_IDS) - bit_count(grouping_id())).alias("level"),
            F.sum("count").alias("n_rows"),
            count_distinct("speciesid").alias("n_species"),
            count_distinct("dataset_id").alias("n_datasets"),
        )
        .select("level", *_ROLLUP_IDS, "n_rows", "n_species", "n_datasets")
    )
