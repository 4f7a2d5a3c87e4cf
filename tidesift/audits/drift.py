"""Schema drift and record-level change detection between the dump and a later delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when
from pyspark.sql.types import StructField

from tidesift.functions.expressions import base_type_name, text_literal
from tidesift.functions.missing import count_present_sql
from tidesift.operators.cleaning import nans_to_null, normalize_for_load
from tidesift.operators.joins import LookupTable
from tidesift.operators.profiling import compute_column_statistics
from tidesift.operators.versions import (
    RECORD_KEY,
    RECORD_PRECEDENCE,
    get_latest_versions,
)
from tidesift.scratch import checkpoint
from tidesift.vocabulary import LATITUDE, LONGITUDE

COMPARED_COLUMNS = (
    "aphiaid",
    LATITUDE,
    LONGITUDE,
    "individualCount",
    "occurrenceRemarks",
    "scientificName",
)


def schema_drift_report(dump: DataFrame, update: DataFrame) -> DataFrame:
    """Report each column's type and null ratio in both deliveries, and classify its schema change."""

    def profile_columns(df: DataFrame, prefix: str) -> DataFrame:
        def build_stat_exprs(field: StructField) -> dict[str, str]:
            return {
                f"{prefix}_type": text_literal(base_type_name(field)),
                f"{prefix}_null_ratio": f"try_divide(count(*) - {count_present_sql(field)}, count(*))",
            }

        return compute_column_statistics(df, df.schema.fields, build_stat_exprs)

    change_type = (
        when(col("dump_type").isNull(), "added")
        .when(col("update_type").isNull(), "removed")
        .when(col("dump_type") != col("update_type"), "retyped")
        .otherwise("same")
    )
    return (
        profile_columns(dump, "dump")
        .join(profile_columns(update, "update"), "column_name", "full")
        .withColumn("change", change_type)
        .select(
            "column_name",
            "dump_type",
            "update_type",
            "change",
            "dump_null_ratio",
            "update_null_ratio",
        )
    )


def delivery_diff(
    dump: DataFrame, update: DataFrame, columns: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Classify each update record as ``new``, ``unchanged``, ``stale`` or ``changed`` and list its changed columns.

    The latest versions on each side are compared after normalization, so differences only in type or formatting are
    ignored. The dump is filtered to the update's record keys before any other processing.
    """

    def select_diff_columns(df: DataFrame) -> DataFrame:
        return df.select(*RECORD_KEY, *RECORD_PRECEDENCE, *columns)

    def get_normalized_latest(df: DataFrame, alias: str) -> DataFrame:
        cleaned = nans_to_null(normalize_for_load(get_latest_versions(df)))
        return cleaned.select(*RECORD_KEY, struct("modified", *columns).alias(alias))

    update_keys = LookupTable(update.select(*RECORD_KEY).distinct(), RECORD_KEY)
    baseline = get_normalized_latest(
        checkpoint(
            update_keys.join(select_diff_columns(dump), "inner", spread_by="row_seq")
        ),
        "old",
    )
    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in columns)
    )
    change_type = (
        when(old.isNull(), "new")
        .when(col("changed_columns") == "", "unchanged")
        .when(struct("new.modified") < struct("old.modified"), "stale")
        .otherwise("changed")
    )
    return (
        get_normalized_latest(select_diff_columns(update), "new")
        .join(baseline, list(RECORD_KEY), "left")
        .withColumn("changed_columns", when(old.isNotNull(), changed_columns))
        .select(*RECORD_KEY, change_type.alias("change"), "changed_columns")
    )
