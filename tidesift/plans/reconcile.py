"""Reconcile the target and quarantine with the source delivery, and repair any discrepancies.

A correctly stored row is ``loaded`` or ``quarantined``. Otherwise its ``row_seq`` gets the first verdict that applies:

* ``unexpected``: it is stored, but matches no source row with coordinates;
* ``missing``: it is in neither sink;
* ``repeated``: it is duplicated, within one sink or across both;
* ``misplaced``: it is invalid, but stored in the target;
* ``altered``: a stored value differs from the cleaned source value.

Rows are compared by 64-bit hashes of their values, so only keys and hashes are shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, when
from pyspark.sql.types import AtomicType

from tidesift import storage
from tidesift.concurrency import run_concurrently
from tidesift.functions.expressions import quoted
from tidesift.operators.alignment import require_columns
from tidesift.operators.chunks import ROW_SEQ
from tidesift.operators.cleaning import (
    drop_missing_coordinates,
    empty_text_to_null,
    nans_to_null,
    to_delimited_values,
)
from tidesift.operators.constraints import cast_to_target_schema
from tidesift.operators.faults import REJECT_REASON
from tidesift.operators.joins import broadcast_if_small
from tidesift.operators.routing import LoadRules
from tidesift.operators.versions import as_struct
from tidesift.plans.destination import Destination

OK_VERDICTS = ("loaded", "quarantined")

_KEYS = (ROW_SEQ, "dataset_id")


class RepairResult(NamedTuple):
    """The repaired tables, and the ``row_seq`` and ``verdict`` of each discrepancy."""

    target: DataFrame
    quarantine: DataFrame
    problems: DataFrame


def reconcile_load(raw_df: DataFrame, destination: Destination) -> DataFrame:
    """Count rows by dataset and ``verdict`` for a delivery that was loaded into an empty destination.

    The target's columns are compared in both sinks, using each sink's storage representation. NaN and null are treated
    as equal, since databases store one as the other. The delivery is read and cleaned once for both representations.
    """
    target_df = require_columns(destination.target.read(), _KEYS)
    validated_df = LoadRules(destination.target.schema()).judge(
        drop_missing_coordinates(raw_df)
    )
    pre_cast_df = validated_df.withColumn("_cleaned", as_struct(target_df.columns))
    cast_df = nans_to_null(
        cast_to_target_schema(
            pre_cast_df, target_df.schema, keep=[REJECT_REASON, "_cleaned"]
        )
    )
    plain_df = _to_plain_values(
        cast_df.select(
            "_cleaned.*",
            REJECT_REASON,
            _row_hash(cast_df, target_df.columns, "for_target"),
        )
    )
    quarantine_df = destination.quarantine.read(
        plain_df.select(*map(quoted, target_df.columns)).schema
    )
    verdicts_df = _compare_row_hashes(
        plain_df.select(
            *_KEYS,
            REJECT_REASON,
            "for_target",
            _row_hash(plain_df, target_df.columns, "for_quarantine"),
        ),
        *_stored_row_hashes(nans_to_null(target_df), quarantine_df),
    )
    return verdicts_df.groupBy("dataset_id", "verdict").agg(
        count("*").alias("n_rows"), F.min(ROW_SEQ).alias("first_row_seq")
    )


def find_problems(
    delivery_df: DataFrame, target_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Return the ``row_seq``, ``dataset_id`` and ``verdict`` of each discrepancy in tables written by any loader.

    Both should hold plain cleaned values: integers, WKT, no line breaks or NULs, and null for NaN and empty strings.
    """
    expected_df = _build_expected_rows(delivery_df)
    target_hash = _row_hash(expected_df, target_df.columns, "for_target")
    quarantine_hash = _row_hash(expected_df, quarantine_df.columns, "for_quarantine")
    expected_hashes_df = expected_df.select(
        *_KEYS, REJECT_REASON, target_hash, quarantine_hash
    )
    verdicts_df = _compare_row_hashes(
        expected_hashes_df, *_stored_row_hashes(target_df, quarantine_df)
    )
    return verdicts_df.where(~col("verdict").isin(*OK_VERDICTS))


def repair_load(
    delivery_df: DataFrame,
    target_df: DataFrame,
    quarantine_df: DataFrame,
    output_dir: str,
) -> RepairResult:
    """Write repaired copies of both tables to new ``target`` and ``quarantine`` subdirectories of ``output_dir``.

    Rows not flagged by :func:`find_problems` are copied unchanged. Flagged rows are removed from both tables and, if
    present in the delivery, cleaned again and written once: to quarantine if invalid, otherwise to the target.
    Discrepancies go to the ``problems`` subdirectory. Stored rows are not shuffled if the flagged keys can be broadcast.
    """
    problems_df = storage.write_table(
        find_problems(delivery_df, target_df, quarantine_df), f"{output_dir}/problems"
    )
    problem_keys_df = broadcast_if_small(problems_df.select(ROW_SEQ))
    reprocessed_df = _build_expected_rows(
        delivery_df.join(problem_keys_df, ROW_SEQ, "left_semi")
    )

    def repair_table(name: str, stored_df: DataFrame, condition: Column) -> DataFrame:
        unchanged_df = stored_df.join(problem_keys_df, ROW_SEQ, "left_anti")
        repaired_df = cast_to_target_schema(
            reprocessed_df.where(condition), stored_df.schema
        ).unionByName(unchanged_df)
        return storage.write_table(repaired_df, f"{output_dir}/{name}")

    repaired_dfs = run_concurrently(
        delivery_df.sparkSession,
        lambda: repair_table("target", target_df, col(REJECT_REASON).isNull()),
        lambda: repair_table(
            "quarantine", quarantine_df, col(REJECT_REASON).isNotNull()
        ),
    )
    return RepairResult(*repaired_dfs, problems_df)


def _to_plain_values(cleaned_df: DataFrame) -> DataFrame:
    return empty_text_to_null(to_delimited_values(cleaned_df))


def _build_expected_rows(delivery_df: DataFrame) -> DataFrame:
    return _to_plain_values(LoadRules().judge(drop_missing_coordinates(delivery_df)))


def _row_hash(df: DataFrame, columns: Sequence[str], alias: str) -> Column:
    """Hash the values in ``columns``. ``xxhash64`` skips nulls, so a null indicator is included for each column."""

    def build_value_sql(column: str) -> str:
        is_atomic = isinstance(df.schema[column].dataType, AtomicType)
        return (
            quoted(column)
            if is_atomic
            else f"to_json({quoted(column)}, map('ignoreNullFields', 'false'))"
        )

    require_columns(df, columns)
    return expr(
        f"xxhash64({', '.join(f'{build_value_sql(column)} IS NULL, {build_value_sql(column)}' for column in columns)}) AS {alias}"
    )


def _stored_row_hashes(
    target_df: DataFrame, quarantine_df: DataFrame
) -> list[DataFrame]:
    sink_dfs = {"in_target": target_df, "in_quarantine": quarantine_df}
    return [
        df.select(*_KEYS, _row_hash(df, df.columns, alias))
        for alias, df in sink_dfs.items()
    ]


def _compare_row_hashes(hashes_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Compare the expected and stored hashes of each ``row_seq`` across both sinks and assign a verdict."""
    for other_df in other_dfs:
        hashes_df = hashes_df.unionByName(other_df, allowMissingColumns=True)
    is_expected = col("for_target").isNotNull()
    is_loaded = count("in_target") > 0
    n_stored = count("in_target") + count("in_quarantine")
    is_altered = (F.max("in_target") != F.max("for_target")) | (
        F.max("in_quarantine") != F.max("for_quarantine")
    )
    verdict = (
        when(count_if(is_expected) == 0, "unexpected")
        .when(n_stored == 0, "missing")
        .when(n_stored > 1, "repeated")
        .when(is_loaded & (count(REJECT_REASON) > 0), "misplaced")
        .when(is_altered, "altered")
        .when(is_loaded, "loaded")
        .otherwise("quarantined")
    )
    dataset_id = coalesce(
        F.min(when(is_expected, col("dataset_id"))), F.min("dataset_id")
    )
    return hashes_df.groupBy(ROW_SEQ).agg(
        dataset_id.alias("dataset_id"), verdict.alias("verdict")
    )
