"""Route records to the target table or to quarantine.

A distributed write cannot detect invalid rows through trial inserts, so target constraints are checked as expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tidesift.operators.alignment import align_schema, missing_columns
from tidesift.operators.chunks import CHUNK_ID, ChunkIndex
from tidesift.operators.cleaning import drop_missing_coordinates, normalize_for_load
from tidesift.operators.constraints import constraint_checks, cast_to_target_schema
from tidesift.operators.faults import (
    NUL_CHARACTER,
    REJECT_REASON,
    INVALID_INTEGER,
    build_validation_checks,
    first_reject_reason,
)
from tidesift.operators.literals import empty_df

MISSING_COLUMN = "missing_column"
HELD_BACK = "held_back"


class RoutedRows(NamedTuple):
    """A delivery's cleaned rows, split into accepted and rejected. Rows without coordinates are excluded."""

    accepted: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class LoadRules:
    """Validation and routing rules for a load.

    Attributes:
        target: The target schema and its constraints. If omitted, all cleaned columns are loaded as is.
        check_unloaded_text: Whether to also reject rows with NUL characters in columns outside the target schema.
    """

    target: StructType | None = None
    check_unloaded_text: bool = False

    def missing_columns(self, raw_df: DataFrame) -> list[str]:
        """Return the target columns missing from ``raw_df``, in target schema order."""
        return [] if self.target is None else missing_columns(raw_df, self.target.names)

    def judge(self, raw_df: DataFrame) -> DataFrame:
        """Clean every row, convert empty strings to null and add ``reject_reason``, which is null for valid rows."""
        checks = build_validation_checks(raw_df.schema)
        if self.missing_columns(raw_df):
            # Cleaning nulls out invalid integers, so only the reject reason can stop a replay from loading the row.
            integer_reason = first_reject_reason(
                [check for check in checks if check.reason == INVALID_INTEGER]
            )
            return normalize_for_load(
                raw_df, reject_reason=coalesce(integer_reason, lit(MISSING_COLUMN))
            )

        if self.target is not None and not self.check_unloaded_text:
            checks = [
                check
                for check in checks
                if check.reason != NUL_CHARACTER or check.column in self.target.names
            ]
        cleaned_df = normalize_for_load(
            raw_df, reject_reason=first_reject_reason(checks)
        )

        fields = {field.name: field for field in cleaned_df.schema}
        constraints = [
            check
            for field in self.target or []
            for check in constraint_checks(fields[field.name], field)
        ]
        return (
            cleaned_df.withColumn(
                REJECT_REASON, coalesce(REJECT_REASON, first_reject_reason(constraints))
            )
            if constraints
            else cleaned_df
        )

    def route_rows(self, raw_df: DataFrame) -> RoutedRows:
        """Accept or reject each row individually. Rejected rows keep all their columns and the reject reason."""
        validated_df = self.judge(drop_missing_coordinates(raw_df))
        is_valid = col(REJECT_REASON).isNull()
        return RoutedRows(
            self._for_target(validated_df.where(is_valid)),
            validated_df.where(~is_valid),
        )

    def route_parts(self, parts: Sequence[DataFrame]) -> RoutedRows:
        """Apply :meth:`route_rows` to each part and union the results. Parts must share a schema after cleaning."""
        return RoutedRows(
            *(
                reduce(DataFrame.unionByName, dfs)
                for dfs in zip(*map(self.route_rows, parts))
            )
        )

    def route_chunks(self, raw_df: DataFrame, failed_chunks: ChunkIndex) -> RoutedRows:
        """Route rows by chunk, rejecting every row in ``failed_chunks``."""
        return RoutedRows(
            self.accepted_chunks(raw_df, failed_chunks),
            self.rejected_chunks(raw_df, failed_chunks),
        )

    def accepted_chunks(
        self, raw_df: DataFrame, failed_chunks: ChunkIndex
    ) -> DataFrame:
        """Return the rows outside ``failed_chunks`` that have coordinates, prepared for the target."""
        return self._for_target(
            normalize_for_load(
                failed_chunks.rows_outside(drop_missing_coordinates(raw_df))
            )
        )

    def rejected_chunks(
        self,
        raw_df: DataFrame,
        failed_chunks: ChunkIndex,
        default_reason: str = HELD_BACK,
    ) -> DataFrame:
        """Return the rows in ``failed_chunks`` that have coordinates, using ``default_reason`` for valid rows.

        Data columns are limited to the target's, unless one of those is missing, in which case all are kept.
        """
        rejected_df = self.judge(
            failed_chunks.rows_inside(drop_missing_coordinates(raw_df))
        )
        if self.target is not None and not self.missing_columns(raw_df):
            rejected_df = align_schema(
                rejected_df, [*self.target.names, CHUNK_ID, REJECT_REASON]
            )
        return rejected_df.fillna({REJECT_REASON: default_reason})

    def _for_target(self, valid_df: DataFrame) -> DataFrame:
        if self.target is None:
            return valid_df.drop(REJECT_REASON)
        if self.missing_columns(valid_df):
            return empty_df(valid_df.sparkSession, self.target)
        return cast_to_target_schema(valid_df, self.target)
