"""Validate the source columns and create the target table before the first write."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tidesift.operators.alignment import require_columns, check_reserved_columns
from tidesift.operators.chunks import CHUNK_ID, FILE_POSITION
from tidesift.operators.cleaning import repair_values
from tidesift.operators.faults import REJECT_REASON
from tidesift.sinks.quarantine import CHUNK_FOLDER, SAVED_AT
from tidesift.sinks.targets import Target
from tidesift.vocabulary import COORDINATES

logger = logging.getLogger(__name__)


def check_source_columns(raw_df: DataFrame) -> DataFrame:
    """Return ``raw_df``, or raise ``ValueError`` if it lacks a coordinate column or has a reserved column."""
    reserved_columns = [CHUNK_ID, CHUNK_FOLDER, FILE_POSITION, REJECT_REASON, SAVED_AT]
    return check_reserved_columns(
        require_columns(raw_df, COORDINATES), reserved_columns
    )


def cleaned_schema(
    raw_df: DataFrame, columns: Sequence[str] | None = None
) -> StructType:
    """Return the cleaned schema for ``columns`` (default: all), without constraints. Missing columns are strings."""
    types = {field.name: field.dataType for field in repair_values(raw_df).schema}
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns or types]
    ).toNullable()


def create_if_absent(
    raw_df: DataFrame, target: Target, columns: Sequence[str] | None = None
) -> bool:
    """Create an empty ``target`` with the cleaned schema of ``raw_df``, optionally limited to ``columns``.

    Only the schema is used, so no rows are read. An existing table is left untouched. Returns whether the
    table was created.
    """
    if target.exists():
        return False
    schema = cleaned_schema(require_columns(raw_df, columns or []), columns)
    target.create(schema)
    logger.info("Created the target table with %d columns.", len(schema))
    return True


def bootstrap_table(
    raw_df: DataFrame, target: Target, columns: Sequence[str] | None = None
) -> bool:
    """Run :func:`create_if_absent` as a standalone job. Raises ``ValueError`` for invalid columns or empty input."""
    if check_source_columns(raw_df).isEmpty():
        raise ValueError("The source has no rows, so no table is created from it.")
    return create_if_absent(raw_df, target, columns)
