"""Pre-write validation that detects raw rows a database would reject regardless of the target table."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tidesift.functions.expressions import any_of
from tidesift.functions.numbers import unfit_sql
from tidesift.functions.text import has_nul_sql
from tidesift.vocabulary import get_text_fields, get_integer_fields

REJECT_REASON = "reject_reason"

INVALID_INTEGER = "unfit_integer"
NUL_CHARACTER = "nul_character"


class ValidationCheck(NamedTuple):
    """A check on one column, with a reject reason and a SQL predicate that is true for invalid values."""

    column: str
    reason: str
    sql: str


def build_validation_checks(raw_schema: StructType) -> list[ValidationCheck]:
    """Build checks for invalid numbers in integer columns, followed by checks for NUL in text columns.

    Non-numeric strings, binary values and nested values are not treated as errors.
    """
    return [
        *(
            ValidationCheck(field.name, INVALID_INTEGER, unfit_sql(field))
            for field in get_integer_fields(raw_schema)
        ),
        *(
            ValidationCheck(field.name, NUL_CHARACTER, has_nul_sql(field))
            for field in get_text_fields(raw_schema)
        ),
    ]


def is_invalid(raw_df: DataFrame) -> Column:
    """True where a raw row fails any check from :func:`build_validation_checks`; never null."""
    return expr(any_of(check.sql for check in build_validation_checks(raw_df.schema)))


def first_reject_reason(checks: list[ValidationCheck]) -> Column:
    """Return the reject reason of each row's first failed check, or null if all checks pass."""
    if not checks:
        return lit(None).cast("string")
    when_clauses = " ".join(
        f"WHEN {check.sql} THEN '{check.reason}'" for check in checks
    )
    return expr(f"CASE {when_clauses} END")
