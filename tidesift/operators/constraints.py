"""Validate cleaned values against a target table's column constraints and cast them to its types.

The target schema is a ``StructType``: names, order, types, ``nullable``, and a length limit in the field metadata.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tidesift.functions.expressions import quoted
from tidesift.functions.missing import is_floating, nan_to_null_sql, is_present_sql
from tidesift.functions.numbers import whole_value_sql
from tidesift.operators.faults import ValidationCheck

NOT_NULL_VIOLATION = "null_refused"
OUT_OF_RANGE = "out_of_range"
TOO_LONG = "too_long"
WRONG_TYPE = "wrong_type"

_MAX_LENGTH = "max_length"


def target_field(
    name: str, data_type: DataType, nullable: bool = True, max_length: int | None = None
) -> StructField:
    """Build a field of the target schema. ``max_length`` limits string length, in code points."""
    return StructField(
        name,
        data_type,
        nullable,
        {} if max_length is None else {_MAX_LENGTH: max_length},
    )


def _same_type(source: StructField, target: StructField) -> bool:
    return source.dataType.simpleString() == target.dataType.simpleString()


def _cast_sql(source: StructField, target: StructField) -> str:
    """Return SQL that casts a cleaned column to the target type. Values the type cannot represent become null."""
    source_sql = quoted(source.name)
    if _same_type(source, target):
        return source_sql
    if target.dataType == StringType() and isinstance(
        source.dataType, (ArrayType, MapType, StructType)
    ):
        return f"to_json({source_sql}, map('ignoreNullFields', 'false'))"
    if target.dataType == StringType() and source.dataType == BinaryType():
        return f"hex({source_sql})"
    if isinstance(target.dataType, IntegralType):
        return (
            f"try_cast({whole_value_sql(source)} AS {target.dataType.simpleString()})"
        )
    value_sql = (
        nan_to_null_sql(source)
        if is_floating(source) and not is_floating(target)
        else source_sql
    )
    converted_sql = f"try_cast({value_sql} AS {target.dataType.simpleString()})"
    if is_floating(target):
        # A floating-point cast silently overflows to infinity.
        overflow_sql = f"abs({converted_sql}) = double('inf') AND CAST({source_sql} AS STRING) NOT ILIKE '%inf%'"
        return f"IF({overflow_sql}, NULL, {converted_sql})"
    return converted_sql


def constraint_checks(
    source: StructField, target: StructField
) -> list[ValidationCheck]:
    """Build the checks that validate the cleaned column ``source`` against the constraints of ``target``."""
    conditions = {}
    if not target.nullable:
        conditions[NOT_NULL_VIOLATION] = f"NOT {is_present_sql(source)}"
    if not _same_type(source, target):
        both_integral = isinstance(source.dataType, IntegralType) and isinstance(
            target.dataType, IntegralType
        )
        same_numeric_family = both_integral or (
            is_floating(source) and is_floating(target)
        )
        cast_failed_sql = (
            f"{is_present_sql(source)} AND {_cast_sql(source, target)} IS NULL"
        )
        conditions[OUT_OF_RANGE if same_numeric_family else WRONG_TYPE] = (
            cast_failed_sql
        )
    if _MAX_LENGTH in target.metadata and target.dataType == StringType():
        conditions[TOO_LONG] = (
            f"length({_cast_sql(source, target)}) > {target.metadata[_MAX_LENGTH]}"
        )
    return [
        ValidationCheck(source.name, reason, sql) for reason, sql in conditions.items()
    ]


def cast_to_target_schema(
    cleaned_df: DataFrame, target_schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select, order and cast columns to match ``target_schema``. Rows must have passed :func:`constraint_checks`.

    The columns in ``keep`` are appended unchanged.
    """
    source_fields = {field.name: field for field in cleaned_df.schema}
    cast_exprs = (
        f"{_cast_sql(source_fields[field.name], field)} AS {quoted(field.name)}"
        for field in target_schema
    )
    return cleaned_df.selectExpr(*cast_exprs, *map(quoted, keep))
