"""Union files with conflicting column types into a single DataFrame.

Each column is widened to a type that holds every file's values without precision loss and preserves whether a value is
missing, a valid integer, unrepresentable or unparseable. A row's validation result thus never depends on other files.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tidesift.functions.expressions import quoted
from tidesift.functions.geometry import wkb_sql
from tidesift.functions.missing import is_floating, nan_to_null_sql
from tidesift.functions.numbers import whole_value_sql
from tidesift.operators.alignment import conform_to_schema
from tidesift.vocabulary import (
    COORDINATES,
    GEOMETRY,
    INTEGER_COLUMNS,
    get_integer_fields,
)


def union_mixed_types(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by exact column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    common_types = _common_types(dfs)
    cast_dfs = (_cast_to_common_types(df, common_types) for df in dfs)
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), cast_dfs)


def align_for_cleaning(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Align ``dfs`` to their :func:`union_mixed_types` schema so they can be cleaned separately and then unioned.

    Cleaning casts the integer columns to one type anyway, so numeric ones keep their type to avoid a string round trip.
    """
    common_types = _common_types(dfs)

    def align(df: DataFrame) -> DataFrame:
        numeric_fields = (
            field
            for field in get_integer_fields(df.schema)
            if isinstance(field.dataType, NumericType)
        )
        target_types = common_types | {
            field.name: field.dataType for field in numeric_fields
        }
        return conform_to_schema(
            _cast_to_common_types(df, target_types),
            StructType([StructField(*item) for item in target_types.items()]),
        )

    return [align(df) for df in dfs]


def _common_types(dfs: Sequence[DataFrame]) -> dict[str, DataType]:
    """Return the common type of each column, in order of first appearance."""
    types_by_column = defaultdict(dict)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name][field.dataType.simpleString()] = field.dataType
    if len({name.lower() for name in types_by_column}) < len(types_by_column):
        raise ValueError(
            "Some columns of the files differ only in case, so Spark would merge them."
        )
    return {
        name: _common_type(name, list(dtypes.values()))
        for name, dtypes in types_by_column.items()
    }


def _cast_to_common_types(
    df: DataFrame, common_types: dict[str, DataType]
) -> DataFrame:
    """Cast columns in a generator. As plain aliases, each would double the constraints inferred from a later filter."""
    fields_to_cast = [
        field
        for field in df.schema
        if field.dataType.simpleString() != common_types[field.name].simpleString()
    ]
    if not fields_to_cast:
        return df
    cast_exprs = ", ".join(
        f"{_cast_sql(field, common_types[field.name])} AS {quoted(field.name)}"
        for field in fields_to_cast
    )
    unchanged_columns = [
        quoted(field.name) for field in df.schema if field not in fields_to_cast
    ]
    return df.selectExpr(
        *unchanged_columns, f"inline(array(struct({cast_exprs})))"
    ).select(*map(quoted, df.columns))


def _common_type(column_name: str, dtypes: list[DataType]) -> DataType:
    if len(dtypes) == 1:
        return dtypes[0]
    if column_name == GEOMETRY:
        return BinaryType()
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return LongType()
    fits_in_double = column_name in COORDINATES or not any(
        isinstance(dtype, (LongType, DecimalType)) for dtype in dtypes
    )
    return (
        DoubleType()
        if fits_in_double and all(isinstance(dtype, NumericType) for dtype in dtypes)
        else StringType()
    )


def _cast_sql(field: StructField, target_type: DataType) -> str:
    column_sql = quoted(field.name)
    if target_type == BinaryType():
        return f"IF({column_sql} IS NULL, NULL, coalesce({wkb_sql(field)}, X''))"
    if target_type != StringType():
        return f"CAST({column_sql} AS {target_type.simpleString()})"
    if not isinstance(field.dataType, AtomicType):
        return f"to_json({column_sql}, map('ignoreNullFields', 'false'))"
    if field.dataType == BinaryType():
        return f"hex({column_sql})"
    string_sql = f"CAST({nan_to_null_sql(field) if is_floating(field) else column_sql} AS STRING)"
    if field.name in INTEGER_COLUMNS and (
        is_floating(field) or field.dataType == BooleanType()
    ):
        # 'Infinity' would be treated as unparseable, whereas '1e999' is still classified as out of range.
        return f"coalesce(CAST({whole_value_sql(field)} AS STRING), replace({string_sql}, 'Infinity', '1e999'))"
    return string_sql
