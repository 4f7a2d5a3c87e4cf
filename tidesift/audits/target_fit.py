"""Schema and constraint compatibility checks between source data and the target tables in a database catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from tidesift.functions.expressions import quoted, text_literal
from tidesift.functions.missing import count_present_sql
from tidesift.operators.cleaning import drop_missing_coordinates, normalize_for_load
from tidesift.operators.constraints import (
    NOT_NULL_VIOLATION,
    OUT_OF_RANGE,
    TOO_LONG,
    constraint_checks,
)
from tidesift.operators.profiling import compute_column_statistics
from tidesift.sources.catalog import catalog_type, table_schemas

_CONSTRAINT_VIOLATIONS = (NOT_NULL_VIOLATION, OUT_OF_RANGE, TOO_LONG)


def target_alignment_check(
    sources: Mapping[str, DataFrame], catalog_df: DataFrame
) -> DataFrame:
    """For each source and target table, list the missing target columns and count the source columns to be dropped."""
    ordered_columns = sort_array(
        collect_list(struct("ordinal_position", "column_name"))
    )["column_name"]
    source_structs = [
        struct(lit(name).alias("source"), lit(source_df.columns).alias("delivered"))
        for name, source_df in sources.items()
    ]
    missing_columns = array_except("wanted", "delivered")
    return (
        catalog_df.groupBy("table_name")
        .agg(ordered_columns.alias("wanted"))
        .select("*", inline(array(*source_structs)))
        .select(
            "source",
            "table_name",
            array_join("wanted", ",").alias("target_columns"),
            array_join(missing_columns, ",").alias("missing_columns"),
            size(array_except("delivered", "wanted")).alias("n_dropped"),
            (size(missing_columns) == 0).alias("aligned"),
        )
    )


def target_type_fit(raw_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Count NOT NULL, range and length violations in the cleaned data for each target column present in the source.

    Uses the same checks as the load, evaluated for all targets in a single pass over the rows with coordinates.
    """
    cleaned_df = normalize_for_load(drop_missing_coordinates(raw_df))
    row_exprs = []
    for table_name, schema in table_schemas(
        catalog_df.where(col("column_name").isin(raw_df.columns))
    ).items():
        for field in schema:
            conditions = {
                check.reason: check.sql
                for check in constraint_checks(cleaned_df.schema[field.name], field)
            }
            count_exprs = [
                f"count_if({conditions.get(reason, 'false')})"
                for reason in _CONSTRAINT_VIOLATIONS
            ]
            row_exprs.append(
                f"struct({', '.join([text_literal(table_name), text_literal(field.name), *count_exprs])})"
            )

    count_names = [f"n_{reason}" for reason in _CONSTRAINT_VIOLATIONS]
    row_type = ", ".join(
        [
            "table_name: string",
            "column_name: string",
            *(f"{name}: bigint" for name in count_names),
        ]
    )
    return (
        cleaned_df.agg(
            expr(f"array({', '.join(row_exprs)})")
            .cast(f"array<struct<{row_type}>>")
            .alias("rows")
        )
        .select(inline("rows"))
        .withColumn("fits", greatest(*count_names) == 0)
    )


def narrowest_target(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Infer the strictest table schema that accepts every row with coordinates, and return it in catalog format."""
    cleaned_df = normalize_for_load(drop_missing_coordinates(raw_df))

    def build_metadata_exprs(field: StructField) -> dict[str, str]:
        col_sql = quoted(field.name)
        data_type = text_literal(catalog_type(field.dataType))
        max_length = "CAST(NULL AS INT)"
        if isinstance(field.dataType, IntegralType):
            magnitude = f"greatest(max({col_sql}), ~min({col_sql}), 0)"
            data_type = f"IF({magnitude} < {2**15}, 'smallint', IF({magnitude} < {2**31}, 'integer', 'bigint'))"
        elif isinstance(field.dataType, StringType):
            data_type = "'character varying'"
            max_length = f"coalesce(max(length({col_sql})), 1)"
        return {
            "ordinal_position": str(cleaned_df.columns.index(field.name) + 1),
            "data_type": data_type,
            "character_maximum_length": max_length,
            "is_nullable": f"IF({count_present_sql(field)} < count(*), 'YES', 'NO')",
        }

    metadata_df = compute_column_statistics(
        cleaned_df, cleaned_df.schema.fields, build_metadata_exprs
    )
    return metadata_df.select(lit(table_name).alias("table_name"), "*")
