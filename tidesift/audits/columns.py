"""Column-level profiling of raw data."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    length,
    lit,
    min_by,
    octet_length,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import AtomicType, DataType, IntegerType, StringType, StructField

from tidesift.functions.expressions import array_literal, quoted
from tidesift.functions.missing import is_present_sql
from tidesift.functions.numbers import is_non_numeric_sql, whole_value_sql
from tidesift.operators.literals import single_row_df
from tidesift.operators.profiling import (
    SPARSE_THRESHOLD,
    is_sparse,
    null_profile,
    sparse_columns,
)
from tidesift.scratch import checkpoint
from tidesift.vocabulary import COORDINATES, get_string_fields, get_integer_fields

# 2^14 registers give a standard error of 0.8 percent in a sketch of 8 KB.
_SKETCH_BITS = 14
_TASKS_PER_MERGE = 1_024


def dataset_completeness(
    raw: DataFrame,
    threshold: float = SPARSE_THRESHOLD,
    protected_columns: Sequence[str] = COORDINATES,
) -> DataFrame:
    """Count missing values per dataset and column, and the ``values_lost`` by dropping globally sparse columns."""
    profile = checkpoint(null_profile(raw, ["dataset_id"]).drop("is_sparse"))
    totals = profile.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing")
    )
    pruned_columns = sparse_columns(
        totals.withColumn("is_sparse", is_sparse(threshold)), protected_columns
    ).collect()
    is_pruned = col("column_name").isin([row.column_name for row in pruned_columns])
    return profile.withColumn(
        "values_lost", when(is_pruned, col("n_rows") - col("n_missing")).otherwise(0)
    )


def _unpivot_columns(raw: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Unpivot column expressions of the same type into ``column_no``, ``value`` and ``n_cells``.

    A few aggregates over the long format generate far less code than hundreds over the wide format. Each column also
    gets a placeholder row with ``n_cells = 0``, so that it is reported even if the table is empty.
    """
    indices = array_literal(
        [raw.columns.index(name) for name in column_exprs], IntegerType()
    )
    placeholders = single_row_df(raw.sparkSession).select(
        explode(indices).alias("column_no"), lit(0).alias("n_cells")
    )
    return (
        raw.selectExpr(f"array({', '.join(column_exprs.values())}) AS cells")
        .select(posexplode("cells").alias("place", "value"))
        .select(
            indices[col("place")].alias("column_no"), "value", lit(1).alias("n_cells")
        )
        .unionByName(placeholders, allowMissingColumns=True)
    )


def _with_column_name(summary: DataFrame, raw: DataFrame) -> DataFrame:
    column_names = array_literal(raw.columns, StringType())
    return summary.select(
        column_names[col("column_no")].alias("column_name"), "*"
    ).drop("column_no")


def text_hazard_profile(raw: DataFrame) -> DataFrame:
    """For each string column, count values with characters that break delimited loads and report the max length."""
    text = col("value")
    return (
        _unpivot_columns(
            raw,
            {field.name: quoted(field.name) for field in get_string_fields(raw.schema)},
        )
        .groupBy("column_no")
        .agg(
            count(text).alias("n_filled"),
            count_if(text == "").alias("n_empty"),
            count_if(text.contains("\n") | text.contains("\r")).alias("n_line_break"),
            count_if(text.contains("\t")).alias("n_tab"),
            count_if(text.contains('"')).alias("n_quote"),
            count_if(text.contains("\0")).alias("n_nul"),
            count_if(octet_length(text) > length(text)).alias("n_non_ascii"),
            F.max(length(text)).cast("bigint").alias("max_length"),
        )
        .transform(_with_column_name, raw)
    )


def integer_coercion_audit(raw: DataFrame) -> DataFrame:
    """Count the missing, valid, unfit (fractional or out-of-range) and non-numeric values in each integer column.

    Also reports the min and max integer and the most frequent non-numeric value. Values are grouped first, so that
    each distinct value is classified only once per column.
    """
    fields = get_integer_fields(raw.schema)

    def classify_values(data_type: DataType) -> DataFrame:
        unpivoted = _unpivot_columns(
            raw,
            {
                field.name: quoted(field.name)
                for field in fields
                if field.dataType == data_type
            },
        )
        value_field = StructField("value", data_type)
        return (
            unpivoted.groupBy("column_no", "value")
            .agg(F.sum("n_cells").alias("n_cells"))
            .selectExpr(
                "column_no",
                "n_cells",
                f"{is_present_sql(value_field)} AS present",
                f"{whole_value_sql(value_field)} AS whole",
                f"IF({is_non_numeric_sql(value_field)}, CAST(value AS STRING), NULL) AS junk",
            )
        )

    def count_values_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n_cells")).otherwise(0))

    is_present = col("present")
    int_value = col("whole")
    non_numeric = col("junk")
    return (
        reduce(
            DataFrame.union,
            map(classify_values, dict.fromkeys(field.dataType for field in fields)),
        )
        .groupBy("column_no")
        .agg(
            count_values_where(~is_present).alias("n_missing"),
            count_values_where(int_value.isNotNull()).alias("n_whole"),
            count_values_where(
                is_present & int_value.isNull() & non_numeric.isNull()
            ).alias("n_unfit"),
            count_values_where(non_numeric.isNotNull()).alias("n_junk"),
            F.min(int_value).alias("min_value"),
            F.max(int_value).alias("max_value"),
            min_by(
                non_numeric,
                when(non_numeric.isNotNull(), struct(-col("n_cells"), non_numeric)),
            ).alias("top_junk"),
        )
        .transform(_with_column_name, raw)
    )


def approx_column_cardinality(raw: DataFrame) -> DataFrame:
    """Return the exact non-missing count and a HyperLogLog distinct count estimate for each atomic column.

    Sketches are merged in two stages, so that no single task receives a sketch from every scan task.
    """
    hash_exprs = {
        field.name: f"IF({is_present_sql(field)}, xxhash64({quoted(field.name)}), NULL)"
        for field in raw.schema
        if isinstance(field.dataType, AtomicType)
    }
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        _unpivot_columns(raw, hash_exprs)
        .where(col("value").isNotNull() | (col("n_cells") == 0))
        .withColumn("tasks", expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}"))
        .groupBy("column_no", "tasks")
        .agg(
            count("value").alias("n_filled"),
            hll_sketch_agg("value", _SKETCH_BITS).alias("sketch"),
        )
        .groupBy("column_no")
        .agg(
            F.sum("n_filled").alias("n_filled"),
            least(estimate, F.sum("n_filled")).alias("n_distinct"),
        )
        .transform(_with_column_name, raw)
    )
