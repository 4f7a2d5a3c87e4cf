"""Union deliveries into a single DataFrame, reconciling schema drift."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType

from tidesift.functions.expressions import column
from tidesift.operators.alignment import check_reserved_columns
from tidesift.operators.cleaning import coerce_integers, geometry_to_wkt
from tidesift.vocabulary import GEOMETRY, INTEGER_COLUMNS


def union_deliveries(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Union the deliveries by column name, adding a ``source`` column with each delivery's name.

    Missing columns are filled with null. Where column types conflict, integer columns are coerced to BIGINT, geometry
    is converted to WKT, other numeric types are widened and anything else is cast to string.
    """
    column_types = defaultdict(set)
    for delivery in deliveries.values():
        for field in delivery.schema:
            column_types[field.name].add(field.dataType)
    if len({name.lower() for name in column_types}) < len(column_types):
        raise ValueError(
            "Some columns of the deliveries differ only in case, so Spark would merge them."
        )
    conflicting_cols = [name for name, types in column_types.items() if len(types) > 1]
    integer_cols = [name for name in conflicting_cols if name in INTEGER_COLUMNS]
    string_cols = [
        name
        for name in conflicting_cols
        if name not in (*integer_cols, GEOMETRY)
        and not all(isinstance(t, NumericType) for t in column_types[name])
    ]

    def reconcile_schema(source: str) -> DataFrame:
        df = coerce_integers(
            check_reserved_columns(deliveries[source], ["source"]), integer_cols
        )
        df = geometry_to_wkt(df) if GEOMETRY in conflicting_cols else df
        df = df.withColumns(
            {
                name: column(name).cast("string")
                for name in string_cols
                if name in df.columns
            }
        )
        return df.select(lit(source).alias("source"), "*")

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(reconcile_schema, deliveries),
    )
