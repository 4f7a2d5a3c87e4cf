"""Conversion of geometry columns from well-known binary (WKB) to well-known text (WKT) or summary structs."""

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import BinaryType, StringType, StructField

from tidesift.functions import wkb
from tidesift.functions.expressions import quoted

# Serialize the decoder with the tasks so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(wkb)


def to_wkt(field: StructField) -> Column:
    """Convert a column of binary or hex-encoded (case-insensitive) WKB to WKT.

    Supports all seven geometry types, both byte orders, and Z and M in ISO or extended WKB. Any SRID is dropped.
    Numbers use the shortest decimal form that round-trips, without an exponent. Malformed values return null.
    """
    return arrow_udf(wkb.spell_batch, StringType())(expr(wkb_sql(field)))


def wkb_sql(field: StructField) -> str:
    """Return SQL for the WKB bytes of a geometry column. Strings that are not valid hex become null."""
    if isinstance(field.dataType, BinaryType):
        return quoted(field.name)
    string_sql = f"CAST({quoted(field.name)} AS STRING)"
    return rf"IF({string_sql} RLIKE r'^(?:[0-9A-Fa-f]{{2}})++\z', unhex({string_sql}), NULL)"


def describe_geometry(field: StructField) -> Column:
    """Return a struct of the top-level ``type``, ``n_vertices`` across all rings and members, and ``x``/``y`` for points.

    Malformed values return null. Coordinates are never converted to strings.
    """
    return arrow_udf(wkb.describe_batch, from_arrow_type(wkb.GEOMETRY_SUMMARY_TYPE))(
        expr(wkb_sql(field))
    )
