"""Geospatial audits: coordinate and geometry validation, and grid aggregation for maps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    least,
    lit,
    when,
)

from tidesift.functions.expressions import evaluate_once
from tidesift.functions.geometry import describe_geometry
from tidesift.functions.missing import is_finite
from tidesift.functions.numbers import to_exact_bigint
from tidesift.operators.cleaning import drop_missing_coordinates, has_coordinates
from tidesift.vocabulary import GEOMETRY, LATITUDE, LONGITUDE

TOLERANCE_DEGREES = 0.000001


def filter_valid_coordinates(raw: DataFrame) -> DataFrame:
    """Return rows whose latitude and longitude are both present and in range."""
    return raw.where(col(LATITUDE).between(-90, 90) & col(LONGITUDE).between(-180, 180))


def coordinate_audit(raw: DataFrame) -> DataFrame:
    """Count ``missing``, ``likely_swapped``, ``out_of_range``, ``zero`` and ``valid`` coordinates per dataset."""
    abs_latitude = F.abs(LATITUDE)
    abs_longitude = F.abs(LONGITUDE)
    verdict = (
        when(~has_coordinates(raw), "missing")
        .when(
            (abs_latitude > 90) & (abs_latitude <= 180) & (abs_longitude <= 90),
            "likely_swapped",
        )
        .when((abs_latitude > 90) | (abs_longitude > 180), "out_of_range")
        .when((abs_latitude == 0) & (abs_longitude == 0), "zero")
        .otherwise("valid")
    )
    return (
        raw.groupBy("dataset_id", verdict.alias("verdict"))
        .agg(count("*").alias("n_rows"), F.min("row_seq").alias("first_row_seq"))
        .withColumn(
            "share",
            col("n_rows") / F.sum("n_rows").over(Window.partitionBy("dataset_id")),
        )
        .select("dataset_id", "verdict", "n_rows", "share", "first_row_seq")
    )


def geometry_coordinate_mismatch(
    raw: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Return rows whose coordinates are present but differ from their point geometry, flagging swapped axes."""

    def point_matches(x_column: str, y_column: str) -> Column:
        x_error = col("point_x") - col(x_column)
        y_error = col("point_y") - col(y_column)
        return (F.abs(x_error) <= tolerance) & (F.abs(y_error) <= tolerance)

    point = describe_geometry(raw.schema[GEOMETRY])
    return (
        drop_missing_coordinates(raw)
        .select(
            "row_seq",
            "dataset_id",
            LATITUDE,
            LONGITUDE,
            evaluate_once(point).alias("point"),
        )
        .withColumns({"point_x": col("point.x"), "point_y": col("point.y")})
        .where(
            is_finite(col("point_x"))
            & is_finite(col("point_y"))
            & ~point_matches(LONGITUDE, LATITUDE)
        )
        .withColumn("swapped", point_matches(LATITUDE, LONGITUDE))
        .drop("point")
    )


def geometry_type_profile(raw: DataFrame) -> DataFrame:
    """Report the row count, empty geometry count and max vertex count per dataset and geometry type.

    Null geometries are reported as ``ABSENT`` and unparseable ones as ``UNREADABLE``.
    """
    geom_type = when(col(GEOMETRY).isNull(), "ABSENT").otherwise(
        coalesce("shape.type", lit("UNREADABLE"))
    )
    return (
        raw.withColumn("shape", describe_geometry(raw.schema[GEOMETRY]))
        .groupBy("dataset_id", geom_type.alias("geometry_type"))
        .agg(
            count("*").alias("n_rows"),
            F.sum((col("shape.n_vertices") == 0).cast("int")).alias("n_empty"),
            F.max("shape.n_vertices").alias("max_vertices"),
        )
    )


def occurrence_grid(raw: DataFrame) -> DataFrame:
    """Count rows and distinct records, datasets and species per one-degree grid cell.

    Latitude 90 and longitude 180 are clamped to the last cell on their axis.
    """
    return (
        filter_valid_coordinates(raw)
        .groupBy(
            least(floor(LATITUDE), lit(89)).cast("int").alias("cell_lat"),
            least(floor(LONGITUDE), lit(179)).cast("int").alias("cell_lon"),
        )
        .agg(
            count("*").alias("n_rows"),
            count_distinct("record_id").alias("n_records"),
            count_distinct("dataset_id").alias("n_datasets"),
            count_distinct(to_exact_bigint(raw.schema["speciesid"])).alias("n_species"),
        )
    )
