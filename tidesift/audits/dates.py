"""Validation of sampling event dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, last_day, lit, make_date, when

from tidesift.operators.cleaning import coerce_integers


def event_date_audit(raw: DataFrame) -> DataFrame:
    """Compare the coerced year, month and day with ``eventDate`` and count rows per dataset and verdict.

    The verdict is ``incomplete``, ``impossible`` (invalid calendar date), ``unchecked`` (``eventDate`` has no ISO date
    prefix), ``agrees`` or ``differs``.
    """
    year = col("year")
    month = col("month")
    day = col("day")
    is_valid_month = year.between(1, 9999) & month.between(1, 12)
    days_in_month = when(
        is_valid_month, dayofmonth(last_day(make_date(year, month, lit(1))))
    ).otherwise(0)
    verdict = (
        when(year.isNull() | month.isNull() | day.isNull(), "incomplete")
        .when((day < 1) | (day > days_in_month), "impossible")
        .when(
            col("eventDate").startswith(make_date(year, month, day).cast("string")),
            "agrees",
        )
        .when(col("eventDate").rlike(r"^\d{4}-\d\d-\d\d"), "differs")
        .otherwise("unchecked")
    )
    return (
        coerce_integers(raw, ["year", "month", "day"])
        .groupBy("dataset_id", verdict.alias("verdict"))
        .agg(count("*").alias("n_rows"), F.min("row_seq").alias("first_row_seq"))
    )
