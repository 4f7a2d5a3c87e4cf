import math
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import rows
from tidesift.operators import cleaning, profiling, queries
from tidesift.operators.alignment import align_schema
from tidesift.operators.deliveries import union_deliveries


def nan_to_none(value):
    if isinstance(value, bytes):
        value = value.decode("utf-8", "replace")
    if isinstance(value, str):
        return value.replace("\x00", "")
    return None if isinstance(value, float) and math.isnan(value) else value


def test_scrubbing_matches_python_and_is_idempotent(spark, any_dir):
    scrubbed_df = queries.scrub_values(spark, any_dir)
    source = (
        pq.read_table(f"{any_dir}/occurrences.parquet", columns=scrubbed_df.columns)
        .sort_by("row_seq")
        .to_pylist()
    )
    expected = [
        repr({name: nan_to_none(value) for name, value in row.items()})
        for row in source
    ]
    for result_df in (scrubbed_df, cleaning.scrub_values(scrubbed_df)):
        assert (
            list(map(repr, result_df.toArrow().sort_by("row_seq").to_pylist()))
            == expected
        )


def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark):
    # Generate random byte strings from the boundary values of the UTF-8 byte ranges.
    rng = random.Random(3)
    boundary_bytes = bytes.fromhex(
        "00 41 7f 80 8f 90 9f a0 bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    labels = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(5000)
    ]
    decoded_df = cleaning.decode_binary(
        spark.createDataFrame(list(enumerate(labels)), "id int, label binary")
    )
    assert [text for _, text in rows(decoded_df)] == [
        label.decode("utf-8", "replace") for label in labels
    ]


def test_decoding_preserves_all_rows_and_nul_characters(spark, awkward_dir):
    labels = (
        pq.read_table(f"{awkward_dir}/occurrences.parquet")
        .select(["row_seq", "verbatimLabel"])
        .to_pydict()
    )
    expected = [
        None if label is None else label.decode("utf-8", "replace")
        for label in labels["verbatimLabel"]
    ]
    assert dict(queries.decode_binary(spark, awkward_dir).collect()) == dict(
        zip(labels["row_seq"], expected)
    )


def test_missing_coordinate_column_is_named_in_error(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0)], "decimalLatitude double, decimallongitude double"
    )
    with pytest.raises(ValueError, match="decimalLongitude"):
        cleaning.clean_occurrences(df)


def test_cleaning_preserves_unknown_columns(spark):
    columns = ["decimalLatitude", "decimalLongitude", "dwc.notes", "odd `name`", "Year"]
    cleaned_df = cleaning.clean_occurrences(
        spark.createDataFrame([(999, "x", "a\r\nb\tc", "\n", "7.5")], columns)
    )
    assert cleaned_df.columns == [*columns, "has_unfit_integer"]
    assert cleaned_df.collect() == [(999, "x", "a  b\tc", " ", "7.5", False)]


def test_invalid_integers_are_flagged_nulled_or_raise(spark):
    df = spark.createDataFrame([("1",), ("2.5",)], "day string")
    assert rows(cleaning.coerce_integers(df, on_unfit="flag")) == [
        (None, True),
        (1, False),
    ]
    assert rows(cleaning.coerce_integers(df, on_unfit="null")) == [(None,), (1,)]
    with pytest.raises(SparkRuntimeException, match=r"day holds .*: 2\.5"):
        cleaning.coerce_integers(df, on_unfit="error").collect()


def test_schema_alignment_matches_exact_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a", "b", "c"])
    assert align_schema(df, ["c", "a"]).collect() == [(3, 1)]
    with pytest.raises(ValueError, match="z, A"):
        align_schema(df, ["a", "z", "A"])


def test_pruning_keeps_coordinates_and_columns_exactly_95_percent_null(spark):
    df = spark.range(20).selectExpr(
        "IF(id = 0, 1, NULL) AS edge",
        "CAST('NaN' AS DOUBLE) AS `all.nan`",
        "'' AS blank",
        "CAST(NULL AS DOUBLE) AS decimalLatitude",
    )
    assert profiling.prune_sparse_columns(df).columns == [
        "edge",
        "blank",
        "decimalLatitude",
    ]
    assert profiling.prune_sparse_columns(df.limit(0)).columns == df.columns


def test_pruning_preserves_all_rows_of_retained_columns(spark, awkward_dir):
    pruned = queries.prune_sparse_columns(spark, awkward_dir).toArrow()
    source = pq.read_table(
        f"{awkward_dir}/occurrences.parquet", columns=pruned.column_names
    )
    assert {"typeStatus", "lifeStage", "fieldNotes"} & set(pruned.column_names) == {
        "typeStatus"
    }
    assert repr(pruned.sort_by("row_seq").to_pylist()) == repr(
        source.sort_by("row_seq").to_pylist()
    )


def test_union_reconciles_delivery_schemas_in_either_order(spark):
    deliveries = {
        "a": spark.createDataFrame(
            [("7.0", 1, True, "x")], "day string, depth int, flag boolean, old string"
        ),
        "b": spark.createDataFrame(
            [("maybe", 2.5, 8.0)], "flag string, depth double, day double"
        ),
    }
    for ordered_deliveries in (deliveries, dict(reversed(deliveries.items()))):
        actual = rows(
            union_deliveries(ordered_deliveries),
            "source",
            "day",
            "depth",
            "flag",
            "old",
        )
        assert actual == [("a", 7, 1.0, "true", "x"), ("b", 8, 2.5, "maybe", None)]
    with pytest.raises(ValueError, match="only in case"):
        union_deliveries(deliveries | {"c": spark.createDataFrame([(1,)], ["Day"])})


def test_pruning_keeps_exactly_the_non_sparse_columns(spark, data_dir):
    source = pd.read_parquet(f"{data_dir}/occurrences.parquet")
    pruned_df = queries.prune_sparse_columns(spark, data_dir)
    assert pruned_df.columns == source.columns[
        source.isna().mean() <= 0.95
    ].tolist() and pruned_df.count() == len(source)
