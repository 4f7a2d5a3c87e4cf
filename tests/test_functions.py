import csv
import io
import random
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit, transform

from tidesift.functions import times, units
from tidesift.functions.csv_lines import field_text, raw_fields
from tidesift.functions.expressions import any_of, text_literal
from tidesift.functions.numbers import is_non_numeric_sql, unfit_sql, whole_value_sql


def evaluate(spark, data_type: str, inputs: list, expression) -> list:
    """Load ``inputs`` into column ``x``, apply ``expression`` to it and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(inputs)), f"id int, x {data_type}")
    return df.orderBy("id").select(expression(col("x"))).toArrow().column(0).to_pylist()


def classify(spark, data_type: str, inputs: list) -> list:
    """Map each input to its integer value, ``unfit`` (fractional or out of range), ``junk`` (non-numeric) or ``None``."""
    df = spark.createDataFrame(list(enumerate(inputs)), f"id int, x {data_type}")
    field = df.schema["x"]
    classified_df = df.orderBy("id").selectExpr(
        whole_value_sql(field),
        any_of([unfit_sql(field)]),
        any_of([is_non_numeric_sql(field)]),
    )
    results = classified_df.collect()
    assert all(
        (value is not None) + is_lossy + is_non_numeric <= 1
        for value, is_lossy, is_non_numeric in results
    )
    return [
        "unfit" if is_lossy else "junk" if is_non_numeric else value
        for value, is_lossy, is_non_numeric in results
    ]


def parse_exact_integer(text: str):
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return "junk"
    number = Fraction(Decimal(text))
    return (
        int(number)
        if number.denominator == 1 and -(2**63) <= number < 2**63
        else "unfit"
    )


def test_integer_parsing_matches_exact_rational_arithmetic(spark):
    rng = random.Random(1)
    parts = [
        ["", "", "", " ", "\t"],
        ["", "", "+", "-", "--"],
        [
            "",
            "0",
            "7",
            "120",
            "000" * 9 + "5",
            "9007199254740993",
            str(2**63 - 1),
            str(2**63),
            "1" + "0" * 45,
            "٣",
        ],
        ["", "", ".", ".0", ".5", ".250", "." + "0" * 30 + "1", ",000"],
        ["", "", "e0", "E2", "e+18", "e-1", "e-45", "e31", "e", "d"],
        ["", "", "", "  ", "\n"],
    ]
    texts = ["".join(map(rng.choice, parts)) for _ in range(6000)]
    assert dict(zip(texts, classify(spark, "string", texts))) == {
        text: parse_exact_integer(text) for text in texts
    }


def test_classifies_extreme_exponents_and_non_numeric_strings(spark):
    texts = [
        "0e" + "9" * 400,
        "1e" + "9" * 400,
        "1e-" + "9" * 400,
        "9" * 50_000 + "x",
        "NaN",
        "Infinity",
        "0x1F",
        None,
    ]
    assert classify(spark, "string", texts) == [
        0,
        "unfit",
        "unfit",
        "junk",
        "junk",
        "junk",
        "junk",
        None,
    ]


@pytest.mark.parametrize(
    "data_type, inputs, expected",
    [
        (
            "double",
            [123.0, -0.0, -(2.0**63), 2.0**62, nan, None],
            [123, 0, -(2**63), 2**62, None, None],
        ),
        ("double", [1.5, 1e-30, inf, -inf, 2.0**63], ["unfit"] * 5),
        ("float", [7.0, 0.5, nan], [7, "unfit", None]),
        (
            "decimal(30, 8)",
            [Decimal(12), Decimal(0), Decimal("1e-8"), Decimal(2**63)],
            [12, 0, "unfit", "unfit"],
        ),
        ("smallint", [-3, None], [-3, None]),
    ],
)
def test_numbers_are_never_truncated(spark, data_type, inputs, expected):
    assert classify(spark, data_type, inputs) == expected


def test_parses_only_valid_iso_timestamps(spark):
    valid = {
        "2025-07-01T00:00:00": datetime(2025, 7, 1),
        "2025-03-09T02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000),
        "2024-02-29T23:59:59.123456": datetime(2024, 2, 29, 23, 59, 59, 123456),
    }
    invalid = [
        "",
        "2025-07-01",
        "2025-07-01 00:00:00",
        "2025-02-29T00:00:00",
        "2025-07-01T00:00:60",
        "0000-01-01T00:00:00",
    ]
    invalid += [
        None,
        *(f"2025-07-01T00:00:00{suffix}" for suffix in (".", ".1234567", "Z", "\n")),
    ]
    assert evaluate(spark, "string", [*valid, *invalid], times.parse_timestamp) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize(
    "style, texts",
    [
        (
            "iso",
            [
                "2025-03-09T02:30:00",
                "2025-03-09T02:30:00.500000",
                "0999-01-01T00:00:00.000001",
                None,
            ],
        ),
        ("compact", ["20250309_023000", None]),
    ],
)
def test_timestamps_round_trip_through_parse_and_format(spark, style, texts):
    actual = evaluate(
        spark,
        "string",
        texts,
        lambda x: times.format_timestamp(times.parse_timestamp(x, style), style),
    )
    assert actual == texts


def test_throughput_is_zero_for_non_positive_duration(spark):
    rates = evaluate(
        spark,
        "double",
        [4.0, 0.0, -1.0, None],
        lambda seconds: units.throughput(lit(100), seconds),
    )
    assert rates == [25, 0, 0, None]


def test_percent_labels_are_truncated(spark):
    labels = evaluate(
        spark,
        "double",
        [40.75, 99.999, -0.5, inf, nan, 2.0**63, None],
        units.percent_label,
    )
    assert labels == ["40%", "99%", "0%", None, None, None, None]


def test_parses_python_csv_writer_output(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a ,"\\🐚', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['"' * 50_000, "x" * 50_000, *[""] * 20_000])
    csv.writer(buffer := io.StringIO()).writerows(records)
    parsed = evaluate(
        spark,
        "string",
        buffer.getvalue().splitlines(),
        lambda x: transform(raw_fields(x), field_text),
    )
    assert parsed == [[field or None for field in fields] for fields in records]


def test_malformed_csv_quoting_returns_null(spark):
    assert (
        evaluate(spark, "string", ['a,"b', 'a,"b""', '"a"b,c', 'a"b'], raw_fields)
        == [None] * 4
    )


def test_text_literal_escapes_special_characters(spark):
    text = 'it\'s \\ a `name` -- "here"'
    assert spark.range(1).selectExpr(text_literal(text)).first()[0] == text
