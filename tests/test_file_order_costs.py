"""Tests for the per-row operations of a file-ordered load."""

from pyspark.sql.functions import col

from tests.helpers import get_physical_plan, rows
from tidesift.functions.csv_lines import field_text, extract_csv_fields, raw_fields
from tidesift.operators.chunks import FILE_POSITION, ChunkIndex, build_chunk_manifest


def test_file_positions_map_to_chunks_without_array_search(spark):
    df = spark.range(25).selectExpr(
        f"id AS {FILE_POSITION}", "0D AS decimalLatitude", "0D AS decimalLongitude"
    )
    index = ChunkIndex(
        build_chunk_manifest(df, None, FILE_POSITION, 10),
        col("chunk_id") != 1,
        FILE_POSITION,
    )
    selected_df = index.rows_inside(df)
    assert "lambdafunction" not in get_physical_plan(selected_df)
    assert rows(selected_df, FILE_POSITION, "chunk_id") == [
        (pos, pos // 10) for pos in (*range(10), *range(20, 25))
    ]


def test_extracted_fields_match_strict_parser_even_for_malformed_lines(spark):
    # Synthetic CSV lines, some deliberately malformed.
    lines = [
        "\ufeffa,b,c",
        '"""",x,","',
        ",,",
        '"",NA,null',
        'a,"b,c',
        'a"b,c,d',
        "a\r,b,c",
        "1,2,3,4",
        " é ,,🐚",
    ]
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    expected_df = lines_df.select(
        *(field_text(raw_fields(col("line"))[pos]).alias(f"f{pos}") for pos in (2, 0))
    )
    assert rows(extract_csv_fields(lines_df, 3, {"f2": 2, "f0": 0})) == rows(
        expected_df
    )
    assert extract_csv_fields(lines_df, 3, {}).count() == len(lines)
