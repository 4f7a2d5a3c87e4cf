from datetime import datetime
from itertools import islice, permutations
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import record, rows, values, write_source_parquet
from tidesift.sources import parquet, queries
from tidesift.sources.catalog import table_schema
from tidesift.sources.lines import read_lines
from tidesift.sources.metrics_log import (
    LOGGED_FIELDS,
    import_metrics_log,
    scan_metrics_log,
)
from tidesift.sources.ordered import FileOrderedSource, KeyRange
from tidesift.sources.tables import read_table

HEADER = ",".join(LOGGED_FIELDS.names)


@pytest.fixture
def small_splits(spark):
    """Return a session that splits even small files into multiple input partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session


def test_scan_error_reports_path_without_top_level_parquet_files(spark, tmp_path):
    write_source_parquet(tmp_path / "nested" / "inner.parquet", [record(1)])
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "DATA.PARQUET").touch()
    for name in ("absent", "nested", "other"):
        with pytest.raises(ValueError, match=name):
            parquet.scan_parquet(spark, str(tmp_path / name))


def test_scan_reads_only_top_level_parquet_files(spark, tmp_path):
    write_source_parquet(tmp_path, [record(1), record(1)], "a b%")
    (tmp_path / "notes.txt").write_text("no data")
    assert values(parquet.scan_parquet(spark, str(tmp_path)), "row_seq") == [1, 1]
    write_source_parquet(tmp_path / "year=2020", [record(2)])
    assert values(parquet.scan_parquet(spark, str(tmp_path)), "row_seq") == [1, 1]


def test_scan_widens_conflicting_types_without_data_loss(spark, tmp_path):
    files = {
        "a b+": {
            "id": [2**53 + 1],
            "size": pa.array([1], pa.int32()),
            "tag": [b"\x00"],
            "decimalLatitude": [2],
        },
        "c%": {
            "id": [0.5, nan],
            "size": [2.5, nan],
            "tag": ["x", None],
            "decimalLatitude": [0.5, None],
        },
    }
    for name, columns in files.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    df = parquet.scan_parquet(spark, str(tmp_path), with_origin=True).fillna(
        {"size": -1}
    )
    assert rows(df, *parquet.ORIGIN_COLUMNS, *files["c%"]) == [
        ("a b+.parquet", 0, "9007199254740993", 1.0, "00", 2.0),
        ("c%.parquet", 0, "0.5", 2.5, "x", 0.5),
        ("c%.parquet", 1, None, -1.0, None, None),
    ]


def test_read_table_does_not_modify_session_config(spark, data_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    read_table(session, data_dir, "occurrences")
    assert session.conf.getAll == conf_before


def test_manifest_includes_empty_files_and_conflicting_schemas(spark, tmp_path):
    source = tmp_path / "in"
    write_source_parquet(source, [record(1), record(2)], "a b")
    write_source_parquet(source, [], "empty")
    pq.write_table(
        pa.table({"row_seq": ["text"], "extra": [1]}), source / "drifted.parquet"
    )
    summary_df = parquet.write_source_manifest(
        spark, {"dump": str(source)}, str(tmp_path / "manifest")
    )
    assert summary_df.collect() == [
        ("dump", 3, sum(file.stat().st_size for file in source.iterdir()), 3, 9)
    ]
    assert values(spark.read.parquet(str(tmp_path / "manifest")), "n_rows") == [0, 1, 2]


def test_manifest_counts_rows_and_columns_for_both_sources(spark, data_dir):
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("occurrence_updates", "occurrences")
    }
    summary = rows(
        queries.source_manifest(spark, data_dir), "source", "n_rows", "n_columns"
    )
    assert summary == [(name, *table.shape) for name, table in tables.items()]


def test_positions_follow_filename_then_row_order_and_ranges_prune_files(
    spark, tmp_path
):
    write_source_parquet(tmp_path, [record(5), record(4)], "b")
    write_source_parquet(tmp_path, [record(9), record(1), record(7)], "a")
    source = FileOrderedSource(
        parquet.scan_parquet(spark, str(tmp_path), with_origin=True).drop("locality")
    )
    assert rows(source.rows(), "file_position", "row_seq") == list(
        enumerate([9, 1, 7, 5, 4])
    )
    assert values(source.rows(KeyRange(2, 4)), "row_seq") == [5, 7]
    (tmp_path / "a.parquet").write_text("Reading this file would fail.")
    assert values(source.rows(KeyRange(start=3)), "row_seq") == [4, 5]


def test_catalog_schema_preserves_order_and_constraints_and_is_empty_for_unknown_table(
    spark, data_dir
):
    catalog_df = read_table(spark, data_dir, "catalog_columns")
    core_schema = table_schema(catalog_df, "occurrence_core")
    assert core_schema.names[:2] == ["row_seq", "record_id"]
    assert (
        core_schema["row_seq"].nullable,
        core_schema["year"].dataType.simpleString(),
    ) == (False, "smallint")
    assert table_schema(catalog_df, "unknown").names == []


def test_line_numbers_are_preserved_across_splits(small_splits, tmp_path):
    line_counts = {"a.csv": 900, "b+ (copy).csv": 2}
    files = {
        name: [f"{name} {number}" * (number % 3) for number in range(n)]
        for name, n in line_counts.items()
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    actual = rows(read_lines(small_splits, str(tmp_path)))
    assert actual == [
        (name, number, line)
        for name, lines in files.items()
        for number, line in enumerate(lines)
    ]


def test_log_order_is_preserved_across_files_and_splits(small_splits, tmp_path):
    for name, numbers in {
        "b": range(10, 600),
        "a": range(10),
        "c": range(600, 610),
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            "\n".join([HEADER, *(f",,{number},,,," for number in numbers)])
        )
    assert rows(
        scan_metrics_log(small_splits, str(tmp_path)), "seq", "rows_processed"
    ) == [(n, n) for n in range(610)]


def test_each_log_file_is_parsed_with_its_own_header(spark, tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    (log_dir / "1.csv").write_text(
        f"{HEADER}\r\n2025-07-01T00:00:00,0.1,5,inf,NaN,10,7.5\r\n,,,,,,\r\n"
    )
    (log_dir / "2.csv").write_text(
        f"note,{','.join(reversed(LOGGED_FIELDS.names))}\nhello,6,5,4,3,2,1,later\n"
    )
    typed_df = import_metrics_log(spark, str(log_dir), str(tmp_path / "table"))
    assert rows(typed_df) == [
        (0, datetime(2025, 7, 1), 0.1, 5, inf, None, 10, 7.5),
        (1, *[None] * 7),
        (2, None, 1.0, 2, 3.0, 4.0, 5, 6.0),
    ]


def test_log_scan_handles_many_column_orders_and_decimal_formatted_counts(
    spark, tmp_path
):
    for index, columns in enumerate(
        islice(permutations(LOGGED_FIELDS.names), 0, 4000, 100)
    ):
        line = ",".join(
            f"{index}.0" if column == "rows_processed" else "" for column in columns
        )
        (tmp_path / f"{index:02d}.csv").write_text(f"{','.join(columns)}\n\n{line}\n")
    assert rows(scan_metrics_log(spark, str(tmp_path)), "seq", "rows_processed") == [
        (n, n) for n in range(40)
    ]


def test_missing_log_or_column_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="does not exist"):
        scan_metrics_log(spark, str(tmp_path / "absent"))
    (tmp_path / "1.csv").write_text(HEADER)
    (tmp_path / "2.csv").write_text(HEADER.replace("cpu_usage", "cpu"))
    with pytest.raises(ValueError, match="lacks cpu_usage"):
        scan_metrics_log(spark, str(tmp_path))
