import csv
import random
import uuid
from itertools import pairwise
from math import nan
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.helpers import get_file_mtimes, rows, values
from tidesift import scratch, storage
from tidesift.sinks import keyed_table
from tidesift.sinks.bulk_files import export_tsv
from tidesift.sinks.keyed_table import KeyedTable
from tidesift.sinks.targets import ParquetTarget

# Random strings built from characters that commonly break delimited formats.
_rng = random.Random(9)
SPECIAL_CHAR_STRINGS = [
    None,
    *(
        "".join(_rng.choices("a \t\"\\,#'\ufeff\xa0🐚", k=_rng.randrange(5)))
        for _ in range(3000)
    ),
]


def create_failing_df(spark):
    return spark.range(8, numPartitions=8).selectExpr(
        "id", "IF(id = 7, raise_error('lost'), 'x') AS Name"
    )


def test_parquet_target_rejects_unrelated_files_and_schema_mismatch(spark, tmp_path):
    (tmp_path / "theirs.txt").touch()
    with pytest.raises(ValueError, match="other data"):
        ParquetTarget(spark, str(tmp_path)).create(spark.range(1).schema)
    target = ParquetTarget(spark, str(tmp_path / "table"))
    target.create(StructType.fromDDL("id int"))
    with pytest.raises(ValueError, match="takes struct<id:int>"):
        target.append(spark.range(1), "load")


def test_tsv_export_quotes_only_fields_with_tabs_or_quotes(spark, tmp_path):
    def format_field(text: str | None) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text or "") & {"\t", '"'}
            else text or ""
        )

    data = [(text, index, text) for index, text in enumerate(SPECIAL_CHAR_STRINGS)]
    export_tsv(
        spark.createDataFrame(data, "a string, n int, b string"), str(tmp_path / "out")
    )
    lines = [
        line
        for file in (tmp_path / "out").glob("*.tsv")
        for line in file.read_bytes().decode().split("\n")[:-1]
    ]
    assert set(lines) == {
        f"{format_field(a)}\t{n}\t{format_field(b)}" for a, n, b in data
    } and len(lines) == len(data)


def test_quarantine_round_trips_special_characters(spark, destination):
    data = [
        (a, b, n)
        for n, (a, b) in enumerate(
            pairwise(['"', ",", "saved_at", *SPECIAL_CHAR_STRINGS])
        )
    ]
    destination.quarantine.append(
        spark.createDataFrame(data, "a string, b string, n int"), "load"
    )
    actual = rows(destination.quarantine.read("n int, a string, b string"))
    assert actual == [(n, a or None, b or None) for a, b, n in data]


def test_quarantine_writes_plain_csv_with_timestamp(spark, destination, tmp_path):
    schema = "label binary, depth double, tags array<string>, size struct<cm: double>"
    destination.quarantine.append(
        spark.createDataFrame([(b"a\xff\x00\nb", nan, ["x\n"], (None,))], schema),
        "load",
    )
    (csv_row,) = [
        row
        for file in tmp_path.rglob("*.csv")
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]
    assert len(csv_row.pop("saved_at")) == len("yyyyMMdd_HHmmss")
    assert csv_row == {
        "label": "a\ufffd b",
        "depth": "",
        "tags": '["x\\n"]',
        "size": '{"cm":null}',
    }


def test_quarantine_reads_mixed_schemas_and_skips_empty_loads(
    spark, destination, tmp_path
):
    quarantine = destination.quarantine
    assert quarantine.append(spark.range(0), "empty") == 0
    assert quarantine.read("id bigint").count() == 0 and not get_file_mtimes(tmp_path)
    quarantine.append(spark.range(1), "narrow")
    quarantine.append(spark.range(1, 2).selectExpr("'x' AS note", "id"), "wide")
    assert rows(quarantine.read("id bigint, note string")) == [(0, None), (1, "x")]


def create_versioned_df(spark, *data):
    return spark.createDataFrame(data, "id bigint, version int, Name string")


def test_keyed_table_keeps_latest_versions_after_failed_merge(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    assert (
        table.merge(
            create_versioned_df(
                spark, (1, 1, "a"), (1, 2, "b"), (2, None, "c"), (3, 5, "d")
            )
        )
        == 3
    )
    updates_df = create_versioned_df(
        spark, (1, 1, "stale"), (2, 0, None), (4, None, "new")
    )
    assert table.merge(updates_df) == 2
    mtimes_before = get_file_mtimes(tmp_path)
    assert table.merge(updates_df) == 0
    with pytest.raises(Exception, match="lost"):
        table.merge(create_failing_df(spark).selectExpr("*", "9 AS version"))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert rows(table.read()) == [
        (1, 2, "b"),
        (2, 0, None),
        (3, 5, "d"),
        (4, None, "new"),
    ]


def test_keyed_table_warns_about_dropped_columns(spark, tmp_path, caplog):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    table.merge(create_versioned_df(spark, (1, 1, "a")))
    table.merge(
        create_versioned_df(spark, (1, 2, "b")).withColumn("license", lit("open"))
    )
    assert "does not keep the columns license" in caplog.text


def test_keyed_table_auto_compaction_preserves_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGES_BEFORE_COMPACTION", 2)
    for version in range(4):
        KeyedTable(spark, str(tmp_path), ["id"], ["version"]).merge(
            create_versioned_df(spark, (version % 3, version, "x"))
        )
    assert len(list(tmp_path.glob("generation-*"))) == 2
    reopened = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    assert rows(reopened.read(), "id", "version") == [(0, 3), (1, 1), (2, 2)]


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "theirs.txt").touch()
    with pytest.raises(FileExistsError):
        storage.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "theirs.txt").exists()


def test_scratch_paths_are_under_shared_root(spark, tmp_path):
    scratch_root = scratch.get_scratch_root(spark)
    assert scratch.new_scratch_path(spark, "a").startswith(f"{scratch_root}/a-")
    assert (
        spark.conf.get(scratch.CHECKPOINT_DIR_SETTING, scratch_root).rstrip("/")
        == scratch_root
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.new_scratch_path(cluster_session, "a")
