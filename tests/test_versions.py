import pytest

from tests.task_metrics import count_shuffled_rows, collect_task_metrics
from tidesift.operators import key_filter
from tidesift.operators.key_filter import key_hashes, find_duplicate_hashes
from tidesift.operators.versions import get_latest_versions


def test_records_with_unique_keys_are_not_shuffled(spark, tmp_path):
    payload_sql = "concat_ws('', transform(sequence(1, 16), part -> sha2(concat(id, '-', part), 256))) AS payload"
    df = spark.range(5_020).selectExpr(
        "nullif(id % 5000, 0) AS key", "id AS version", payload_sql
    )

    def deduplicate() -> None:
        latest_rows = get_latest_versions(
            df, ["key"], ["version"], count_as="n"
        ).collect()
        expected = [
            (row.key, row.version, row.payload, 1 + (row.version >= 5_000))
            for row in df.collect()[20:]
        ]
        assert sorted(latest_rows, key=lambda row: row.version) == expected

    tasks = collect_task_metrics(spark, tmp_path, deduplicate)
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        < 5_020 * 1_024 / 10
    )


def test_hot_key_is_preaggregated_before_shuffle(spark, tmp_path):
    def deduplicate() -> None:
        df = spark.range(10_000).selectExpr("7 AS key", "id AS version")
        assert get_latest_versions(
            df, ["key"], ["version"], count_as="n"
        ).collect() == [(7, 9_999, 10_000)]

    assert count_shuffled_rows(spark, tmp_path, deduplicate) < 100


def test_unique_keys_have_low_memory_and_shuffle_overhead(spark, tmp_path):
    n_keys = 3_000_000

    def deduplicate() -> None:
        df = spark.range(0, n_keys + 5, 1, 1).selectExpr(
            f"id % {n_keys} AS key", "id AS version"
        )
        latest_versions = get_latest_versions(df, ["key"], ["version"], count_as="n")
        assert dict(latest_versions.groupBy("n").count().collect()) == {
            1: n_keys - 5,
            2: 5,
        }

    tasks = collect_task_metrics(spark, tmp_path, deduplicate)
    assert (
        max(
            task["Peak Execution Memory"] + task["Memory Bytes Spilled"]
            for task in tasks
        )
        < 32 * n_keys
    )
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        < 9 * n_keys
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 70_000])
def test_finds_duplicate_hashes_across_blocks_and_tasks(spark, monkeypatch, n_rows):
    monkeypatch.setattr(key_filter, "_HASHES_PER_BLOCK", 10_000)
    keys = spark.range(0, n_rows, 1, 2).selectExpr(
        "IF(id % 1000 < 3, NULL, id * id % 100003) AS key"
    )
    hash_counts = key_hashes(keys, ["key"]).groupBy(key_filter.KEY_HASH).count()
    expected = hash_counts.where("count > 1").drop("count")
    assert sorted(find_duplicate_hashes(keys, ["key"]).collect()) == sorted(
        expected.collect()
    )
