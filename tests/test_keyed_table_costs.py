"""Check that an upsert into a keyed table shuffles only the records that incoming rows may replace."""

from tests.helpers import rows, values
from tests.task_metrics import count_shuffled_rows
from tidesift.operators import key_filter
from tidesift.operators.key_filter import KeyBloomFilter, key_hashes
from tidesift.sinks.keyed_table import KeyedTable


def test_unaffected_records_are_not_shuffled_even_without_broadcast(
    spark, tmp_path, as_if_huge
):
    table = KeyedTable(spark, str(tmp_path / "table"), ["id"], ["version"])
    table.merge(spark.range(10_000).selectExpr("id", "1 AS version"))

    def merge_and_read() -> None:
        assert (
            table.merge(
                spark.range(9_980, 10_010).selectExpr(
                    "id", "IF(id < 9990, 0, 2) AS version"
                )
            )
            == 20
        )
        assert sorted(table.read().collect()) == [
            (key, 1 if key < 9_990 else 2) for key in range(10_010)
        ]

    assert count_shuffled_rows(spark, tmp_path, merge_and_read) < 1_000


def test_saturated_bloom_filter_has_no_false_negatives_or_lost_rows(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 4)
    keys_df = spark.range(1_000).selectExpr("nullif(id, 0) AS id")
    bloom_filter = KeyBloomFilter(
        key_hashes(keys_df.where("id IS NULL OR id < 100"), ["id"]), ["id"]
    )
    assert {None, *range(1, 100)} < set(values(bloom_filter.matching(keys_df), "id"))
    assert rows(
        bloom_filter.matching(keys_df).union(bloom_filter.others(keys_df))
    ) == rows(keys_df)
