"""Test that batching a delivery by a column never shuffles full records and shuffles the keys only once."""

from tests.helpers import record, write_source_parquet
from tests.task_metrics import count_shuffled_rows
from tidesift.sources.ordered import ColumnOrderedSource, KeyRange

N_ROWS = 6_000


def read_with_column_order(spark, source_dir) -> ColumnOrderedSource:
    for file_index in range(3):
        write_source_parquet(
            source_dir,
            [record(seq) for seq in range(file_index, N_ROWS, 3)],
            str(file_index),
        )
    return ColumnOrderedSource(spark.read.parquet(str(source_dir)), "row_seq")


def test_records_are_batched_without_shuffle(spark, tmp_path):
    source = read_with_column_order(spark, tmp_path / "in")
    key_ranges = [KeyRange(start, start + 300) for start in range(0, N_ROWS, 300)]

    def read_batches() -> None:
        with source.reader(key_ranges) as read_batch:
            for key_range in key_ranges:
                assert sorted(
                    row.row_seq for row in read_batch(key_range).collect()
                ) == list(range(*key_range))

    assert count_shuffled_rows(spark, tmp_path, read_batches) == 0


def test_keys_are_shuffled_once_to_find_batch_boundaries(spark, tmp_path):
    source = read_with_column_order(spark, tmp_path / "in")

    def find_boundaries() -> None:
        assert source.cuts(2_000) == [2_000, 4_000]

    assert count_shuffled_rows(spark, tmp_path, find_boundaries) < 1.5 * N_ROWS
