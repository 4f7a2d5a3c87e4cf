"""Test the peak task memory and shuffle volume of the audits."""

from tests.task_metrics import count_shuffled_rows, collect_task_metrics
from tidesift.audits import duplicates
from tidesift.audits.species_ranges import implausible_locations


def test_duplicate_clustering_has_bounded_peak_task_memory(spark, tmp_path):
    id_exprs = [
        "id % 1499999 AS record_id",
        "concat('o', id) AS occurrenceID",
        "'' AS catalogNumber",
    ]
    raw_df = spark.range(0, 1_500_000, numPartitions=1).selectExpr(
        "id AS row_seq", "id % 2 AS dataset_id", *id_exprs
    )

    def find_clusters() -> None:
        assert sorted(duplicates.duplicate_record_clusters(raw_df).collect()) == [
            (0, 0, 2, 2),
            (1_499_999, 0, 2, 2),
        ]

    assert (
        max(
            task["Peak Execution Memory"]
            for task in collect_task_metrics(spark, tmp_path, find_clusters)
        )
        < 220 << 20
    )


def test_sites_are_scored_per_grid_cell_to_limit_shuffle(spark, tmp_path, as_if_huge):
    coordinate_exprs = [
        "20D + (id DIV 100) / 100 AS decimalLatitude",
        "30D + id % 100 / 100 AS decimalLongitude",
    ]
    raw_df = spark.range(10_000).selectExpr(
        "id AS row_seq", "1L AS dataset_id", "5L AS speciesid", *coordinate_exprs
    )

    def score_locations() -> None:
        scored_rows = implausible_locations(raw_df).collect()
        assert sorted(row.row_seq for row in scored_rows) == list(range(10_000))
        assert {
            (row.n_sites, row.n_nearby_sites, row.is_implausible) for row in scored_rows
        } == {(10_000, 10_000, False)}

    assert count_shuffled_rows(spark, tmp_path, score_locations) < 6 * 10_000
