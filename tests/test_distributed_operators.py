"""Test the operators that partition large groups against naive single-machine implementations."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.helpers import get_physical_plan, rows, values
from tidesift.operators import ordering
from tidesift.operators.chunks import ChunkIndex, build_chunk_manifest, chunk_row_counts
from tidesift.operators.components import connected_components
from tidesift.operators.group_windows import with_group_lag, with_group_running_sum
from tidesift.operators.joins import LookupTable, broadcast_if_small
from tidesift.operators.medians import exact_medians
from tidesift.plans.rescue import bisect_chunks

# Cover dense ranges, large gaps and the minimum and maximum int64 values.
KEYS = sorted(
    {-(2**63), 2**63 - 1, *range(-40, 700), *(index**5 for index in range(300))}
)


@pytest.fixture(scope="module")
def keyed(spark):
    shuffled_keys = random.Random(4).sample(KEYS, len(KEYS))
    schema = "row_seq bigint, decimalLatitude double, decimalLongitude double"
    return spark.createDataFrame(
        [(key, 0.0, 0.0) for key in shuffled_keys], schema
    ).cache()


def test_positions_ignore_key_gaps_and_storage_order(keyed):
    indexed_df = ordering.with_position(keyed, ["row_seq"], "place")
    assert rows(indexed_df, "place", "row_seq") == list(enumerate(KEYS))


def test_positions_follow_skewed_composite_keys(spark):
    keys = sorted(
        ("hot" if index % 3 else f"é'\"{index}", -index) for index in range(400)
    )
    indexed_df = ordering.with_position(
        spark.createDataFrame(keys[::-1], "name string, n int"), ["name", "n"], "place"
    )
    assert [key for _, *key in rows(indexed_df, "place", "name", "n")] == list(
        map(list, keys)
    )


def test_positions_handle_empty_and_single_row_input(keyed):
    assert (
        ordering.with_position(keyed.where("false"), ["row_seq"], "place").count() == 0
    )
    assert values(
        ordering.with_position(keyed.where("row_seq = 5"), ["row_seq"], "place"),
        "place",
    ) == [0]


def test_segments_are_balanced_for_skewed_key_distribution(spark):
    df = spark.range(200_000).selectExpr("IF(id < 150000, id, id * id * id) AS key")
    segment_sizes = values(
        ordering.with_segment(df, ["key"]).groupBy(ordering.SEGMENT).count(), "count"
    )
    assert len(segment_sizes) >= 32 and max(segment_sizes) < 3 * statistics.mean(
        segment_sizes
    )


def test_lag_crosses_segment_boundaries_and_empty_segments(keyed):
    segmented_df = ordering.with_segment(keyed, ["row_seq"]).where(
        "row_seq NOT BETWEEN 100 AND 400"
    )
    remaining_keys = [key for key in KEYS if not 100 <= key <= 400]
    lagged_df = ordering.with_lag(segmented_df, ["row_seq"], "previous", col("row_seq"))
    assert rows(lagged_df, "row_seq", "previous") == list(
        zip(remaining_keys, [None, *remaining_keys])
    )


@pytest.mark.parametrize("size, min_rows", [(10, 1), (5, 5), (1, 1)])
def test_rolling_means_cross_block_boundaries(spark, size, min_rows):
    series = [index * index % 101 for index in range(9000)]
    df = spark.range(len(series)).selectExpr("id", "id * id % 101 AS value")
    frames = [series[max(0, end - size) : end] for end in range(1, len(series) + 1)]
    expected = [
        sum(frame) / len(frame) if len(frame) >= min_rows else None for frame in frames
    ]
    rolling_df = ordering.with_rolling_mean(df, "value", "id", "mean", size, min_rows)
    assert [mean for _, mean in rows(rolling_df, "id", "mean")] == expected
    sorted_df = ordering.with_rolling_mean(
        df.repartition(5), "value", "id", "mean", size, min_rows, in_order=True
    )
    assert [row.mean for row in sorted_df.collect()] == expected


def test_only_last_chunk_is_partial(keyed):
    chunks = [KEYS[start : start + 100] for start in range(0, len(KEYS), 100)]
    expected = [
        (chunk_id, keys[0], keys[-1], len(keys), len(keys), False)
        for chunk_id, keys in enumerate(chunks)
    ]
    assert rows(chunk_row_counts(keyed, size=100)) == expected


@pytest.mark.parametrize("size", [1, 7, 64])
def test_chunk_index_splits_rows_exactly(keyed, size):
    index = ChunkIndex(build_chunk_manifest(keyed, size=size), expr("chunk_id % 3 = 0"))
    chunk_id_by_key = {key: position // size for position, key in enumerate(KEYS)}
    expected_inside = [
        (key, chunk_id)
        for key, chunk_id in chunk_id_by_key.items()
        if chunk_id % 3 == 0
    ]
    assert rows(index.rows_inside(keyed), "row_seq", "chunk_id") == expected_inside
    assert values(index.rows_outside(keyed), "row_seq") == [
        key for key in KEYS if chunk_id_by_key[key] % 3
    ]


def test_chunk_index_has_one_entry_per_chunk_with_sparse_keys(spark):
    sparse_df = spark.range(50_000).selectExpr(
        "id * 1000000 AS row_seq", "0 AS decimalLatitude", "0 AS decimalLongitude"
    )
    assert ChunkIndex(build_chunk_manifest(sparse_df)).entries.count() == 5


def test_group_windows_span_blocks_and_reset_per_group(spark, as_if_huge):
    rng = random.Random(5)
    data = sorted(
        {(rng.choice([1, 1, 2, 3]), rng.randrange(-20, 200)) for _ in range(200)}
    )
    df = spark.createDataFrame(data, "run bigint, n bigint")
    result_df = with_group_running_sum(df, "run", "n", "total", col("n"))
    result_df = with_group_lag(result_df, "run", "n", "previous", col("n"))
    expected = []
    for run, group_rows in groupby(data, key=lambda row: row[0]):
        counters = [n for _, n in group_rows]
        expected += [
            (run, *row)
            for row in zip(counters, accumulate(counters), [None, *counters])
        ]
    assert rows(result_df, "run", "n", "total", "previous") == expected


def test_medians_are_exact_with_ties_and_small_groups(spark):
    rng = random.Random(6)
    groups = {
        size: [rng.choice([5.0, rng.uniform(-9, 30)]) for _ in range(size)]
        for size in (1, 2, 3, 4, 500, 1001)
    }
    groups[0] = [1.0] * 300 + [2.0] * 300
    data = [
        (key, value, index)
        for key, group_values in groups.items()
        for index, value in enumerate(group_values)
    ]
    medians_df = exact_medians(
        spark.createDataFrame(data, "g int, v double, i int"), "g", "v", spread_by="i"
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(group_values) for key, group_values in groups.items()
    }


def test_only_small_tables_are_broadcast(spark, request):
    def get_join_plan() -> str:
        return get_physical_plan(
            spark.range(10**9).join(broadcast_if_small(spark.range(5)), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    request.getfixturevalue("as_if_huge")
    assert "Broadcast" not in get_join_plan()


def test_large_lookup_join_distributes_hot_and_null_keys_across_partitions(
    spark, as_if_huge
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    facts_df = session.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    joined_df = LookupTable(
        session.range(3000).selectExpr("id AS key", "-id AS value"), ["key"]
    ).join(facts_df, "left", "id")
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in actual) == list(range(6000))
    assert all(
        row.value == (-row.key if row.key is not None and row.key < 3000 else None)
        for row in actual
    )
    assert (
        max(
            sum(row.task == partition_id for row in actual)
            for partition_id in range(16)
        )
        < 6000 / 6
    )


def find_expected_components(edges_df) -> set[frozenset]:
    nodes_by_component = defaultdict(set)
    for node, component in (
        connected_components(edges_df).select("node", "component").collect()
    ):
        nodes_by_component[component].add(node)
    return set(map(frozenset, nodes_by_component.values()))


@pytest.mark.parametrize("huge", [False, True])
def test_connected_components_of_long_chain_star_and_pairs(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    chain = random.Random(7).sample(range(1000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 1000) for leaf in range(1001, 1200)),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    expected = {
        frozenset(nodes) for nodes in (chain, range(1000, 1200), [-1, -2], [-5])
    }
    assert (
        find_expected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
        == expected
    )


def test_empty_edge_list_has_no_components(spark):
    assert (
        find_expected_components(spark.range(0).selectExpr("id AS a", "id AS b"))
        == set()
    )


def test_bisection_matches_recursive_reference(spark):
    def bisect_recursively(chunk_rows: list[tuple[int, bool]], depth: int):
        has_invalid_row = any(is_invalid for _, is_invalid in chunk_rows)
        if not has_invalid_row or len(chunk_rows) == 1:
            return [
                (
                    chunk_rows[0][0],
                    chunk_rows[-1][0],
                    len(chunk_rows),
                    depth,
                    "rejected" if has_invalid_row else "rescued",
                )
            ]
        midpoint = (len(chunk_rows) + 1) // 2
        return bisect_recursively(
            chunk_rows[:midpoint], depth + 1
        ) + bisect_recursively(chunk_rows[midpoint:], depth + 1)

    rng = random.Random(8)
    chunks = {
        n: [(1000 * n + 3 * i, i == n // 2 or rng.random() < 0.1) for i in range(n)]
        for n in (1, 2, 3, 33, 64)
    }
    data = [
        (chunk_id, *row)
        for chunk_id, chunk_rows in chunks.items()
        for row in chunk_rows
    ]
    splits_df = bisect_chunks(
        spark.createDataFrame(data, "chunk_id bigint, row_seq bigint, faulty boolean"),
        64,
    )
    assert rows(splits_df) == [
        (chunk_id, *split)
        for chunk_id, chunk_rows in chunks.items()
        for split in bisect_recursively(chunk_rows, 0)
    ]
