"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the smallest hash. This shrinks the graph by a constant factor
regardless of its topology, so even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tidesift.operators.joins import LookupTable
from tidesift.scratch import checkpoint, checkpoint_with_total


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``component``, the ID of one member, given edges between BIGINTs ``a`` and ``b``."""
    edges = checkpoint(edges.select("a", "b"))
    mappings = []
    while True:
        mappings.append(_select_representatives(edges, seed=len(mappings)))
        edges, n_edges = checkpoint_with_total(_contract_edges(edges, mappings[-1]))
        if not n_edges:
            break

    components = mappings.pop().table.withColumnRenamed("leader", "component")
    for representatives in reversed(mappings):
        component_lookup = LookupTable(
            components.withColumnRenamed("node", "leader"), ["leader"]
        )
        components = component_lookup.join(
            representatives.table, "left", spread_by="node"
        ).select("node", coalesce("component", "leader").alias("component"))
    return components


def _select_representatives(edges: DataFrame, seed: int) -> LookupTable:
    """Map each node to its representative: the node with the smallest hash among itself and its neighbours.

    The first iteration uses the node IDs as hashes, so a star graph centred on its smallest ID contracts in one step.
    """
    hash_a, hash_b = (
        xxhash64(endpoint, lit(seed)) if seed else col(endpoint)
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("candidate"),
        least(hash_a, hash_b).alias("hash"),
    )
    return LookupTable(
        candidates.groupBy("node").agg(min_by("candidate", "hash").alias("leader")),
        ["node"],
    )


def _contract_edges(edges: DataFrame, representatives: LookupTable) -> DataFrame:
    """Replace both endpoints with their representatives, dropping duplicate edges and self-loops."""
    for _ in ("a", "b"):
        joined = representatives.join(
            edges.withColumnRenamed("a", "node"), "inner", spread_by="b"
        )
        edges = joined.select(col("b").alias("a"), col("leader").alias("b")).distinct()
    return edges.where(col("a") != col("b"))
