"""Connected components over integer node IDs, computed by iteratively contracting task-local components.

Near-duplicate clusters are small or dense, so this converges in two or three iterations. Roots are chosen
pseudorandomly in each iteration, which keeps the iteration count logarithmic even for long chains.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from firmpulse.llm.batches import Batches, coalesce_batches
from firmpulse.llm.words import mix64
from firmpulse.operators.joins import join_materialized
from firmpulse.sources.scratch import materialize

_EDGES_PER_BATCH = 2**20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (``node``, ``neighbour``) edges, label each ``node`` with its ``component``: an arbitrary member's ID."""
    leader_mappings: list[DataFrame] = []
    edges_df = materialize(edges_df)
    while True:
        # Rebalancing co-locates each node's edges but splits skewed partitions.
        contract = partial(_find_local_roots, seed=len(leader_mappings))
        roots_df = materialize(
            edges_df.hint("rebalance", "node").mapInArrow(
                contract, "node long, root long"
            )
        )
        leaders_df = materialize(
            roots_df.groupBy("node").agg(
                F.min("root").alias("leader"), F.max("root").alias("last")
            )
        )
        leader_mappings.append(leaders_df.drop("last"))
        conflicts_df = leaders_df.filter(col("leader") != col("last"))
        if conflicts_df.isEmpty():
            break
        root_edges_df = join_materialized(roots_df, conflicts_df, ["node"]).filter(
            col("root") != col("leader")
        )
        edges_df = materialize(
            root_edges_df.select(
                col("root").alias("node"), col("leader").alias("neighbour")
            ).distinct()
        )

    components_df = leader_mappings.pop()
    while leader_mappings:
        final_leaders_df = components_df.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        joined_df = join_materialized(
            leader_mappings.pop(), final_leaders_df, ["leader"], "left"
        )
        components_df = materialize(
            joined_df.select("node", coalesce("final", "leader").alias("leader"))
        )
    return components_df.withColumnRenamed("leader", "component")


def _find_local_roots(batches: Batches, seed: int) -> Batches:
    for edges in coalesce_batches(batches, _EDGES_PER_BATCH):
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["neighbour"].to_numpy()]
        )
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
        _, first_indices, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[_union_find(*np.split(local_ids, 2), len(nodes))],
            }
        )


def _union_find(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Run vectorized union-find: attach each edge's larger root to the smaller one, then compress paths."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
