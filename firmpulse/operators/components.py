"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-hash node among itself and its neighbours as its leader. The graph
shrinks by a constant fraction each time, so long chains need few iterations and the later ones are cheap.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from firmpulse.operators.joins import join_materialized, lookup_join
from firmpulse.sources.scratch import materialize, materialize_steps


def build_star_edges(nodes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Link each node to the smallest node with the same ``key_cols``, connecting them without all-pairs edges."""
    min_nodes = nodes.groupBy(*key_cols).agg(F.min("node").alias("neighbour"))
    return lookup_join(nodes, min_nodes, key_cols).select("node", "neighbour")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by a (``node``, ``neighbour``) edge.

    The component id is an arbitrary node in that component.
    """
    return _contract_graph(edges, seed=0).select(
        "node", col("leader").alias("component")
    )


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's final ``leader``. An iteration's tables are freed once its result is materialized."""
    spark = edges.sparkSession

    def contract_edges(unique_edges: DataFrame, leaders: DataFrame) -> DataFrame:
        return _deduplicate_edges(
            _relabel(_relabel(unique_edges, "node", leaders), "neighbour", leaders)
        )

    def run_iteration() -> DataFrame:
        unique_edges = edges if seed else materialize(_deduplicate_edges(edges))
        leaders = materialize(_elect_leaders(unique_edges, seed))
        remaining = materialize_steps(
            spark, partial(contract_edges, unique_edges, leaders)
        )
        return (
            leaders
            if remaining.isEmpty()
            else _relabel(leaders, "leader", _contract_graph(remaining, seed + 1))
        )

    return materialize_steps(spark, run_iteration)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = least("node", "neighbour").alias("node"), greatest(
        "node", "neighbour"
    ).alias("neighbour")
    return edges.filter(col("node") != col("neighbour")).select(*endpoints).distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("holder")
        )

    candidates = edges.select(
        explode(array("node", "neighbour")).alias("end"),
        least(hash_key("node"), hash_key("neighbour")).alias("lot"),
    )
    return candidates.groupBy(col("end").alias("node")).agg(
        F.min("lot")["holder"].alias("leader")
    )


def _relabel(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = join_materialized(df, lookup, [column], "left", costly=True)
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
