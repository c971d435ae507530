"""Iterative algorithms on an undirected, weighted graph.

Each iteration joins every node's state to its edges and aggregates the resulting messages. The join
handles skew from high-degree nodes, and messages are partially aggregated before the shuffle.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, inline, lit, struct

from firmpulse.operators.joins import SaltedRows, fits_broadcast
from firmpulse.sources.scratch import materialize, materialize_steps

Step = Callable[[DataFrame], DataFrame]

_STEPS_BETWEEN_CHECKPOINTS = 5


class Graph:
    """An undirected graph built from ``node``, ``neighbour`` and ``weight`` edges, each listed in one direction."""

    def __init__(self, edges: DataFrame):
        both_directions = array(
            struct("node", "neighbour"),
            struct(col("neighbour").alias("node"), col("node").alias("neighbour")),
        )
        self._edges = materialize(edges.select(inline(both_directions), "weight"))
        self.nodes = materialize(
            self._edges.groupBy("node").agg(
                count("*").alias("n_links"),
                F.sum("weight").alias("total_weight"),
                F.max("weight").alias("max_weight"),
            )
        )

    def _sender(self, edges: DataFrame) -> Step:
        """Return a function that joins the node state to ``edges`` on ``node``.

        The state has at most one narrow row per node, so the size of the node table determines the
        join strategy for all iterations.
        """
        if fits_broadcast(self.nodes):
            return lambda state: edges.join(broadcast(state), "node")
        return SaltedRows(edges, ["node"], for_many_joins=True).join

    def page_rank(self, steps: int, damping: float = 0.85) -> DataFrame:
        """Return each node's ``n_links`` and its ``rank`` after exactly ``steps`` iterations. Ranks sum to 1."""
        uniform_rank = 1 / max(1, self.nodes.count())
        send_messages = self._sender(self._edges)
        incoming_rank = F.sum(col("rank") * col("weight") / col("total_weight"))
        state_aggregations = (
            count("*").alias("n_links"),
            F.sum("weight").alias("total_weight"),
            ((1 - damping) * uniform_rank + damping * incoming_rank).alias("rank"),
        )

        def step(state: DataFrame) -> DataFrame:
            return (
                send_messages(state)
                .groupBy(col("neighbour").alias("node"))
                .agg(*state_aggregations)
            )

        return _iterate(
            self.nodes.withColumn("rank", lit(uniform_rank)), step, steps
        ).select("node", "n_links", "rank")

    def propagate_labels(self, steps: int) -> DataFrame:
        """Return each node's ``label`` after ``steps`` iterations of synchronous, weighted label propagation.

        A node also votes for its own label with its maximum edge weight, which prevents two nodes
        from swapping labels indefinitely. Ties go to the smallest label.
        """
        self_loops = self.nodes.select(
            "node", col("node").alias("neighbour"), col("max_weight").alias("weight")
        )
        send_messages = self._sender(self._edges.unionByName(self_loops))
        top_label = F.min(struct(-col("votes"), "label"))["label"].alias("label")

        def step(state: DataFrame) -> DataFrame:
            votes = (
                send_messages(state)
                .groupBy("neighbour", "label")
                .agg(F.sum("weight").alias("votes"))
            )
            return votes.groupBy(col("neighbour").alias("node")).agg(top_label)

        return _iterate(
            self.nodes.select("node", col("node").alias("label")), step, steps
        )

    def nearest_seed(self, seeds: DataFrame) -> DataFrame:
        """Return each reachable ``node`` with its nearest ``seed`` and ``n_hops``, using breadth-first search.

        Ties go to the smallest seed.
        """
        send_messages = self._sender(self._edges)
        frontiers = [
            materialize(
                seeds.select("node", col("node").alias("seed"), lit(0).alias("n_hops"))
            )
        ]
        while not frontiers[-1].isEmpty():
            reached = (
                send_messages(frontiers[-1])
                .groupBy(col("neighbour").alias("node"))
                .agg(F.min("seed").alias("seed"))
            )
            # Edges are undirected, so any neighbour already visited is in one of the last two frontiers.
            visited = reduce(DataFrame.union, frontiers[-2:]).select("node")
            frontiers.append(
                materialize(
                    reached.join(visited, "node", "left_anti").withColumn(
                        "n_hops", lit(len(frontiers))
                    )
                )
            )
        return reduce(DataFrame.unionByName, frontiers)


def _iterate(state: DataFrame, step: Step, steps: int) -> DataFrame:
    """Apply ``step`` to the state ``steps`` times, with periodic checkpoints that each release the previous one."""
    checkpointed_steps = (
        max(0, steps - 1) // _STEPS_BETWEEN_CHECKPOINTS * _STEPS_BETWEEN_CHECKPOINTS
    )
    if checkpointed_steps:
        state = materialize_steps(
            state.sparkSession, partial(_iterate, state, step, checkpointed_steps)
        )
    for _ in range(steps - checkpointed_steps):
        state = step(state)
    return state
