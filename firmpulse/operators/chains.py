"""Resolve parent links to their roots by pointer jumping, in O(log n) iterations for a longest chain of length n."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from firmpulse.operators.joins import join_materialized
from firmpulse.sources.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` and the distance to it in ``n_hops``. Each node must have one ``parent``.

    A root is a parent with no outgoing edge. Both columns are null for a node in or leading into a cycle.
    Each iteration extends a node's path by the path of the ancestor it has reached, doubling the chain
    length that can be resolved. If an iteration resolves no nodes, all remaining ones end in cycles.
    """
    first_hops = edges.select("node", "parent", lit(1).cast("bigint"), lit(True))
    unresolved = materialize(first_hops.toDF("node", "reached", "n_hops", "is_open"))
    resolved: list[DataFrame] = []
    n_unresolved = unresolved.count()
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        paths = materialize(
            _jump_pointers(unresolved, reduce(DataFrame.union, resolved, unresolved))
        )
        unresolved = paths.filter("is_open")
        resolved.append(paths.filter(~col("is_open")))
        n_unresolved, prev_n_unresolved = unresolved.count(), n_unresolved

    has_root = ~col("is_open")
    return reduce(DataFrame.union, resolved, unresolved).select(
        "node",
        when(has_root, col("reached")).alias("root"),
        when(has_root, col("n_hops")).alias("n_hops"),
    )


def _jump_pointers(unresolved: DataFrame, all_paths: DataFrame) -> DataFrame:
    next_hops = all_paths.select(
        col("node").alias("reached"),
        struct("reached", "n_hops", "is_open").alias("next"),
    )
    return join_materialized(unresolved, next_hops, ["reached"], "left").select(
        "node",
        coalesce("next.reached", "reached").alias("reached"),
        (col("n_hops") + coalesce("next.n_hops", lit(0))).alias("n_hops"),
        coalesce("next.is_open", lit(False)).alias("is_open"),
    )
