"""Exact top-k inner product search over sharded M-trees.

Vectors are hash-partitioned by id into shards of bounded size, so identical vectors cannot cause skew. Each
task builds its shard's tree once and streams the queries through it in blocks; neither side is broadcast.
Every shard returns its top ``k`` per query, and Spark merges the results.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from firmpulse.llm.batches import Batches, enumerate_runs, slice_by_size
from firmpulse.llm.metric_tree import MTree
from firmpulse.operators.partitions import prepare_for_python_udf
from firmpulse.operators.ranking import top_k
from firmpulse.sources.scratch import materialize

SHARD_COMPONENTS = 2**21
# Minimum dimension assumed when sizing shards and blocks, since the search queues grow with the number of pages.
_MIN_WIDTH = 64
_BLOCK_COMPONENTS = 2**15
_MAX_SQUARED_NORM = 9.2e18


def quantize_embedding(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""
    return transform(
        embedding, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` largest inner products per query.

    Both inputs have a ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, and a query
    never matches its own id. Shorter vectors are zero-padded. Rows with a null id, vector or component are
    dropped, as are vectors whose squared norm overflows 64 bits. Duplicate ids are deduplicated by keeping
    the vector that sorts first. ``shard_components`` does not affect the result.
    """
    spark = vectors.sparkSession
    corpus = materialize(_select_valid_vectors(vectors))
    n_vectors, max_dim = corpus.agg(count("*"), F.max(size("vector"))).first()
    n_shards = math.ceil(n_vectors * max(max_dim or 0, _MIN_WIDTH) / shard_components)
    n_shards = max(n_shards, spark.sparkContext.defaultParallelism)

    sharded = corpus.select(
        "*",
        pmod(xxhash64("vec_id"), n_shards).alias("shard"),
        lit(False).alias("is_query"),
    )
    probes = _select_valid_vectors(queries).select(
        "*", explode(sequence(lit(0), lit(n_shards - 1))), lit(True)
    )
    partitioned = sharded.union(probes).repartitionById(
        n_shards, col("shard").cast("int")
    )
    partitioned = partitioned.sortWithinPartitions("is_query", "vec_id")
    candidates = partitioned.mapInArrow(
        partial(_search_shard, k=k), "query_id long, vec_id long, score long"
    )
    ranked = top_k(candidates, ["query_id"], [col("score").desc(), "vec_id"], k)
    return ranked.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    typed = prepare_for_python_udf(
        df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = typed.filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[enumerate_runs(lengths)] = vectors.flatten().to_numpy()
    return matrix


def _search_shard(batches: Batches, k: int) -> Batches:
    """Yield each query's top ``k`` matches in one shard. The shard's vectors must precede the queries."""
    vector_batches: list[pa.RecordBatch] = []
    tree = None
    for batch in batches:
        n_vectors = batch["is_query"].false_count
        vector_batches += [batch[:n_vectors]] if n_vectors else []
        queries = batch[n_vectors:]
        if not vector_batches or len(queries) == 0:
            continue
        if tree is None:
            shard = pa.concat_batches(vector_batches)
            tree = MTree(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]))
        for block in slice_by_size(
            queries["vector"].value_lengths().to_numpy().clip(_MIN_WIDTH),
            _BLOCK_COMPONENTS,
        ):
            matches = tree.search(
                queries["vec_id"][block].to_numpy(),
                _to_matrix(queries["vector"][block]),
                k,
            )
            yield pa.record_batch(list(matches), ["query_id", "vec_id", "score"])
