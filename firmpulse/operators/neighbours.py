"""Approximate nearest neighbours of unit vectors, using random-hyperplane locality-sensitive hashing (LSH).

Sorting by such a hash places similar vectors close together. The sorted rows are split into blocks of
equal size, and vectors are only compared within a block. Unlike a hash bucket, a block has a bounded
size, even when most vectors are similar. Several independent sorts recover the pairs that any single
sort misses; the number of sorts grows logarithmically with the input size.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, least, lit, pandas_udf, posexplode

from firmpulse.operators.ordering import add_row_position
from firmpulse.operators.ranking import top_k
from firmpulse.sources.scratch import materialize

BLOCK_SIZE = 512
_HASH_BITS = 32


def nearest_neighbours(
    vectors: DataFrame, k: int, block_size: int = BLOCK_SIZE, seed: int = 0
) -> DataFrame:
    """Return the ``k`` nearest items to each ``item`` by ``vector``, as ``neighbour`` with its ``rank_no``.

    ``similarity`` is the exact cosine similarity; only the choice of neighbours is approximate.
    """
    if block_size < 2 * (k + 1):
        raise ValueError(
            "A block must hold at least twice as many vectors as an item and its neighbours"
        )
    vectors = materialize(vectors)
    n_items = max(1, vectors.count())
    n_blocks = math.ceil(n_items / block_size)
    n_sorts = 1 if n_blocks == 1 else 4 + math.ceil(3 * math.log2(n_blocks))

    @pandas_udf("array<bigint>")
    def compute_hashes(batch: pd.Series) -> pd.Series:
        matrix = np.stack(batch)
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], n_sorts * _HASH_BITS)
        )
        sign_bits = (matrix @ hyperplanes > 0).reshape(len(matrix), n_sorts, _HASH_BITS)
        return pd.Series(list(sign_bits @ (1 << np.arange(_HASH_BITS))))

    def find_block_neighbours(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("item")
        items = block["item"].to_numpy()
        matrix = np.stack(block["vector"])
        similarities = matrix @ matrix.T
        np.fill_diagonal(similarities, -np.inf)
        n_neighbours = min(k, len(items) - 1)
        col_idx = np.argpartition(-similarities, n_neighbours, axis=1)[
            :, :n_neighbours
        ].ravel()
        row_idx = np.repeat(np.arange(len(items)), n_neighbours)
        return pd.DataFrame(
            {
                "item": items[row_idx],
                "neighbour": items[col_idx],
                "similarity": similarities[row_idx, col_idx],
            }
        )

    hashed = materialize(
        vectors.select(
            "item", posexplode(compute_hashes("vector")).alias("sort_no", "hash")
        )
    )
    blocks = add_row_position(hashed, ["sort_no"], ["hash", "item"]).select(
        "item",
        "sort_no",
        floor((col("position") - 1) * n_blocks / n_items).alias("block_no"),
    )
    item_type = vectors.schema["item"].dataType.simpleString()
    candidates = (
        blocks.join(vectors, "item")
        .groupBy("sort_no", "block_no")
        .applyInPandas(
            find_block_neighbours,
            f"item {item_type}, neighbour {item_type}, similarity double",
        )
        .groupBy("item", "neighbour")
        .agg(least(F.max("similarity"), lit(1.0)).alias("similarity"))
    )
    return top_k(candidates, ["item"], [desc("similarity"), "neighbour"], k)
