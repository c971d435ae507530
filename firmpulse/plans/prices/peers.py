"""Find symbols with highly correlated returns, such as secondary listings and sector peers."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    pandas_udf,
    size,
    struct,
    unix_date,
)

from firmpulse.functions.numbers import clamp
from firmpulse.operators.neighbours import nearest_neighbours
from firmpulse.sources.scratch import materialize

# Clamp returns to this magnitude so that a single unit error cannot dominate a correlation.
RETURN_LIMIT = 0.2


def build_return_vectors(returns: DataFrame, min_returns: int) -> DataFrame:
    """Build a mean-centred, L2-normalised return vector per symbol, with missing trading days filled with 0.

    The cosine similarity of two such vectors is the Pearson correlation of the two series. Symbols with too
    few returns or a constant series are excluded.
    """
    dated_return = struct(
        unix_date("trade_date").alias("day"),
        clamp("daily_return", RETURN_LIMIT).alias("size"),
    )
    series = materialize(
        returns.groupBy("symbol").agg(collect_list(dated_return).alias("moves"))
    )
    # Safe to collect: one value per trading day, regardless of the number of symbols.
    calendar = np.array(
        sorted(
            day for (day,) in series.select(explode("moves.day")).distinct().collect()
        )
    )

    @pandas_udf("array<double>")
    def to_unit_vector(days: pd.Series, values: pd.Series) -> pd.Series:
        matrix = np.zeros((len(days), len(calendar)))
        row_indices = np.repeat(np.arange(len(days)), days.map(len))
        matrix[
            row_indices, np.searchsorted(calendar, np.concatenate(days.to_numpy()))
        ] = np.concatenate(values.to_numpy())
        matrix -= matrix.mean(axis=1, keepdims=True)
        return pd.Series(list(matrix / np.linalg.norm(matrix, axis=1, keepdims=True)))

    min_value = array_min("moves.size")
    max_value = array_max("moves.size")
    has_variance = (min_value < max_value) | (
        (max_value != 0) & (size("moves") < len(calendar))
    )
    eligible = series.where((size("moves") >= min_returns) & has_variance)
    return eligible.select(
        col("symbol").alias("item"),
        to_unit_vector("moves.day", "moves.size").alias("vector"),
    )


def find_nearest_peers(
    returns: DataFrame, n_peers: int = 5, min_returns: int = 60
) -> DataFrame:
    """Find each symbol's nearest peers by return correlation, without an all-pairs comparison."""
    neighbours = nearest_neighbours(build_return_vectors(returns, min_returns), n_peers)
    peers = neighbours.withColumnsRenamed(
        {"item": "symbol", "neighbour": "peer_symbol", "similarity": "correlation"}
    )
    return peers.select("symbol", "rank_no", "peer_symbol", "correlation")
