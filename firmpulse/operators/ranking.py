"""Select the latest or top-k rows per group, reducing the data before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number, struct

from firmpulse.functions.columns import ColumnOrName
from firmpulse.operators.ordering import add_row_position


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values, including any nulls in that row.

    Tied rows must be exact duplicates. Because this is an aggregation, each task shuffles only one
    row per key, and columns that are unused downstream are pruned from the scan.
    """
    sort_key = struct(*order)
    aggregations = (
        (F.max(sort_key)[name] if name in order else max_by(name, sort_key)).alias(name)
        for name in rows.columns
        if name not in keys
    )
    return rows.groupBy(*keys).agg(*aggregations).select(rows.columns)


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group with their ``rank_no``. ``order`` must have no ties.

    For a small ``k``, Spark applies the limit before the shuffle, so each task emits at most ``k`` rows
    per group regardless of group size. For a larger ``k``, groups are ranked in range-partitioned slices.
    """
    if k < int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            "position", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = add_row_position(rows, keys, order)
    rank_no = col("position").cast("int").alias("rank_no")
    return ranked.filter(col("position") <= k).select(*rows.columns, rank_no)
