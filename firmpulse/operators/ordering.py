"""Row numbers, lag/lead values and medians within groups of any size.

A window function sorts each group in a single task. Here the rows are instead range-partitioned by
group and sort order, which splits a large group into evenly sized slices, and the window runs per slice.
The boundary metadata a slice needs from the rest of its group fits in one small row. Only the first and
last group of a partition can extend beyond it, so at most two such rows per partition are broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from firmpulse.functions.columns import ColumnOrName
from firmpulse.sources.filesystem import input_files
from firmpulse.sources.scratch import materialize

_SLICE_KEY = ["_group", "_slice"]


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], payload: Column
) -> DataFrame:
    """Assign each row to a slice, adding boundary metadata for groups that span several slices."""
    sorted_rows = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    materialized = materialize(
        sorted_rows.withColumns(
            {"_slice": spark_partition_id(), "_order": monotonically_increasing_id()}
        )
    )
    # Wrapping the keys in a struct makes the join null-safe and also works when there are no keys.
    sliced = materialized.withColumn(
        "_group", struct(isnull("_slice").alias("_any"), *keys)
    )

    slice_stats = sliced.groupBy(_SLICE_KEY).agg(
        count("*").alias("_rows"),
        min_by(payload, "_order").alias("first"),
        max_by(payload, "_order").alias("last"),
    )
    group_window = Window.partitionBy("_group")
    ordered_window = group_window.orderBy("_slice")
    boundaries = slice_stats.select(
        *_SLICE_KEY,
        "_rows",
        (F.sum("_rows").over(ordered_window) - col("_rows")).alias("_before"),
        F.sum("_rows").over(group_window).alias("_total"),
        lag("last").over(ordered_window).alias("_previous"),
        lead("first").over(ordered_window).alias("_following"),
    ).filter(col("_total") > col("_rows"))
    has_boundaries = len(input_files(materialized)) > 1
    return sliced.join(
        broadcast(boundaries if has_boundaries else boundaries.limit(0)),
        _SLICE_KEY,
        "left",
    )


def _position_in_group() -> Column:
    return coalesce("_before", lit(0)) + row_number().over(
        Window.partitionBy(_SLICE_KEY).orderBy("_order")
    )


def add_row_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group. ``order`` must have no ties.

    If ``neighbours`` is given, the structs ``previous`` and ``following`` hold those columns from the
    adjacent rows; they are null at the ends of the group. With no keys, all rows form a single group.
    """
    payload = struct(*neighbours) if neighbours else lit(0)
    new_columns = [_position_in_group().alias("position")]
    if neighbours:
        slice_window = Window.partitionBy(_SLICE_KEY).orderBy("_order")
        new_columns.append(
            coalesce(lag(payload).over(slice_window), "_previous").alias("previous")
        )
        new_columns.append(
            coalesce(lead(payload).over(slice_window), "_following").alias("following")
        )
    return _assign_slices(rows, keys, order, payload).select(
        *rows.columns, *new_columns
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, row_id: str
) -> DataFrame:
    """Return each group's ``median`` of the non-null values, averaging the middle two for an even count.

    ``row_id`` is a tiebreaker that is unique within a group, so even equal values can be split across partitions.
    """
    non_null_rows = rows.filter(isnotnull(value_col)).select(*keys, value_col, row_id)
    sliced = _assign_slices(non_null_rows, keys, [value_col, row_id], lit(0))
    offset = col("_before")
    midpoint = col("_total") / 2
    middle_slices = sliced.filter(
        offset.isNull() | midpoint.between(offset, offset + col("_rows"))
    )

    group_size = coalesce("_total", count("*").over(Window.partitionBy(_SLICE_KEY)))
    flagged = middle_slices.withColumn(
        "is_middle", F.abs(2 * _position_in_group() - group_size - 1) <= 1
    )
    return (
        flagged.filter("is_middle")
        .groupBy(*keys)
        .agg(avg(col(value_col).cast("double")).alias("median"))
    )
