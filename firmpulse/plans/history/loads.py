"""Split a backlog into incremental loads that are committed independently."""

from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc


class Load(NamedTuple):
    start: date
    rows: DataFrame


def split_into_loads(
    df: DataFrame, arrival_column: str, period: str = "day"
) -> Iterator[Load]:
    """Yield one load per non-empty ``day``, ``week`` or ``month``, oldest first.

    Each load is a range filter on ``arrival_column``, so predicate pushdown can skip other loads' Parquet files.
    """
    arrival_date = col(arrival_column).cast("date")
    period_start = (
        arrival_date if period == "day" else trunc(arrival_date, period)
    ).alias("start")
    ranges = df.groupBy(period_start).agg(
        F.min(arrival_column).cast("string"), F.max(arrival_column).cast("string")
    )
    for start_date, *bounds in sorted(ranges.collect()):
        yield Load(
            start_date,
            df.filter(
                col(arrival_column).between(
                    *(lit(ts).cast("timestamp_ntz") for ts in bounds)
                )
            ),
        )
