"""Deduplicate the versioned price history to one bar per symbol and day.

The data can be skewed towards frequently fetched symbols. Versions are deduplicated with an aggregation
first, so later windows partitioned by symbol process at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lag, row_number

from firmpulse.functions.numbers import PRICE_TYPE, exact_ratio
from firmpulse.operators.ranking import latest

# Number of most recent bars to keep per symbol for each history size; None means no limit.
HISTORY_SIZES = {"compact": 100, "full": None}


def symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trade_date")


def bar_versions(daily_bars: DataFrame) -> DataFrame:
    """Return all bar versions with the absolute adjusted close as ``price``; negative signs are provider errors."""
    price = F.abs("adj_close").alias("price")
    return daily_bars.select(
        "bar_id", "symbol", "trade_date", "fetched_at", price, "volume"
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    return latest(versions, ["symbol", "trade_date"], ["fetched_at", "bar_id"])


def get_current_bars(daily_bars: DataFrame) -> DataFrame:
    """Return the most recently fetched version for each symbol and day, even if it has no price."""
    return newest_versions(bar_versions(daily_bars)).drop("bar_id", "fetched_at")


def priced_bars(daily_bars: DataFrame) -> DataFrame:
    """Return the current bars with a positive price, without falling back to older versions."""
    return get_current_bars(daily_bars).filter(col("price") > 0)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the symbol's previous bar, regardless of gaps; null for the first bar."""
    return bars.withColumn(
        "daily_return",
        exact_ratio("price", lag("price").over(symbol_date_window())) - 1,
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    return (
        with_returns(bars)
        .filter(isnotnull("daily_return"))
        .select("symbol", "trade_date", "daily_return")
    )


def limit_history(bars: DataFrame, size: str = "compact") -> DataFrame:
    """Limit each symbol's history to one of the :data:`HISTORY_SIZES`; ``recency`` is 1 for the latest day."""
    if size not in HISTORY_SIZES:
        raise ValueError(
            f"The size must be one of {tuple(HISTORY_SIZES)}, not {size!r}"
        )
    recency = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("trade_date"))
    )
    ranked = bars.select(
        "symbol",
        "trade_date",
        recency.alias("recency"),
        col("price").cast(PRICE_TYPE),
        "volume",
    )
    return (
        ranked.filter(col("recency") <= HISTORY_SIZES[size])
        if HISTORY_SIZES[size]
        else ranked
    )
