"""Aggregate bars by symbol and calendar month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    trunc,
    try_divide,
    when,
)


def summarize_by_month(bars: DataFrame) -> DataFrame:
    """Compute monthly first, last, high, low and volume-weighted prices. Null or negative volume counts as 0.

    ``month_return`` is relative to the previous calendar month, and is null if that month has no bars.
    """
    price = col("price").cast("double")
    volume = greatest("volume", lit(0))
    monthly = bars.groupBy(
        "symbol", trunc("trade_date", "month").alias("month_start")
    ).agg(
        count("*").alias("n_bars"),
        min_by(price, "trade_date").alias("first_price"),
        max_by(price, "trade_date").alias("last_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.sum(volume).alias("total_volume"),
        try_divide(F.sum(price * volume), F.sum(volume)).alias("weighted_price"),
    )
    month_window = Window.partitionBy("symbol").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    month_return = col("last_price") / lag("last_price").over(month_window) - 1
    return monthly.withColumn("month_return", when(is_consecutive, month_return))
