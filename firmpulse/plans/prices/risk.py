"""Risk metrics per symbol: rolling volatility and maximum drawdown."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, stddev_samp, struct, when

from firmpulse.functions.numbers import exact_ratio
from firmpulse.plans.prices.bars import symbol_date_window, with_returns

TRADING_DAYS_PER_YEAR = 252


def compute_rolling_volatility(bars: DataFrame, n_returns: int = 20) -> DataFrame:
    """Compute each bar's return and the annualised standard deviation of the last ``n_returns`` returns."""
    rolling_stddev = stddev_samp("daily_return").over(
        symbol_date_window().rowsBetween(1 - n_returns, Window.currentRow)
    )
    has_full_window = row_number().over(symbol_date_window()) > n_returns
    return with_returns(bars).select(
        "symbol",
        "trade_date",
        col("price").cast("double"),
        "daily_return",
        when(has_full_window, rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
            f"volatility_{n_returns}"
        ),
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates.

    Ties resolve to the earliest trough. The recovery date is the next date on which the price reaches the
    running peak again. A symbol whose price never falls has a drawdown of 0 and null dates.
    """
    cumulative_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    date_at_peak = when(col("price") == col("peak"), col("trade_date"))
    drawdowns = bars.withColumn("peak", F.max("price").over(cumulative_window)).select(
        "symbol",
        struct(
            exact_ratio("price", "peak").alias("share_of_peak"),
            col("trade_date").alias("trough_date"),
            F.max(date_at_peak).over(cumulative_window).alias("peak_date"),
            F.min(date_at_peak)
            .over(cumulative_window.orderBy(desc("trade_date")))
            .alias("recovery_date"),
        ).alias("fall"),
    )
    worst_drawdown = F.min("fall")

    def get_drawdown_date(field_name: str) -> Column:
        return when(
            worst_drawdown["share_of_peak"] < 1, worst_drawdown[field_name]
        ).alias(field_name)

    date_cols = map(get_drawdown_date, ("peak_date", "trough_date", "recovery_date"))
    return drawdowns.groupBy("symbol").agg(
        (1 - worst_drawdown["share_of_peak"]).alias("max_drawdown"), *date_cols
    )
