"""Measure how prices react to news sentiment. Both analyses take one sentiment row per company and day."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from firmpulse.functions.numbers import correlation, exact_ratio
from firmpulse.operators.joins import lookup_join
from firmpulse.operators.ordering import exact_median
from firmpulse.plans.impact.alignment import join_company_symbols, find_adjacent_bars
from firmpulse.plans.prices.bars import symbol_date_window, with_returns
from firmpulse.sources.scratch import materialize

# Minimum absolute mean sentiment for a day's news to count as a good or bad event.
SENTIMENT_THRESHOLD = Decimal("0.3")


def compute_event_study(
    daily_sentiment: DataFrame,
    tracked: DataFrame,
    bars: DataFrame,
    max_offset: int = 5,
    threshold: Decimal = SENTIMENT_THRESHOLD,
) -> DataFrame:
    """Compute the mean abnormal return for the ``max_offset`` bars before and after good and bad news.

    The abnormal return is the daily return minus the market median. Offset 0 is the first bar on or after
    the publication date. Events of companies that share a symbol are aggregated before the join to bars.
    """
    total = col("sentiment_sum")
    cutoff = col("n_scored") * lit(threshold)
    labeled = daily_sentiment.withColumn(
        "side", when(total >= cutoff, "good").when(total <= -cutoff, "bad")
    ).dropna(subset="side")
    events = materialize(
        join_company_symbols(labeled, tracked)
        .groupBy("symbol", "pub_date", "side")
        .count()
    )

    numbered_bars = with_returns(bars).withColumn(
        "bar_no", row_number().over(symbol_date_window())
    )
    numbered_bars = materialize(
        numbered_bars.select("symbol", "trade_date", "bar_no", "daily_return")
    )
    event_window_bars = materialize(
        events.join(
            find_adjacent_bars(events, numbered_bars, col("bar_no")),
            ["symbol", "pub_date"],
        )
        .withColumn("bar_offset", explode(sequence(lit(-max_offset), lit(max_offset))))
        .withColumn("bar_no", col("after") + col("bar_offset"))
        .join(numbered_bars.filter(isnotnull("daily_return")), ["symbol", "bar_no"])
    )
    market_bars = lookup_join(
        numbered_bars, event_window_bars.select("trade_date").distinct(), ["trade_date"]
    )
    market_medians = exact_median(
        market_bars, ["trade_date"], "daily_return", row_id="symbol"
    )
    abnormal_return_sum = F.sum((col("daily_return") - col("median")) * col("count"))
    return (
        lookup_join(event_window_bars, market_medians, ["trade_date"])
        .groupBy("side", "bar_offset")
        .agg(
            F.sum("count").alias("n_events"),
            (abnormal_return_sum / F.sum("count")).alias("mean_abnormal_return"),
        )
    )


def correlate_sentiment_with_returns(
    daily_sentiment: DataFrame, tracked: DataFrame, bars: DataFrame, min_days: int = 10
) -> DataFrame:
    """Correlate daily mean sentiment with the same-day and next-bar returns, per company and symbol."""
    mean_sentiment = daily_sentiment.filter(col("n_scored") > 0).select(
        "company_name",
        col("pub_date").alias("trade_date"),
        exact_ratio("sentiment_sum", "n_scored").alias("sentiment"),
    )
    returns_by_lag = array(
        "daily_return", lead("daily_return").over(symbol_date_window())
    )
    returns = with_returns(bars).select(
        "symbol", "trade_date", returns_by_lag.alias("returns")
    )
    return (
        join_company_symbols(mean_sentiment, tracked)
        .join(returns, ["symbol", "trade_date"])
        .select(
            "company_name",
            "symbol",
            "sentiment",
            posexplode("returns").alias("lag_bars", "move"),
        )
        .filter(isnotnull("move"))
        .groupBy("company_name", "symbol", "lag_bars")
        .agg(
            count("*").alias("n_days"),
            correlation("sentiment", "move").alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )
