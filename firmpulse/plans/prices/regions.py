"""Metrics for tracked stocks by listing region. The data may be heavily skewed towards one region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    percentile_approx,
    trunc,
    when,
)

from firmpulse.functions.numbers import correlation, regression_slope
from firmpulse.functions.text import is_usable
from firmpulse.operators.joins import lookup_join
from firmpulse.operators.ordering import exact_median
from firmpulse.operators.ranking import top_k
from firmpulse.plans.prices.bars import compute_daily_returns
from firmpulse.sources.scratch import materialize

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def get_listings(tracked_symbols: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``symbol`` and the given columns that have no missing values."""
    valid_listings = tracked_symbols.filter(is_usable("stock_symbol", *columns))
    return valid_listings.select(
        col("stock_symbol").alias("symbol"), *columns
    ).distinct()


def regional_returns(bars: DataFrame, tracked_symbols: DataFrame) -> DataFrame:
    """Compute daily returns with one row per symbol, day and region, even if several companies share a symbol."""
    regions = tracked_symbols.filter(is_usable("stock_region")).select(
        col("stock_symbol").alias("symbol"), "stock_region"
    )
    return compute_daily_returns(bars).join(regions.distinct(), "symbol")


def rank_top_movers(returns: DataFrame, per_side: int = 5) -> DataFrame:
    """Rank the top gainers and losers per region and day."""
    group_cols = ["stock_region", "trade_date", "side"]
    daily_return = col("daily_return")
    movers = returns.filter(daily_return != 0).withColumn(
        "side", when(daily_return > 0, "gain").otherwise("loss")
    )
    ranked = top_k(movers, group_cols, [F.abs(daily_return).desc(), "symbol"], per_side)
    return ranked.select(*group_cols, "rank_no", "symbol", "daily_return")


def compute_betas(returns: DataFrame, min_days: int = 60) -> DataFrame:
    """Compute each symbol's beta and correlation, using its region's median daily return as the market return."""
    returns = materialize(returns)
    market_keys = ["stock_region", "trade_date"]
    market_returns = exact_median(returns, market_keys, "daily_return", row_id="symbol")
    return (
        lookup_join(returns, market_returns, market_keys)
        .groupBy("stock_region", "symbol")
        .agg(
            count("*").alias("n_days"),
            regression_slope("daily_return", "median").alias("beta"),
            correlation("daily_return", "median").alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )


def estimate_return_quantiles(returns: DataFrame) -> DataFrame:
    """Estimate the :data:`QUANTILES` of daily returns per region and month using mergeable sketches."""
    estimates = percentile_approx(
        "daily_return", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return returns.groupBy(
        "stock_region", trunc("trade_date", "month").alias("month_start")
    ).agg(
        count("*").alias("n_returns"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def aggregate_turnover(bars: DataFrame, tracked_symbols: DataFrame) -> DataFrame:
    """Aggregate turnover by currency, region and month, with subtotals per region and per currency.

    A plain rollup would double-count a symbol listed in two regions in its currency subtotal. Instead,
    each symbol is mapped to its distinct groups, which are then joined to its monthly totals.
    """
    monthly = (
        bars.filter(col("volume") > 0)
        .groupBy("symbol", trunc("trade_date", "month").alias("month"))
        .agg(
            count("*").alias("n_bars"),
            F.sum(col("price").cast("double") * col("volume")).alias("turnover"),
        )
    )
    grain = col("grain")
    symbol_groups = (
        get_listings(tracked_symbols, "stock_currency", "stock_region")
        .withColumn("grain", explode(lit(["month", "region", "currency"])))
        .withColumn("stock_region", when(grain != "currency", col("stock_region")))
        .distinct()
    )
    return (
        monthly.join(symbol_groups, "symbol")
        .groupBy(
            grain,
            "stock_currency",
            "stock_region",
            when(grain == "month", col("month")).alias("month_start"),
        )
        .agg(
            count_distinct("symbol").alias("n_symbols"),
            F.sum("n_bars").alias("n_bars"),
            F.sum("turnover").alias("turnover"),
        )
    )
