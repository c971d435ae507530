"""Price report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from firmpulse.plans.prices import (
    adjustments,
    months,
    peers,
    quality,
    regions,
    risk,
    trends,
)
from firmpulse.plans.prices.bars import (
    bar_versions,
    get_current_bars,
    compute_daily_returns,
    limit_history,
    priced_bars,
)
from firmpulse.sources.tables import Tables


def _load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_bars(Tables(spark, data_dir)["daily_bars"])


def _load_regional_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.regional_returns(
        _load_bars(spark, data_dir), Tables(spark, data_dir)["tracked_symbols"]
    )


def compact_history(
    spark: SparkSession, data_dir: str, size: str = "compact"
) -> DataFrame:
    """Return each symbol's latest 100 bars, or all of them if ``size`` is ``full``."""
    return limit_history(get_current_bars(Tables(spark, data_dir)["daily_bars"]), size)


def quote_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change that a later fetch made to a stored bar's price or volume."""
    return quality.find_restatements(
        bar_versions(Tables(spark, data_dir)["daily_bars"])
    )


def unusual_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with volume spikes or price outliers that suggest unit errors."""
    return quality.detect_outliers(_load_bars(spark, data_dir))


def quote_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of trading days missing from each symbol's history, including trailing gaps."""
    return quality.find_gaps(_load_bars(spark, data_dir))


def quotes_on_every_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's price to every calendar day, for joining with daily news."""
    return quality.forward_fill_calendar(_load_bars(spark, data_dir))


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily return and rolling annualised volatility."""
    return risk.compute_rolling_volatility(_load_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return risk.compute_max_drawdowns(_load_bars(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a symbol's 20-bar moving average crosses its 50-bar moving average."""
    return trends.detect_crossovers(_load_bars(spark, data_dir))


def exponential_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's fast and slow exponential moving averages, their ratio and its signal line."""
    return trends.compute_ema_trend(_load_bars(spark, data_dir))


def monthly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first, last, high and low price, volume and return per symbol and month."""
    return months.summarize_by_month(_load_bars(spark, data_dir))


def top_movers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per region and trading day."""
    return regions.rank_top_movers(_load_regional_returns(spark, data_dir))


def symbol_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tracked stock's beta against its regional market."""
    return regions.compute_betas(_load_regional_returns(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of daily returns per region and month, for risk limits and alerts."""
    return regions.estimate_return_quantiles(_load_regional_returns(spark, data_dir))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover by currency, region and month, with subtotals but no cross-currency total."""
    return regions.aggregate_turnover(
        _load_bars(spark, data_dir), Tables(spark, data_dir)["tracked_symbols"]
    )


def approx_price_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest peers by return correlation."""
    return peers.find_nearest_peers(compute_daily_returns(_load_bars(spark, data_dir)))


def splice_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored history and the latest series on one price basis, avoiding false jumps at splits or dividends."""
    return adjustments.splice_history(
        Tables(spark, data_dir)["quote_responses"], _load_bars(spark, data_dir)
    )
