"""Reports that combine news and prices from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from firmpulse.plans.impact.alignment import join_articles_to_prices
from firmpulse.plans.impact.hindsight import compute_point_in_time_signals
from firmpulse.plans.impact.overview import (
    get_latest_quotes,
    build_overview,
    summarize_recent_news,
)
from firmpulse.plans.impact.reactions import (
    compute_event_study,
    correlate_sentiment_with_returns,
)
from firmpulse.plans.news.coverage import aggregate_daily_sentiment
from firmpulse.plans.news.search import (
    DEFAULT_SEARCH,
    NewsSearch,
    filter_eligible_articles,
    filter_eligible_articles_all_dates,
)
from firmpulse.plans.prices.bars import priced_bars
from firmpulse.sources.tables import Tables


def news_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article about a company with the last stock price before its date and the first on or after it."""
    tables = Tables(spark, data_dir)
    bars = priced_bars(tables["daily_bars"])
    return join_articles_to_prices(
        tables["company_aliases"], tables["articles"], tables["tracked_symbols"], bars
    )


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean abnormal returns for the trading days around strongly positive or negative news."""
    tables = Tables(spark, data_dir)
    daily_sentiment = aggregate_daily_sentiment(
        tables["company_aliases"], tables["articles"]
    )
    return compute_event_study(
        daily_sentiment, tables["tracked_symbols"], priced_bars(tables["daily_bars"])
    )


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each company's news sentiment with its returns on the same and the next trading day."""
    tables = Tables(spark, data_dir)
    daily_sentiment = aggregate_daily_sentiment(
        tables["company_aliases"], tables["articles"]
    )
    return correlate_sentiment_with_returns(
        daily_sentiment, tables["tracked_symbols"], priced_bars(tables["daily_bars"])
    )


def company_overview(
    spark: SparkSession, data_dir: str, search: NewsSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return one row per company with its latest price and a summary of its recent news."""
    tables = Tables(spark, data_dir)
    quotes = get_latest_quotes(
        tables["tracked_symbols"], priced_bars(tables["daily_bars"]), search.as_of
    )
    eligible_articles = filter_eligible_articles(
        tables["articles"], tables["source_blacklist"], search
    )
    return build_overview(
        tables["companies"],
        quotes,
        summarize_recent_news(tables["company_aliases"], eligible_articles),
    )


def point_in_time_signals(
    spark: SparkSession, data_dir: str, search: NewsSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return each company's price and news signals as of every load date, for backtests without look-ahead bias."""
    tables = Tables(spark, data_dir)
    tracked = tables["tracked_symbols"]
    aliases = tables["company_aliases"]
    eligible_articles = filter_eligible_articles_all_dates(
        tables["articles"], tables["source_blacklist"], search
    )
    return compute_point_in_time_signals(
        tracked, tables["daily_bars"], aliases, eligible_articles, search.days
    )
