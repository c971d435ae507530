"""Entry points that run the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmpulse.plans.models import (
    article_labels,
    disambiguation,
    events,
    moves,
    symbol_matches,
    topics,
    trading,
)
from firmpulse.plans.prices.bars import priced_bars
from firmpulse.sources.tables import Tables


def impute_sentiment(
    spark: SparkSession, data_dir: str, test_from: date = article_labels.TEST_START_DATE
) -> DataFrame:
    """Impute missing article sentiment from the article text."""
    return article_labels.predict_sentiment(
        Tables(spark, data_dir)["articles"], test_from
    )


def classify_articles(
    spark: SparkSession, data_dir: str, test_from: date = article_labels.TEST_START_DATE
) -> DataFrame:
    """Predict each article's main category from its text, so that uncategorised news can be routed too."""
    return article_labels.predict_category(
        Tables(spark, data_dir)["articles"], test_from
    )


def learn_symbol_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each search candidate is the company's stock, using curated symbols as labels."""
    tables = Tables(spark, data_dir)
    return symbol_matches.predict_match_probabilities(
        tables["symbol_responses"], tables["tracked_symbols"]
    )


def forecast_volume(
    spark: SparkSession, data_dir: str, test_from: date = trading.FORECAST_START_DATE
) -> DataFrame:
    """Forecast each symbol's volume one bar ahead, as a baseline for detecting unusual trading."""
    return trading.predict_volumes(
        priced_bars(Tables(spark, data_dir)["daily_bars"]), test_from
    )


def segment_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the symbols into five segments of similar risk and liquidity."""
    return trading.cluster_symbols(priced_bars(Tables(spark, data_dir)["daily_bars"]))


def predict_moves_from_news(
    spark: SparkSession, data_dir: str, test_from: date = moves.MOVES_TEST_START_DATE
) -> DataFrame:
    """Predict the probability that a company's stock rises on the next trading day, from its news and prices."""
    tables = Tables(spark, data_dir)
    tracked_symbols = tables["tracked_symbols"]
    bars = priced_bars(tables["daily_bars"])
    return moves.predict_rise_probabilities(
        tables["company_aliases"], tables["articles"], tracked_symbols, bars, test_from
    )


def discover_news_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 12
) -> DataFrame:
    """Discover topics in company news and return each company's monthly topic distribution."""
    tables = Tables(spark, data_dir)
    return topics.compute_monthly_topic_mix(
        tables["company_aliases"], tables["articles"], n_topics
    )


def group_articles_into_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the articles that report the same company event, across sources and languages."""
    tables = Tables(spark, data_dir)
    return events.cluster_company_events(tables["company_aliases"], tables["articles"])


def disambiguate_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which company, if any, an article refers to by a name that is shared or may be an ordinary word."""
    tables = Tables(spark, data_dir)
    return disambiguation.resolve_ambiguous_mentions(
        tables["company_aliases"], tables["articles"]
    )
