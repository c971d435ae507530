"""Overview with one row per company, including companies with no symbol, quotes or news coverage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    isnotnull,
    max_by,
    struct,
    unix_date,
    when,
)

from firmpulse.functions.numbers import exact_mean
from firmpulse.functions.text import is_usable
from firmpulse.operators.joins import lookup_join
from firmpulse.plans.impact.alignment import get_company_symbols
from firmpulse.plans.news.mentions import find_mentions


def get_latest_quotes(tracked: DataFrame, bars: DataFrame, as_of: date) -> DataFrame:
    """Return each tracked company's symbol count and latest bar, breaking ties by ascending symbol."""
    latest_bars = (
        bars.filter(col("trade_date") <= as_of)
        .groupBy("symbol")
        .agg(
            F.max("trade_date").alias("last_date"),
            max_by("price", "trade_date").cast("double").alias("last_price"),
        )
    )
    quote = struct(
        (-unix_date("last_date")).alias("age"), "symbol", "last_date", "last_price"
    )
    return (
        lookup_join(get_company_symbols(tracked), latest_bars, ["symbol"], "left")
        .groupBy("company_name")
        .agg(
            count("*").alias("n_symbols"),
            F.min(when(isnotnull("last_date"), quote)).alias("newest"),
        )
        .select(
            "company_name",
            "n_symbols",
            "newest.symbol",
            "newest.last_date",
            "newest.last_price",
        )
    )


def summarize_recent_news(
    aliases: DataFrame, eligible_articles: DataFrame
) -> DataFrame:
    """Return each mentioned company's article count, mean sentiment and latest article title."""
    recency = struct("pub_date", "published_at", bitwise_not("article_id"))
    return (
        find_mentions(
            aliases,
            eligible_articles,
            ["pub_date", "published_at", "sentiment", "title"],
        )
        .groupBy("company_name")
        .agg(
            count("*").alias("n_articles"),
            exact_mean("sentiment").alias("mean_sentiment"),
            max_by("title", recency).alias("latest_title"),
        )
    )


def build_overview(
    companies: DataFrame, quotes: DataFrame, news: DataFrame
) -> DataFrame:
    """Left-join the company list to the output of :func:`get_latest_quotes` and :func:`summarize_recent_news`."""
    names = (
        companies.filter(is_usable("company_name")).select("company_name").distinct()
    )
    joined = names.join(quotes, "company_name", "left").join(
        news, "company_name", "left"
    )
    return joined.fillna({"n_symbols": 0, "n_articles": 0})
