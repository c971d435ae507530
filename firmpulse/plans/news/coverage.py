"""Company news coverage metrics: volume, reach and sentiment.

Mentions are pre-aggregated by company and day before window functions are applied, so even the
most covered company has at most one row per calendar day in its window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    max_by,
    struct,
    trunc,
    when,
    xxhash64,
)

from firmpulse.functions.dates import trailing_days_window
from firmpulse.functions.numbers import exact_ratio
from firmpulse.functions.text import null_to_empty
from firmpulse.operators.joins import lookup_join
from firmpulse.plans.news.corpus import SOURCE_COUNTRY
from firmpulse.plans.news.mentions import find_mentions
from firmpulse.plans.news.search import LOOK_BACK_DAYS
from firmpulse.sources.scratch import materialize

# 2^14 HyperLogLog registers keep the standard error of the distinct counts below 1%.
_SKETCH_PRECISION = 14


def find_dated_mentions(
    aliases: DataFrame, articles: DataFrame, *keep: str
) -> DataFrame:
    return find_mentions(
        aliases, articles.filter(isnotnull("pub_date")), ["pub_date", *keep]
    )


def aggregate_daily_sentiment(aliases: DataFrame, articles: DataFrame) -> DataFrame:
    """Aggregate ``n_articles``, ``n_scored`` and the exact ``sentiment_sum`` by company and day."""
    return (
        find_dated_mentions(aliases, articles, "sentiment")
        .groupBy("company_name", "pub_date")
        .agg(*_sentiment_aggregates())
    )


def _sentiment_aggregates() -> list[Column]:
    return [
        count("*").alias("n_articles"),
        count("sentiment").alias("n_scored"),
        F.sum("sentiment").alias("sentiment_sum"),
    ]


def compute_rolling_sentiment(
    aliases: DataFrame, articles: DataFrame, days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Compute daily and rolling article counts and sentiment for each company and day with a mention."""
    weight = when(isnotnull("sentiment") & (col("wgt") > 0), col("wgt"))
    weighted_mean = exact_ratio(F.sum(col("sentiment") * weight), F.sum(weight))
    daily = (
        find_dated_mentions(aliases, articles, "sentiment", "wgt")
        .groupBy("company_name", "pub_date")
        .agg(*_sentiment_aggregates(), weighted_mean.alias("weighted_sentiment"))
    )
    window = trailing_days_window("company_name", "pub_date", days)
    return daily.select(
        "company_name",
        "pub_date",
        "n_articles",
        "n_scored",
        exact_ratio("sentiment_sum", "n_scored").alias("mean_sentiment"),
        "weighted_sentiment",
        F.sum("n_articles").over(window).alias(f"n_articles_{days}d"),
        exact_ratio(
            F.sum("sentiment_sum").over(window), F.sum("n_scored").over(window)
        ).alias(f"mean_sentiment_{days}d"),
    )


def detect_bursts(
    aliases: DataFrame,
    articles: DataFrame,
    days: int = LOOK_BACK_DAYS,
    factor: int = 3,
    min_articles: int = 5,
) -> DataFrame:
    """Find the days on which a company's article count exceeds ``factor`` times its trailing daily average.

    The first ``days`` days of the corpus are excluded because their baseline is incomplete. The lead
    article is the one with the highest provider weight.
    """
    lead_sort_key = struct("wgt", bitwise_not("article_id"))
    daily = (
        find_dated_mentions(aliases, articles, "wgt")
        .groupBy("company_name", "pub_date")
        .agg(
            count("*").alias("n_articles"),
            max_by("article_id", lead_sort_key).alias("lead_article_id"),
        )
    )
    baseline_window = trailing_days_window(
        "company_name", "pub_date", days, include_current=False
    )
    corpus_start = articles.agg(F.min("pub_date")).scalar()
    return (
        daily.withColumn(
            "n_before", coalesce(F.sum("n_articles").over(baseline_window), lit(0))
        )
        .filter(col("n_articles") >= min_articles)
        .filter(col("n_articles") * days > col("n_before") * factor)
        .filter(datediff("pub_date", corpus_start) >= days)
        .withColumn("baseline", col("n_before") / days)
        .select("company_name", "pub_date", "n_articles", "baseline", "lead_article_id")
    )


def estimate_reach(
    aliases: DataFrame, articles: DataFrame, days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Estimate rolling distinct counts of sources and URLs for each company and day with a mention.

    Daily HyperLogLog sketches are merged over the trailing window, which avoids exploding each
    mention into one row for every day it contributes to.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _SKETCH_PRECISION
        )

    daily = (
        find_dated_mentions(aliases, articles, "source_uri", "url")
        .groupBy("company_name", "pub_date")
        .agg(
            count("*").alias("n_articles"),
            build_sketch("source_uri").alias("sources"),
            build_sketch("url").alias("urls"),
        )
    )
    window = trailing_days_window("company_name", "pub_date", days)
    return daily.select(
        "company_name",
        "pub_date",
        F.sum("n_articles").over(window).alias("n_articles"),
        hll_sketch_estimate(hll_union_agg("sources").over(window)).alias("n_sources"),
        hll_sketch_estimate(hll_union_agg("urls").over(window)).alias("n_urls"),
    )


def compute_share_of_voice(aliases: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute each company's share of all company news, and its rank, by source country and month.

    Ranks are derived from a histogram of article counts, which is much smaller than a window
    partition containing every company in the largest country.
    """
    market_keys = ["source_country", "month_start"]
    market_articles = articles.filter(isnotnull("pub_date")).withColumns(
        {
            "source_country": null_to_empty(SOURCE_COUNTRY),
            "month_start": trunc("pub_date", "month"),
        }
    )
    mentions = materialize(find_mentions(aliases, market_articles, market_keys))
    counts = mentions.groupBy(*market_keys, "company_name").agg(
        count("*").alias("n_articles")
    )
    totals = mentions.groupBy(market_keys).agg(
        count_distinct("article_id").alias("n_total")
    )

    n_ranked_higher = F.sum("count").over(
        Window.partitionBy(market_keys).orderBy(desc("n_articles"))
    ) - col("count")
    rank_lookup = (
        counts.groupBy(*market_keys, "n_articles")
        .count()
        .join(totals, market_keys)
        .select(
            *market_keys,
            "n_articles",
            (col("n_articles") / col("n_total")).alias("voice_share"),
            (n_ranked_higher + 1).cast("int").alias("rank_no"),
        )
    )
    ranked = lookup_join(counts, rank_lookup, [*market_keys, "n_articles"])
    return ranked.select(
        *market_keys, "company_name", "n_articles", "voice_share", "rank_no"
    )
