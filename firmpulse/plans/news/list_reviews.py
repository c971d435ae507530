"""Reports for maintainers of the alias list and the source blacklist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from firmpulse.functions.dates import seconds_between
from firmpulse.functions.numbers import exact_mean
from firmpulse.operators.ordering import exact_median
from firmpulse.operators.phrases import PhraseIndex
from firmpulse.plans.news.corpus import (
    SOURCE_COUNTRY,
    SOURCE_TITLE,
    deduplicate_articles,
)
from firmpulse.plans.news.mentions import TEXT_FIELDS, get_company_phrases
from firmpulse.plans.news.search import NewsSearch, get_blacklisted_sources


def compute_alias_yield(aliases: DataFrame, articles: DataFrame) -> DataFrame:
    """Count the companies that share each search phrase and the articles that match it."""
    company_aggs = count("*").alias("n_companies"), F.min("company_name").alias(
        "first_company"
    )
    index = PhraseIndex(
        get_company_phrases(aliases).groupBy("phrase").agg(*company_aggs)
    )
    match_counts = (
        index.find(articles, TEXT_FIELDS, ["article_id"])
        .groupBy("phrase", "article_id")
        .agg(bool_or(col("field") == "title").alias("in_title"))
        .groupBy("phrase")
        .agg(count("*").alias("n_articles"), count_if("in_title").alias("n_titles"))
    )
    return index.entries.join(match_counts, "phrase", "left").fillna(0)


def compute_blacklist_impact(
    blacklist: DataFrame, articles: DataFrame, search: NewsSearch
) -> DataFrame:
    """Count the articles that each blacklist entry blocks, and those it misses because of a case mismatch."""
    entries = get_blacklisted_sources(blacklist).filter(col("source_uri") != "")
    entries = entries.groupBy("source_uri").agg(count("*").alias("n_entries"))
    matches_ignoring_case = lower("host") == lower("source_uri")

    matched_articles = articles.withColumnRenamed("source_uri", "host").join(
        entries, matches_ignoring_case, "left_semi"
    )
    host_stats = (
        deduplicate_articles(matched_articles, "host", "pub_date")
        .groupBy("host")
        .agg(
            count("*").alias("n_articles"),
            count_if(col("pub_date").between(search.first_day, search.as_of)).alias(
                "n_recent"
            ),
            F.max("pub_date").alias("last_date"),
        )
    )
    is_blocked = col("host") == col("source_uri")
    return (
        entries.join(host_stats, matches_ignoring_case, "left")
        .groupBy("source_uri", "n_entries")
        .agg(
            F.sum(when(is_blocked, col("n_articles"))).alias("n_blocked"),
            F.sum(when(is_blocked, col("n_recent"))).alias("n_blocked_recent"),
            F.sum(when(~is_blocked, col("n_articles"))).alias("n_case_misses"),
            F.max(when(is_blocked, col("last_date"))).alias("last_date"),
        )
        .fillna(0)
    )


def compute_source_metrics(articles: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Return each source's latest name, article count, duplicate rate, mean sentiment and median ingestion delay."""
    articles_with_source = articles.filter(isnotnull("source_uri"))
    profile = struct(
        "ingested_at",
        "article_id",
        col(SOURCE_TITLE).alias("title"),
        col(SOURCE_COUNTRY).alias("country"),
    )
    source_stats = (
        deduplicate_articles(
            articles_with_source,
            "source_uri",
            "is_duplicate",
            "sentiment",
            profile.alias("profile"),
        )
        .groupBy("source_uri")
        .agg(
            F.max("profile")["title"].alias("source_title"),
            F.max("profile")["country"].alias("source_country"),
            count("*").alias("n_articles"),
            (count_if("is_duplicate") / count("*")).alias("duplicate_share"),
            exact_mean("sentiment").alias("mean_sentiment"),
        )
    )
    delays = deduplicate_articles(
        articles_with_source,
        "source_uri",
        seconds_between("published_at", "ingested_at").alias("delay"),
    )
    median_delays = exact_median(delays, ["source_uri"], "delay", row_id="article_id")
    blacklisted_sources = (
        get_blacklisted_sources(blacklist)
        .distinct()
        .withColumn("is_blacklisted", lit(True))
    )
    return (
        source_stats.join(
            median_delays.withColumnRenamed("median", "median_delay_seconds"),
            "source_uri",
            "left",
        )
        .join(blacklisted_sources, "source_uri", "left")
        .fillna({"is_blacklisted": False})
    )
