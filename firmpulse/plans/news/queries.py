"""Entry points for the news searches and reports, which read their tables from a data directory."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmpulse.plans.news import (
    coverage,
    keywords,
    list_reviews,
    pacing,
    sharing,
    short_names,
)
from firmpulse.plans.news.mentions import find_mention_locations
from firmpulse.plans.news.search import (
    DEFAULT_SEARCH,
    NewsSearch,
    paginate_mentions,
    filter_eligible_articles,
    rank_by_relevance,
    build_news_file_rows,
    count_results,
    select_articles,
    filter_eligible_articles_all_dates,
)
from firmpulse.sources.csv_files import NEWS_FILE
from firmpulse.sources.scratch import materialize, output_path
from firmpulse.sources.snapshots import Snapshot
from firmpulse.sources.tables import Tables


def _load_eligible_articles(tables: Tables, search: NewsSearch) -> DataFrame:
    return filter_eligible_articles(
        tables["articles"], tables["source_blacklist"], search
    )


def search_company_news(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: NewsSearch = DEFAULT_SEARCH,
    aliases_csv: str | None = None,
    blacklist_csv: str | None = None,
) -> DataFrame:
    """Publish the news file with each company's newest corpus articles from non-blacklisted sources.

    The alias list and blacklist are read from CSV files if provided. An empty result is logged as not found.
    """
    tables = Tables(spark, data_dir).with_list_file("company_aliases", aliases_csv)
    tables = tables.with_list_file("source_blacklist", blacklist_csv)
    news_rows = materialize(
        build_news_file_rows(
            tables["company_aliases"],
            _load_eligible_articles(tables, search),
            search.page_size,
        )
    )
    Snapshot(spark, output_path(spark, output_dir, "company_news"), NEWS_FILE).publish(
        news_rows
    )
    return news_rows


def company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all company mentions in the corpus, flagged by whether they occur in the title or body."""
    tables = Tables(spark, data_dir)
    return find_mention_locations(tables["company_aliases"], tables["articles"])


def news_count_per_company(
    spark: SparkSession, data_dir: str, search: NewsSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Count each company's recent articles and how many of them do not fit on the first page."""
    tables = Tables(spark, data_dir)
    return count_results(
        tables["company_aliases"],
        _load_eligible_articles(tables, search),
        search.page_size,
    )


def news_pages(
    spark: SparkSession, data_dir: str, search: NewsSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Paginate each company's recent articles, newest first."""
    tables = Tables(spark, data_dir)
    return paginate_mentions(
        tables["company_aliases"],
        _load_eligible_articles(tables, search),
        search.page_size,
    )


def rank_news_by_relevance(
    spark: SparkSession, data_dir: str, search: NewsSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return each company's top recent articles, ranked by relevance rather than date."""
    tables = Tables(spark, data_dir)
    return rank_by_relevance(
        tables["company_aliases"],
        _load_eligible_articles(tables, search),
        search.page_size,
    )


def filter_articles(
    spark: SparkSession, data_dir: str, search: NewsSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return recent articles in full, plus excerpts of original event reports from top-ranked sources."""
    tables = Tables(spark, data_dir)
    narrow_search = replace(
        search,
        is_duplicate=False,
        has_duplicate=False,
        has_event=True,
        rank_range=(0, 50),
        body_length=200,
        excluded_fields=("source_country",),
    )
    fields = ["title", "body", "source_title", "source_country"]
    results = (
        select_articles(
            tables["articles"], tables["source_blacklist"], search_config, fields
        ).select(lit(name).alias("setting"), "*")
        for name, search_config in {"default": search, "narrow": narrow_search}.items()
    )
    return reduce(DataFrame.unionByName, results)


def blacklist_impact(
    spark: SparkSession, data_dir: str, search: NewsSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Count the articles blocked by each blacklist entry and identify duplicate, unused or case-mismatched entries."""
    tables = Tables(spark, data_dir)
    return list_reviews.compute_blacklist_impact(
        tables["source_blacklist"], tables["articles"], search
    )


def alias_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match counts per search phrase, to identify unmatched, overly broad or shared aliases."""
    tables = Tables(spark, data_dir)
    return list_reviews.compute_alias_yield(
        tables["company_aliases"], tables["articles"]
    )


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's volume, duplicate rate, sentiment and ingestion delay for blacklist maintenance."""
    tables = Tables(spark, data_dir)
    return list_reviews.compute_source_metrics(
        tables["articles"], tables["source_blacklist"]
    )


def company_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's daily news volume and sentiment, with trailing 30-day aggregates."""
    tables = Tables(spark, data_dir)
    return coverage.compute_rolling_sentiment(
        tables["company_aliases"], tables["articles"]
    )


def news_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a company's coverage spikes above its trailing 30-day baseline."""
    tables = Tables(spark, data_dir)
    return coverage.detect_bursts(tables["company_aliases"], tables["articles"])


def approx_company_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sources and URLs covering each company over a trailing 30-day window."""
    tables = Tables(spark, data_dir)
    return coverage.estimate_reach(tables["company_aliases"], tables["articles"])


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by their share of coverage in each source country and month."""
    tables = Tables(spark, data_dir)
    return coverage.compute_share_of_voice(
        tables["company_aliases"], tables["articles"]
    )


def most_shared_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top ten articles by social shares."""
    tables = Tables(spark, data_dir)
    return sharing.get_most_shared_articles(
        tables["company_aliases"], tables["articles"]
    )


def company_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top ten terms by TF-IDF against the full corpus."""
    tables = Tables(spark, data_dir)
    return keywords.rank_terms_by_tfidf(tables["company_aliases"], tables["articles"])


def approx_headline_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent headline terms for each week and language."""
    return keywords.find_frequent_headline_terms(Tables(spark, data_dir)["articles"])


def suggest_company_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest short company names for the alias list, with the articles that the search misses without them."""
    tables = Tables(spark, data_dir)
    return short_names.suggest_aliases(tables["company_aliases"], tables["articles"])


def news_refresh_intervals(
    spark: SparkSession, data_dir: str, search: NewsSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Compute how often each company's news must be polled to avoid missing articles because of the page size limit."""
    tables = Tables(spark, data_dir)
    eligible_articles = filter_eligible_articles_all_dates(
        tables["articles"], tables["source_blacklist"], search
    )
    return pacing.compute_refresh_intervals(
        tables["company_aliases"], eligible_articles, search
    )
