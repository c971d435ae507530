"""Entry points that run the streaming jobs over a directory of tables.

Each reads its input files as a stream, processes any new files, and returns the stored result.
Calling it again with the same ``output_dir`` resumes from the checkpoint; without ``output_dir``
it starts from the beginning in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from firmpulse.plans.ingest.datasets import DATASETS
from firmpulse.plans.news.search import DEFAULT_SEARCH, NewsSearch
from firmpulse.sources.scratch import output_path
from firmpulse.sources.tables import Tables
from firmpulse.streaming import articles, prices, responses


def stream_resolve_symbols(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append every accepted match, with its company ids, as search responses arrive."""
    tables = Tables(spark, data_dir)
    job_dir = output_path(spark, output_dir, "symbol_feed")
    return responses.build_symbol_stream(
        tables.stream("symbol_responses"), tables["companies"], job_dir
    ).catch_up()


def stream_upsert_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert quotes without letting late or failed responses overwrite newer data."""
    tables = Tables(spark, data_dir)
    job_dir = output_path(spark, output_dir, "current_quotes")
    return responses.build_quote_upsert_stream(
        tables.stream("quote_responses"), job_dir
    ).catch_up()


def stream_new_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each article exactly once per company, dropping duplicate deliveries."""
    tables = Tables(spark, data_dir)
    job_dir = output_path(spark, output_dir, "article_feed")
    return responses.build_article_stream(
        tables.stream("news_responses"), tables["source_blacklist"], job_dir
    ).catch_up()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly health metrics for the three response streams and flag provider outages."""
    tables = Tables(spark, data_dir)
    job_dir = output_path(spark, output_dir, "fetch_health")
    streams = {
        kind: tables.stream(dataset.response_table)
        for kind, dataset in DATASETS.items()
    }
    return responses.build_fetch_health_stream(streams, job_dir).catch_up()


def stream_latest_news(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: NewsSearch = DEFAULT_SEARCH,
) -> DataFrame:
    """Maintain each company's page of latest articles as new articles arrive."""
    tables = Tables(spark, data_dir)
    job_dir = output_path(spark, output_dir, "latest_pages")
    lookup_tables = tables["company_aliases"], tables["source_blacklist"]
    return articles.latest_pages(
        tables.stream("articles"), *lookup_tables, search, job_dir
    ).catch_up()


def stream_mention_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_disorder: str | None = None,
) -> DataFrame:
    """Aggregate each company's mentions and sentiment in sliding 24-hour windows."""
    tables = Tables(spark, data_dir)
    job_dir = output_path(spark, output_dir, "mention_windows")
    return articles.mention_windows(
        tables.stream("articles"), tables["company_aliases"], job_dir, max_disorder
    ).catch_up()


def stream_news_waves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each company's coverage into news waves, using a 12-hour inactivity gap."""
    tables = Tables(spark, data_dir)
    job_dir = output_path(spark, output_dir, "news_waves")
    return articles.news_waves(
        tables.stream("articles"), tables["company_aliases"], job_dir
    ).catch_up()


def stream_price_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on moves of five percent or more, and correct alerts when late or restated bars arrive."""
    tables = Tables(spark, data_dir)
    job_dir = output_path(spark, output_dir, "price_alerts")
    return prices.build_price_alerts_job(
        tables.stream("daily_bars"), job_dir
    ).catch_up()


def stream_bad_news_with_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join strongly negative company news to quotes from the publication date and the next three days."""
    tables = Tables(spark, data_dir)
    job_dir = output_path(spark, output_dir, "bad_news_quotes")
    streams = tables.stream("articles"), tables.stream("daily_bars")
    return prices.build_negative_news_quotes_job(
        *streams, tables["company_aliases"], tables["tracked_symbols"], job_dir
    ).catch_up()
