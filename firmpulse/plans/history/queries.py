"""History jobs that run on a directory of input tables.

Each job loads its input incrementally into a table under ``output_dir`` (scratch space by default)
and returns the stored result. Jobs are idempotent and safe to rerun after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession

from firmpulse.plans.history.backfill import QuoteBackfill
from firmpulse.plans.history.corpus import ArticleCorpus
from firmpulse.plans.history.loads import split_into_loads
from firmpulse.plans.history.news import NewsArchive
from firmpulse.plans.history.quotes import QuoteHistory, QuoteLoads
from firmpulse.plans.history.symbols import SymbolHistory
from firmpulse.sources.line_files import from_numbered_lines, read_lines
from firmpulse.sources.scratch import output_path
from firmpulse.sources.tables import Tables


def union_quote_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append every load of daily series to a single table, keeping each load's version of a bar."""
    table = QuoteLoads(spark, output_path(spark, output_dir, "quote_loads"))
    for load in split_into_loads(
        Tables(spark, data_dir)["quote_responses"], "fetched_at"
    ):
        table.add_responses(load)
    return table.read().drop("load_date")


def upsert_quote_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "day",
) -> DataFrame:
    """Upsert all fetched series into the price history, keeping the latest version of each bar."""
    tables = Tables(spark, data_dir)
    history = QuoteHistory(spark, output_path(spark, output_dir, "quote_history"))
    history.add_bars(tables["daily_bars"])
    for load in split_into_loads(tables["quote_responses"], "fetched_at", period):
        history.add_responses(load)
    history.compact()
    return history.read().drop("origin_id")


def upsert_news_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "day",
) -> DataFrame:
    """Upsert all news responses into an archive with one row per company and URL."""
    return (
        _build_news_archive(spark, data_dir, output_dir, period)
        .read()
        .drop("source_uri", "last_response_id")
    )


def _build_news_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None, period: str
) -> NewsArchive:
    archive = NewsArchive(spark, output_path(spark, output_dir, "news_archive"))
    for load in split_into_loads(
        Tables(spark, data_dir)["news_responses"], "fetched_at", period
    ):
        archive.add_responses(load)
    return archive


def prune_news_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Remove untracked companies and blacklisted sources from the news archive, logging each removal and its reason."""
    tables = Tables(spark, data_dir)
    archive = _build_news_archive(spark, data_dir, output_dir, period)
    archive.prune(tables["company_aliases"], tables["source_blacklist"])
    return archive.with_removed()


def backfill_quote_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Backfill the price history with bars found only in legacy quote files, and quarantine invalid records."""
    tables = Tables(spark, data_dir)
    history = QuoteHistory(spark, output_path(spark, output_dir, "quote_history"))
    history.add_bars(tables["daily_bars"])
    backfill = QuoteBackfill(
        spark, output_path(spark, output_dir, "quote_backfill"), history
    )
    lines = (
        read_lines(spark, files, quoted_breaks=True)
        if files
        else from_numbered_lines(tables["quote_file_lines"])
    )
    backfill.add_files(lines)
    return backfill.added_days()


def symbol_mapping_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Maintain the validity periods of company-to-symbol mappings. Provider outages do not close a period."""
    history = SymbolHistory(spark, output_path(spark, output_dir, "symbol_history"))
    for load in split_into_loads(
        Tables(spark, data_dir)["symbol_responses"], "fetched_at", period
    ):
        history.add_responses(load)
    return history.periods.read()


def load_corpus_by_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Deduplicate incoming articles, store them partitioned by publication date and return daily totals."""
    corpus = ArticleCorpus(spark, output_path(spark, output_dir, "corpus"))
    for load in split_into_loads(
        Tables(spark, data_dir)["articles"], "ingested_at", period
    ):
        corpus.add_articles(load)
    return corpus.daily_totals()
