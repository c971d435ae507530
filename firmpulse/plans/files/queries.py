"""Entry points that run the file jobs on a directory of tables.

Jobs read the CSV files under ``files`` or, if that is omitted, the table that stores them line by line.
Jobs that write output take an ``output_dir``, which defaults to scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from firmpulse.plans.files.company_lists import (
    match_news_company_ids,
    extract_companies,
)
from firmpulse.plans.files.export import build_quote_export
from firmpulse.plans.files.lake import copy_to_lake
from firmpulse.plans.files.records import parse_records
from firmpulse.plans.files.serving import publish_json_lines, with_json_record
from firmpulse.plans.prices.bars import get_current_bars
from firmpulse.sources.csv_files import NEWS_FILE, QUOTES_FILE
from firmpulse.sources.line_files import from_numbered_lines, read_lines
from firmpulse.sources.scratch import output_path
from firmpulse.sources.snapshots import Snapshot
from firmpulse.sources.tables import Tables


def _load_lines(
    spark: SparkSession, data_dir: str, table: str, files: str | None
) -> DataFrame:
    if files:
        # Extracts have one record per line, whereas snapshots can have line breaks inside quoted cells.
        return read_lines(spark, files, quoted_breaks=table != "extract_lines")
    return from_numbered_lines(Tables(spark, data_dir)[table])


def serve_quotes_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Parse the stored quote files into typed rows and publish them as JSON records."""
    quotes = parse_records(
        _load_lines(spark, data_dir, "quote_file_lines", files), QUOTES_FILE
    ).drop("file_name")
    publish_json_lines(quotes, output_path(spark, output_dir, "stock_quotes_json"))
    return with_json_record(quotes)


def serve_news_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Parse the stored news files and publish every row as a JSON record."""
    news = parse_records(
        _load_lines(spark, data_dir, "news_file_lines", files), NEWS_FILE
    ).drop("file_name")
    publish_json_lines(news, output_path(spark, output_dir, "company_news_json"))
    return with_json_record(news)


def lake_copy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Copy each semicolon-delimited extract to the lake as a CSV file of the same name, and return the lake's lines."""
    return copy_to_lake(
        _load_lines(spark, data_dir, "extract_lines", files),
        output_path(spark, output_dir, "lake"),
    )


def read_company_lists(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Return the companies from all extracts that contain a company list, ignoring any extra columns."""
    return extract_companies(_load_lines(spark, data_dir, "extract_lines", files))


def link_news_to_company_ids(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Resolve company IDs for stored news, which contains only sanitized company names."""
    news = parse_records(
        _load_lines(spark, data_dir, "news_file_lines", files), NEWS_FILE
    )
    return match_news_company_ids(news, Tables(spark, data_dir)["companies"])


def export_full_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each tracked company's full price history as quote files, and read the records back."""
    tables = Tables(spark, data_dir)
    snapshot = Snapshot(
        spark, output_path(spark, output_dir, "full_history"), QUOTES_FILE
    )
    snapshot.overwrite(
        build_quote_export(
            tables["tracked_symbols"], get_current_bars(tables["daily_bars"])
        )
    )
    return snapshot.read_cells().select(QUOTES_FILE.line().alias("line_text"))
