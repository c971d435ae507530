"""Ingestion jobs that run against a directory of tables.

Jobs that write output take an ``output_dir``, which defaults to scratch space. Arguments ending in
``_csv`` name a manually maintained CSV file that overrides the corresponding reference table.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmpulse.plans.ingest import audit, backlog, quotes, requests, symbols
from firmpulse.plans.ingest.datasets import DATASETS, NEWS, QUOTES, SYMBOLS
from firmpulse.plans.ingest.lake_files import LakeFiles
from firmpulse.plans.ingest.refresh import RefreshRun, new_run_id
from firmpulse.plans.news.search import DEFAULT_AS_OF, DEFAULT_SEARCH, NewsSearch
from firmpulse.plans.prices.adjustments import detect_rescaled_symbols
from firmpulse.plans.prices.bars import priced_bars
from firmpulse.sources.scratch import materialize, output_path, scratch_path
from firmpulse.sources.stored_tables import AppendTable
from firmpulse.sources.tables import Tables


def resolve_symbols(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies_csv: str | None = None,
) -> DataFrame:
    """Publish the symbols file: every stock whose match score for a company exceeds the threshold."""
    tables = Tables(spark, data_dir).with_list_file("companies", companies_csv)
    run = RefreshRun(spark, output_dir or scratch_path(spark))
    return run.refresh(SYMBOLS, tables["companies"], tables["symbol_responses"])


def refresh_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    symbols_csv: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the quotes file: daily adjusted price and volume for each tracked stock."""
    tables = Tables(spark, data_dir).with_list_file("tracked_symbols", symbols_csv)
    run = RefreshRun(spark, output_dir or scratch_path(spark))
    return run.refresh(
        QUOTES.with_options(strict=strict),
        tables["tracked_symbols"],
        tables["quote_responses"],
    )


def refresh_news(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    aliases_csv: str | None = None,
) -> DataFrame:
    """Publish the news file: the articles that the provider returned for each company."""
    tables = Tables(spark, data_dir).with_list_file("company_aliases", aliases_csv)
    run = RefreshRun(spark, output_dir or scratch_path(spark))
    return run.refresh(NEWS, tables["company_aliases"], tables["news_responses"])


def quotes_from_company_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve company names to symbols, then publish those symbols and their quotes in a single run."""
    tables = Tables(spark, data_dir)
    run = RefreshRun(spark, output_dir or scratch_path(spark))
    resolved = run.refresh(SYMBOLS, tables["companies"], tables["symbol_responses"])
    return run.refresh(QUOTES, materialize(resolved), tables["quote_responses"])


def refresh_all_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    datasets: Sequence[str] = tuple(DATASETS),
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the symbols, quotes and news files, and return the key and row counts for each.

    Rerunning with the same ``run_id`` skips the datasets that the run has already published.
    """
    run = RefreshRun(
        spark,
        output_dir or scratch_path(spark),
        run_id or new_run_id(),
        file_names or {},
    )
    return run.refresh_all(
        Tables(spark, data_dir), [DATASETS[name] for name in datasets]
    )


def publish_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_names: Mapping[str, str] | None = None,
    baseline_before: date | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the three snapshots under fixed file names and return the added or removed records.

    A baseline is first published from the responses fetched before ``baseline_before``. If that is ``None``,
    changes are computed against the current file contents.
    """
    tables = Tables(spark, data_dir)
    lake = LakeFiles(spark, output_dir or scratch_path(spark), file_names or {})
    if baseline_before:
        table_names = (dataset.response_table for dataset in DATASETS.values())
        is_baseline = col("fetched_at").cast("date") < baseline_before
        lake.publish(
            Tables(
                spark,
                data_dir,
                {name: tables[name].filter(is_baseline) for name in table_names},
            )
        )
    return lake.publish_changes(tables)


def symbol_requests(
    spark: SparkSession, data_dir: str, endpoint: str = requests.QUOTE_ENDPOINT
) -> DataFrame:
    """Build one symbol-search request per company name, with the name URL-encoded."""
    return requests.build_symbol_requests(
        Tables(spark, data_dir)["companies"], endpoint
    )


def quote_requests(
    spark: SparkSession,
    data_dir: str,
    endpoint: str = requests.QUOTE_ENDPOINT,
    size: str = "compact",
) -> DataFrame:
    """Build one daily-series request per tracked symbol, deduplicated across companies."""
    return requests.build_quote_requests(
        Tables(spark, data_dir)["tracked_symbols"], endpoint, size
    )


def news_requests(
    spark: SparkSession, data_dir: str, search: NewsSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Build one article-search request per company, with its names, the date range and the source blacklist."""
    tables = Tables(spark, data_dir)
    return requests.build_news_requests(
        tables["company_aliases"], tables["source_blacklist"], search
    )


def symbol_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each company's symbol search: failed, malformed, empty or ok."""
    tables = Tables(spark, data_dir)
    return SYMBOLS.status(tables["companies"], tables["symbol_responses"])


def quote_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each tracked symbol's daily series: failed, malformed, empty or ok."""
    tables = Tables(spark, data_dir)
    return QUOTES.status(tables["tracked_symbols"], tables["quote_responses"])


def news_ingest_status(
    spark: SparkSession, data_dir: str, search: NewsSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return the status of each company's news request, flagging full pages that may omit older articles."""
    tables = Tables(spark, data_dir)
    status = NEWS.status(tables["company_aliases"], tables["news_responses"])
    return status.withColumn("page_full", status["n_rows"] >= search.page_size)


def symbol_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every search candidate with its score and verdict, for reviewing the score threshold."""
    return symbols.classify_candidates(Tables(spark, data_dir)["symbol_responses"])


def reconcile_tracked_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile tracked symbols with the latest search, marking each pair confirmed, proposed or unconfirmed."""
    tables = Tables(spark, data_dir)
    return symbols.reconcile(tables["tracked_symbols"], tables["symbol_responses"])


def quote_value_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine missing or unparseable values from all stored daily series."""
    quarantine = AppendTable(
        spark,
        output_path(spark, output_dir, "quote_rejects"),
        "response_id bigint, day_key string, field string, symbol string, reason string, raw_value string",
        key=["response_id", "day_key", "field"],
    )
    quarantine.append(
        quarantine.without_stored(
            quotes.find_rejected_values(Tables(spark, data_dir)["quote_responses"])
        )
    )
    return quarantine.read()


def quote_refetch_backlog(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the symbols to refetch, stalest first, with the minute each is scheduled for under the rate limit."""
    tables = Tables(spark, data_dir)
    return backlog.build_refetch_queue(
        tables["tracked_symbols"], tables["quote_responses"], as_of
    )


def rebased_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the symbols that need a full reload because the provider has rescaled their prices."""
    tables = Tables(spark, data_dir)
    return detect_rescaled_symbols(
        tables["quote_responses"], priced_bars(tables["daily_bars"])
    )


def audit_provider_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider's articles that violate the requested language, date, blacklist or company filters."""
    tables = Tables(spark, data_dir)
    return audit.audit_results(
        tables["company_aliases"], tables["source_blacklist"], tables["news_responses"]
    )
