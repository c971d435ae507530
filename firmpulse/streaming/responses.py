"""Streaming jobs over provider responses.

Late responses must never be dropped, so these jobs set no watermark. Jobs that deduplicate repeated
deliveries keep the keys in the state store.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from firmpulse.functions.dates import floor_to_hours
from firmpulse.functions.numbers import PRICE_TYPE
from firmpulse.functions.text import is_usable
from firmpulse.operators.joins import join_materialized
from firmpulse.operators.ranking import latest
from firmpulse.plans.ingest.news import ARTICLE_SEARCH, extract_raw_articles
from firmpulse.plans.ingest.quotes import DAILY_SERIES, explode_bars, read_series
from firmpulse.plans.ingest.responses import (
    FAILED,
    MALFORMED,
    RESPONSE_ORDER,
    flatten,
    parse_payloads,
)
from firmpulse.plans.ingest.symbols import SYMBOL_SEARCH, read_matches, symbol_columns
from firmpulse.plans.news.search import exclude_blacklisted
from firmpulse.sources.csv_files import SYMBOLS_FILE
from firmpulse.sources.scratch import materialize
from firmpulse.sources.stored_tables import (
    UpsertTable,
    LoadLog,
    MergeTable,
    month_partition,
)
from firmpulse.sources.tables import RESPONSE_SCHEMA
from firmpulse.streaming.deliveries import first_deliveries
from firmpulse.streaming.job import StreamJob, file_sink, table_sink

PAYLOAD_SCHEMAS = {
    "symbols": SYMBOL_SEARCH,
    "quotes": DAILY_SERIES,
    "news": ARTICLE_SEARCH,
}

# An hour is an outage if it meets the minimum sample size and too many responses failed or were refused.
OUTAGE_MIN_RESPONSES = 5
OUTAGE_FAILURE_RATIO = 0.25


def build_symbol_stream(
    responses: DataFrame, companies: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that appends each accepted match once per company row with the requested name."""
    valid_companies = companies.filter(is_usable("company_name")).withColumn(
        "request_key", col("company_name")
    )
    valid_companies = materialize(valid_companies)
    schema = "response_id bigint, match_no int, " + ", ".join(
        f"{name} string" for name in SYMBOLS_FILE.columns
    )
    matches_table = LoadLog(responses.sparkSession, f"{output_dir}/matches", schema)

    def append_matches(batch_df: DataFrame, load_id: str) -> None:
        joined_df = join_materialized(batch_df, valid_companies, ["request_key"])
        matches_table.append(
            joined_df.select("response_id", "match_no", *symbol_columns()), load_id
        )

    matches = first_deliveries(
        flatten(read_matches(responses)), ["response_id", "match_no"]
    )
    return StreamJob(
        output_dir,
        {"matches": table_sink(matches, matches_table, append_matches)},
        matches_table.read,
    )


def build_article_stream(
    responses: DataFrame, blacklist: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that appends articles from non-blacklisted sources, deduplicated by company and URL."""
    raw_articles = extract_raw_articles(responses).filter(col("url") != "")
    allowed_articles = exclude_blacklisted(raw_articles, blacklist).select(
        "company_name", "url", "response_id", "title"
    )
    writer = file_sink(
        first_deliveries(allowed_articles, ["company_name", "url"]),
        f"{output_dir}/articles",
    )
    reader = responses.sparkSession.read.schema(allowed_articles.schema)
    return StreamJob(
        output_dir,
        {"articles": writer},
        lambda: reader.parquet(f"{output_dir}/articles"),
    )


def get_quote_quarantine_table(spark: SparkSession, output_dir: str) -> MergeTable:
    """Return the table of failed and malformed responses quarantined by :func:`build_quote_upsert_stream`."""
    return MergeTable(
        spark,
        f"{output_dir}/quarantine",
        f"{RESPONSE_SCHEMA}, status string",
        DataFrame.distinct,
    )


def build_quote_upsert_stream(responses: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that upserts each symbol's daily quote from the latest response, regardless of arrival order.

    For a malformed response, the days before the first invalid entry are still loaded.
    """
    spark = responses.sparkSession
    quarantine_table = get_quote_quarantine_table(spark, output_dir)
    quotes_table = MergeTable(
        spark,
        f"{output_dir}/quotes",
        f"""symbol string, trade_date date, price {PRICE_TYPE}, volume bigint,
            response_id bigint, fetched_at timestamp_ntz""",
        partial(latest, keys=["symbol", "trade_date"], order=RESPONSE_ORDER),
        partition=month_partition("trade_date"),
    )
    is_invalid = col("status").isin(FAILED, MALFORMED)

    def upsert_quotes(batch_df: DataFrame, load_id: str) -> None:
        quarantine_table.merge(batch_df.filter(is_invalid).drop("rows"), load_id)
        quotes_table.merge(explode_bars(batch_df), load_id)

    parsed_df = read_series(responses.withColumn("raw", col("payload")))
    writer = table_sink(
        parsed_df.withColumn("payload", when(is_invalid, col("raw"))).drop("raw"),
        quotes_table,
        upsert_quotes,
    )
    return StreamJob(
        output_dir, {"quotes": writer}, lambda: quotes_table.read().drop("fetched_at")
    )


def build_fetch_health_stream(
    responses_by_kind: Mapping[str, DataFrame], output_dir: str
) -> StreamJob:
    """Build a job that counts total, failed and refused (message-only) responses per kind and hour."""

    def classify_responses(kind: str) -> DataFrame:
        return parse_payloads(responses_by_kind[kind], PAYLOAD_SCHEMAS[kind]).select(
            lit(kind).alias("kind"),
            "response_id",
            floor_to_hours("fetched_at").alias("hour_start"),
            (~col("is_object")).alias("is_failed"),
            (col("is_object") & isnull("content")).alias("is_refused"),
        )

    failure_ratio = (col("n_failed") + col("n_refused")) / col("n_responses")
    hourly_stats = (
        first_deliveries(
            reduce(DataFrame.unionByName, map(classify_responses, responses_by_kind)),
            ["kind", "response_id"],
        )
        .groupBy("kind", "hour_start")
        .agg(
            count("*").alias("n_responses"),
            count_if("is_failed").alias("n_failed"),
            count_if("is_refused").alias("n_refused"),
        )
        .withColumn(
            "is_outage",
            (col("n_responses") >= OUTAGE_MIN_RESPONSES)
            & (failure_ratio > OUTAGE_FAILURE_RATIO),
        )
    )
    table = UpsertTable(
        hourly_stats.sparkSession,
        f"{output_dir}/hours",
        hourly_stats.schema.toDDL(),
        key=["kind", "hour_start"],
    )
    return StreamJob(
        output_dir, {"hours": table_sink(hourly_stats, table, table.upsert)}, table.read
    )
