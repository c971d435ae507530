"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``.

Ids, request keys, fetch and ingestion times, and a bar's symbol and date are never null, and rows
that share an id are exact duplicates. Nothing else is assumed: any other column is nullable and any
row may be duplicated. Timestamps are in UTC and stored without a time zone.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from firmpulse.sources.csv_files import (
    ALIAS_LIST,
    BLACKLIST,
    COMPANY_LIST,
    SYMBOLS_FILE,
    read_csv,
)
from firmpulse.sources.filesystem import Location

RESPONSE_SCHEMA = "response_id bigint, request_key string, fetched_at timestamp_ntz, payload string, fetch_error string"
_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "companies": "company_id string, company_name string",
    "company_aliases": (
        "company_name string, alternative_company_name_1 string, alternative_company_name_2 string"
    ),
    "source_blacklist": "source_uri string",
    "tracked_symbols": """
        company_id string, company_name string,
        stock_name string, stock_symbol string, stock_region string, stock_currency string""",
    "symbol_responses": RESPONSE_SCHEMA,
    "quote_responses": RESPONSE_SCHEMA,
    "news_responses": RESPONSE_SCHEMA,
    "articles": """
        article_id bigint, source_uri string, url string, title string, body string,
        lang string, data_type string,
        pub_date date, published_at timestamp_ntz, ingested_at timestamp_ntz,
        image string, sentiment decimal(4,3), shares string, wgt int, categories array<string>,
        is_duplicate boolean, has_duplicate boolean, has_event boolean,
        original_article_id bigint, rank_percentile int,
        source_info struct<
            title: string,
            ranking: struct<importance_rank: int>,
            location: struct<country: struct<label: struct<eng: string>>>>""",
    "daily_bars": """
        bar_id bigint, symbol string, trade_date date,
        adj_close decimal(18,4), volume bigint, fetched_at timestamp_ntz""",
    "extract_lines": _LINE_SCHEMA,
    "quote_file_lines": _LINE_SCHEMA,
    "news_file_lines": _LINE_SCHEMA,
}

LIST_LAYOUTS = {
    "companies": COMPANY_LIST,
    "company_aliases": ALIAS_LIST,
    "source_blacklist": BLACKLIST,
    "tracked_symbols": SYMBOLS_FILE,
}

_BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class Tables:
    """A catalog of the input tables in one directory, e.g. ``Tables(spark, folder)["articles"]``."""

    spark: SparkSession
    folder: str | None = None
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.folder is None:
            raise KeyError(
                f"No input was given for {name}, and no folder of tables to take it from"
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """Return a copy with the table ``name`` overridden by ``df``."""
        return replace(self, overrides={**self.overrides, name: df})

    def with_list_file(self, name: str, path: str | None) -> "Tables":
        """Override the manually maintained list ``name`` with the CSV file at ``path``, if one is given."""
        if path is None:
            return self
        df = read_csv(self.spark, path, LIST_LAYOUTS[name])
        return self.with_table(name, df.toDF(*map(str.lower, df.columns)))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream: existing files first, then new files as they arrive.

        A backlog is processed in micro-batches sized to the cluster, so an interruption loses little work.
        """
        cores = self.spark.sparkContext.defaultParallelism
        path = f"{self.folder}/{name}.parquet"
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE
        )
        if Location(self.spark, path).is_file():
            # The file source accepts a single file only as a glob pattern, and may read it into one partition.
            return reader.parquet(f"{self.folder}/{{{name}.parquet}}").repartition(
                cores
            )
        return reader.parquet(path)
