"""Symbols, quotes and news datasets. Each joins a manually maintained reference list to the latest response per key."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit

from firmpulse.functions.text import is_usable
from firmpulse.operators.joins import join_materialized
from firmpulse.operators.partitions import ensure_parallelism
from firmpulse.plans.ingest.news import news_columns, read_articles
from firmpulse.plans.ingest.quotes import quote_columns, read_series
from firmpulse.plans.ingest.responses import (
    flatten,
    get_latest_responses,
    get_request_keys,
)
from firmpulse.plans.ingest.symbols import read_matches, symbol_columns
from firmpulse.sources.csv_files import NEWS_FILE, QUOTES_FILE, SYMBOLS_FILE, CsvLayout
from firmpulse.sources.scratch import materialize


class IngestResult(NamedTuple):
    """A dataset's ``rows`` and a ``report`` with the status and row count per request key."""

    rows: DataFrame
    report: DataFrame


@dataclass(frozen=True)
class Dataset:
    name: str
    list_table: str
    key: str
    response_table: str
    read: Callable[[DataFrame], DataFrame]
    columns: Callable[[], list[Column]]
    file_name: str
    file_layout: CsvLayout

    def with_options(self, **options: object) -> "Dataset":
        """Return a copy with the given reader options: ``min_score`` for symbols, ``strict`` for quotes."""
        return replace(self, read=partial(self.read, **options))

    def _readings(self, reference_list: DataFrame, responses: DataFrame) -> DataFrame:
        """Parse the latest response per key. A key with no response has a null payload and is marked as failed."""
        # Both sides are already partitioned by key; a broadcast join would reduce parsing parallelism.
        latest_responses = get_latest_responses(responses).hint("merge")
        return self.read(
            get_request_keys(reference_list, self.key).join(
                latest_responses, "request_key", "left"
            )
        )

    def status(self, reference_list: DataFrame, responses: DataFrame) -> DataFrame:
        """Return the status and row count of the latest response for each key in the reference list."""
        return self._readings(reference_list, responses).select(
            "request_key", "status", "n_rows"
        )

    def build(self, reference_list: DataFrame, responses: DataFrame) -> IngestResult:
        """Join each reference row to all rows of its key's latest response, parsing each response only once."""
        n_rows = (col("n_entries") * coalesce(array_size("rows"), lit(0))).alias(
            "n_rows"
        )
        parsed = materialize(
            self._readings(reference_list, responses).select(
                "request_key", "status", n_rows, "rows"
            )
        )
        valid_entries = ensure_parallelism(
            reference_list.filter(is_usable(self.key))
        ).withColumn("request_key", col(self.key))
        rows = flatten(
            join_materialized(
                valid_entries, parsed.select("request_key", "rows"), ["request_key"]
            )
        )
        return IngestResult(rows.select(self.columns()), parsed.drop("rows"))


SYMBOLS = Dataset(
    name="symbols",
    list_table="companies",
    key="company_name",
    response_table="symbol_responses",
    read=read_matches,
    columns=symbol_columns,
    file_name="stock_symbols",
    file_layout=SYMBOLS_FILE,
)
QUOTES = Dataset(
    name="quotes",
    list_table="tracked_symbols",
    key="stock_symbol",
    response_table="quote_responses",
    read=read_series,
    columns=quote_columns,
    file_name="stock_quotes",
    file_layout=QUOTES_FILE,
)
NEWS = Dataset(
    name="news",
    list_table="company_aliases",
    key="company_name",
    response_table="news_responses",
    read=read_articles,
    columns=news_columns,
    file_name="company_news",
    file_layout=NEWS_FILE,
)
DATASETS = {dataset.name: dataset for dataset in (SYMBOLS, QUOTES, NEWS)}
