"""Backfill the price history from legacy quote files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from firmpulse.functions.numbers import PRICE_TYPE
from firmpulse.functions.text import is_usable
from firmpulse.operators.joins import lookup_join
from firmpulse.plans.files.records import parse_records
from firmpulse.plans.history.quotes import QuoteHistory
from firmpulse.sources.csv_files import QUOTES_FILE
from firmpulse.sources.scratch import materialize
from firmpulse.sources.stored_tables import (
    MergeTable,
    month_partition,
    collect_partitions,
)

_ORIGIN = "file"
_BAR_KEY = ["symbol", "trade_date"]


class QuoteBackfill:
    """Daily bars loaded from quote files, plus a ``quarantine`` table for invalid records.

    Bars from files are merged into the history with a null fetch time, so they never overwrite fetched bars.
    Files are tracked by name, which makes loading idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str, history: QuoteHistory):
        self._history = history
        self._days = MergeTable(
            spark,
            f"{path}/days",
            f"""symbol string, trade_date date, price {PRICE_TYPE}, volume bigint,
                file_name string, line_no bigint, n_records bigint""",
            _deduplicate_records,
            receipt_schema="file_name string",
            partition=month_partition("trade_date"),
        )
        quarantine_schema = "file_name string, line_no bigint, line_text string"
        self.quarantine = MergeTable(
            spark, f"{path}/quarantine", quarantine_schema, DataFrame.distinct
        )

    def add_files(self, lines: DataFrame) -> None:
        """Load unprocessed files. Their receipts are committed last, and every earlier step is safe to retry."""
        new_lines = lookup_join(
            lines, self._days.receipts(), ["file_name"], "left_anti"
        )
        records = materialize(
            parse_records(new_lines, QUOTES_FILE, keep=["line_no", "line_text"])
        )
        if records.isEmpty():
            return
        is_valid = (
            is_usable("Stock_Symbol") & isnotnull("Date") & isnotnull("Stock_price")
        )
        self.quarantine.merge(records.filter(~is_valid), "files")

        valid_records = records.filter(is_valid).select(
            col("Stock_Symbol").alias("symbol"),
            col("Date").alias("trade_date"),
            F.abs("Stock_price").alias("price"),
            col("Volume").alias("volume"),
            "file_name",
            "line_no",
            lit(1).alias("n_records"),
        )
        # A bar's record count grows with each load that includes it, so the count serves as a version number.
        months = collect_partitions(valid_records, month_partition("trade_date"))
        versions = _deduplicate_records(
            valid_records.unionByName(self._days.read(partitions=months))
        ).withColumns(
            {
                "fetched_at": lit(None).cast("timestamp_ntz"),
                "origin": lit(_ORIGIN),
                "origin_id": col("n_records"),
            }
        )
        self._history.merge(versions, "files")
        self._days.merge(
            valid_records, "files", receipts=records.select("file_name").distinct()
        )

    def added_days(self) -> DataFrame:
        """Return the history bars that come only from files, with each bar's source file and record count."""
        backfilled = (
            self._history.read()
            .filter(col("origin") == _ORIGIN)
            .select(*_BAR_KEY, "price", "volume")
        )
        return backfilled.join(
            self._days.read().select(*_BAR_KEY, "file_name", "n_records"), _BAR_KEY
        )


def _deduplicate_records(days: DataFrame) -> DataFrame:
    last = F.max(struct("file_name", "line_no", "price", "volume")).alias("last")
    return (
        days.groupBy(_BAR_KEY)
        .agg(last, F.sum("n_records").alias("n_records"))
        .select(*_BAR_KEY, "last.*", "n_records")
    )
