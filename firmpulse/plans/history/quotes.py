"""Price history tables: one with every fetched version of each daily bar, and one with the current version."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from firmpulse.functions.numbers import PRICE_TYPE
from firmpulse.operators.ranking import latest
from firmpulse.plans.history.loads import Load
from firmpulse.plans.ingest.quotes import explode_bars, read_series
from firmpulse.plans.ingest.responses import deduplicate_responses
from firmpulse.plans.prices.bars import bar_versions
from firmpulse.sources.scratch import materialize
from firmpulse.sources.stored_tables import (
    AppendTable,
    MergeTable,
    Step,
    month_partition,
)


def _extract_bars(responses: DataFrame) -> DataFrame:
    return explode_bars(read_series(deduplicate_responses(responses)))


class QuoteLoads(AppendTable):
    """Append-only table with one bar per response and trade date, partitioned by fetch date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"""
            response_id bigint, trade_date date, symbol string, fetched_at timestamp_ntz,
            price {PRICE_TYPE}, volume bigint, load_date date"""
        super().__init__(
            spark,
            path,
            schema,
            key=["response_id", "trade_date"],
            partition="load_date",
        )

    def add_responses(self, load: Load) -> None:
        """Append the bars from one day's responses, skipping those already stored."""
        self.append(
            self.without_stored(_extract_bars(load.rows), [load.start]).withColumn(
                "load_date", lit(load.start)
            )
        )


class QuoteHistory(MergeTable):
    """The most recently fetched bar for each symbol and trade date, partitioned by month.

    Ties on fetch time are broken by origin (responses take precedence over the stored history), then
    by highest id, so merges are idempotent and order-independent. A checksum of each fetch date's
    input is recorded so that previously merged input is skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"""
            symbol string, trade_date date, price {PRICE_TYPE}, volume bigint,
            fetched_at timestamp_ntz, origin string, origin_id bigint"""
        keep_latest = partial(
            latest,
            keys=["symbol", "trade_date"],
            order=["fetched_at", "origin", "origin_id"],
        )
        receipt_schema = (
            "origin string, fetched_on date, n_rows bigint, checksum decimal(38,0)"
        )
        super().__init__(
            spark,
            path,
            schema,
            keep_latest,
            receipt_schema,
            partition=month_partition("trade_date"),
        )

    def add_bars(self, daily_bars: DataFrame) -> None:
        self._merge_unseen(daily_bars, "history", "bar_id", bar_versions, "history")

    def add_responses(self, load: Load) -> None:
        self._merge_unseen(
            load.rows, "response", "response_id", _extract_bars, load.start.isoformat()
        )

    def _merge_unseen(
        self,
        df: DataFrame,
        origin: str,
        id_column: str,
        to_versions: Step,
        load_id: str,
    ) -> None:
        fetched_on = col("fetched_at").cast("date")
        checksums = df.groupBy(
            lit(origin).alias("origin"), fetched_on.alias("fetched_on")
        ).agg(
            count("*").alias("n_rows"),
            F.sum(xxhash64(id_column).cast("decimal(28,0)")).alias("checksum"),
        )
        new_receipts = materialize(
            checksums.join(self.receipts(), checksums.columns, "left_anti")
        )
        if pending_dates := [row.fetched_on for row in new_receipts.collect()]:
            versions = to_versions(
                df.filter(fetched_on.isin(pending_dates))
            ).withColumnRenamed(id_column, "origin_id")
            self.merge(
                versions.withColumn("origin", lit(origin)), load_id, new_receipts
            )
