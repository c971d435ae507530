"""Prioritize the series to refetch within the provider's rate limit."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, floor, isnull, lit, struct

from firmpulse.operators.joins import join_materialized
from firmpulse.operators.ordering import add_row_position
from firmpulse.operators.partitions import ensure_parallelism
from firmpulse.plans.ingest.quotes import DAILY_SERIES
from firmpulse.plans.ingest.responses import (
    RESPONSE_ORDER,
    parse_payloads,
    get_request_keys,
)
from firmpulse.sources.scratch import materialize

REQUESTS_PER_MINUTE = 5


def build_refetch_queue(
    tracked: DataFrame,
    responses: DataFrame,
    as_of: date,
    requests_per_minute: int = REQUESTS_PER_MINUTE,
) -> DataFrame:
    """Return the symbols with no successful response on or after ``as_of``, numbered from the stalest.

    A response is successful if it contains at least one daily bar. ``n_failures`` counts the failed
    responses since the last successful one.
    """
    is_success = coalesce(array_size("content") > 0, lit(False))
    attempts = materialize(
        parse_payloads(ensure_parallelism(responses), DAILY_SERIES)
        .select(
            "request_key",
            struct(*RESPONSE_ORDER).alias("attempt"),
            is_success.alias("is_good"),
        )
        .distinct()
    )
    last_success = (
        attempts.filter("is_good")
        .groupBy("request_key")
        .agg(F.max("attempt").alias("last_good"))
    )
    never_succeeded = isnull("last_good")
    stale_symbols = materialize(
        get_request_keys(tracked, "stock_symbol")
        .join(last_success, "request_key", "left")
        .filter(never_succeeded | (col("last_good.fetched_at").cast("date") < as_of))
    )
    failure_counts = (
        join_materialized(
            attempts.filter(~col("is_good")), stale_symbols, ["request_key"]
        )
        .filter(never_succeeded | (col("attempt") > col("last_good")))
        .groupBy("request_key")
        .count()
    )
    backlog = stale_symbols.join(failure_counts, "request_key", "left").select(
        col("request_key").alias("symbol"),
        col("last_good.fetched_at").alias("last_good_at"),
        coalesce("count", lit(0)).alias("n_failures"),
    )
    queue = add_row_position(backlog, [], ["last_good_at", "symbol"]).withColumnRenamed(
        "position", "queue_no"
    )
    return queue.withColumn(
        "minute_no", floor((col("queue_no") - 1) / requests_per_minute)
    )
