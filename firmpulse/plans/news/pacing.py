"""Polling intervals for company news, given that each fetch returns only one page of the newest articles."""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    floor,
    least,
    lit,
    sort_array,
    struct,
    transform,
)

from firmpulse.functions.dates import seconds_between
from firmpulse.functions.text import is_usable
from firmpulse.operators.joins import join_materialized
from firmpulse.operators.ordering import add_row_position
from firmpulse.plans.news.mentions import find_mentions
from firmpulse.plans.news.search import NewsSearch
from firmpulse.sources.scratch import materialize

BLOCK_ROWS = 2**16


def compute_refresh_intervals(
    aliases: DataFrame, eligible_articles: DataFrame, search: NewsSearch
) -> DataFrame:
    """Compute the shortest time in which each company's first page was fully replaced, capped at the lookback period.

    ``n_never_shown`` counts the late-arriving articles, ingested when a full page of newer ones already existed.
    """
    timestamped = eligible_articles.withColumn(
        "at", coalesce("published_at", col("pub_date").cast("timestamp_ntz"))
    )
    mentions = materialize(find_mentions(aliases, timestamped, ["at", "ingested_at"]))
    counts = materialize(
        mentions.groupBy("company_name").agg(count("*").alias("n_articles"))
    )
    multi_page_companies = counts.filter(col("n_articles") > search.page_size).select(
        "company_name"
    )
    multi_page_mentions = materialize(
        join_materialized(mentions, multi_page_companies, ["company_name"])
    )
    return (
        aliases.filter(is_usable("company_name"))
        .select("company_name")
        .distinct()
        .join(counts, "company_name", "left")
        .join(
            _compute_shortest_spans(multi_page_mentions, search.page_size),
            "company_name",
            "left",
        )
        .join(
            count_missed_articles(multi_page_mentions, search.page_size),
            "company_name",
            "left",
        )
        .fillna(0)
        .select(
            "company_name",
            "n_articles",
            least(floor("span.seconds"), lit(search.days * 24 * 3600))
            .cast("bigint")
            .alias("interval_seconds"),
            col("span.at").alias("busiest_from"),
            "n_never_shown",
        )
    )


def _compute_shortest_spans(mentions: DataFrame, page_size: int) -> DataFrame:
    """Compute each company's shortest time ``span`` between an article and the one ``page_size`` positions later."""
    numbered = materialize(
        add_row_position(mentions, ["company_name"], ["at", "article_id"])
    )
    shifted = numbered.select("company_name", col("position") - page_size, "at").toDF(
        "company_name", "position", "end"
    )
    span = struct(seconds_between("at", "end").alias("seconds"), "at")
    return (
        numbered.join(shifted, ["company_name", "position"])
        .groupBy("company_name")
        .agg(F.min(span).alias("span"))
    )


def count_missed_articles(
    mentions: DataFrame, page_size: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Count each company's rows for which at least ``page_size`` others have a later ``at`` and no later ``ingested_at``.

    A scan from newest to oldest only needs the ``page_size`` earliest arrival times seen so far. Each company's rows
    are therefore split into blocks, which are seeded with that state from the newer blocks and scanned in parallel.
    """

    def add_newer_arrivals(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        newer_arrivals = [np.zeros(0, np.int64)]
        for block_arrivals in blocks["earliest"]:
            newer_arrivals.append(
                np.sort(
                    np.append(newer_arrivals[-1], block_arrivals.values.to_numpy())
                )[:page_size]
            )
        return blocks.drop_columns("earliest").append_column(
            "newer", pa.array(newer_arrivals[:-1], pa.list_(pa.int64()))
        )

    def count_missed_in_block(newer_arrivals: list[int], rows: list[dict]) -> int:
        max_heap = sorted(-arrival for arrival in newer_arrivals)
        n_missed = 0
        for row in rows:
            n_missed += row["n"] * (
                len(max_heap) == page_size and -max_heap[0] <= row["arrival"]
            )
            for _ in range(min(row["n"], page_size)):
                (heapq.heappush if len(max_heap) < page_size else heapq.heappushpop)(
                    max_heap, -row["arrival"]
                )
        return n_missed

    def count_missed_in_batch(
        arrivals_batch: pa.Array, rows_batch: pa.Array
    ) -> pa.Array:
        return pa.array(
            (
                count_missed_in_block(arrivals.as_py(), rows.as_py())
                for arrivals, rows in zip(arrivals_batch, rows_batch)
            ),
            pa.int64(),
        )

    # Rows with the same `at` must not displace each other, so sort later arrivals first and aggregate equal ones.
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    arrival_micros = (
        (seconds_between(epoch, "ingested_at") * 10**6).cast("bigint").alias("arrival")
    )
    arrival_counts = mentions.groupBy("company_name", "at", arrival_micros).agg(
        count("*").alias("n")
    )
    blocks = materialize(
        add_row_position(
            arrival_counts, ["company_name"], [desc("at"), desc("arrival")]
        )
        .groupBy("company_name", floor(col("position") / block_rows).alias("block"))
        .agg(
            sort_array(collect_list(struct("position", "arrival", "n"))).alias(
                "moments"
            )
        )
    )
    earliest_counts = F.slice(
        sort_array(transform("moments", lambda x: x.dropFields("position"))),
        1,
        page_size,
    )
    repeated_arrivals = transform(
        earliest_counts,
        lambda x: array_repeat(x.arrival, least(x.n, lit(page_size)).cast("int")),
    )
    earliest_arrivals = blocks.select(
        "company_name",
        "block",
        F.slice(flatten(repeated_arrivals), 1, page_size).alias("earliest"),
    )
    schema = "company_name string, block long, newer array<long>"
    seeded_blocks = blocks.join(
        earliest_arrivals.groupBy("company_name").applyInArrow(
            add_newer_arrivals, schema
        ),
        ["company_name", "block"],
    )
    seeded_blocks = seeded_blocks.withColumn(
        "n_hidden", arrow_udf(count_missed_in_batch, "long")("newer", "moments")
    )
    return seeded_blocks.groupBy("company_name").agg(
        F.sum("n_hidden").alias("n_never_shown")
    )
