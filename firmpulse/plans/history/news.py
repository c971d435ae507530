"""The news archive, which retains articles beyond the provider's 30-day window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, struct, when

from firmpulse.functions.numbers import finite_number
from firmpulse.functions.text import is_usable
from firmpulse.operators.joins import lookup_join
from firmpulse.plans.history.loads import Load
from firmpulse.plans.ingest.news import extract_raw_articles
from firmpulse.plans.ingest.responses import deduplicate_responses
from firmpulse.plans.news.search import get_blacklisted_sources
from firmpulse.sources.scratch import materialize
from firmpulse.sources.stored_tables import (
    UpsertTable,
    MergeTable,
    hash_partition,
    collect_partitions,
)

_ARTICLE_KEY = ["company_name", "url"]
_OUTPUT_COLUMNS = [*_ARTICLE_KEY, "source_uri", "last_seen", "title"]


class NewsArchive(MergeTable):
    """One row per company and URL, with first and last seen times, an observation count and the latest attributes.

    Each load records the ids of the responses it processed, so no response is counted twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = """
            company_name string, url string, first_seen timestamp_ntz, last_seen timestamp_ntz, n_loads bigint,
            title string, sentiment double, shares string, source_uri string, last_response_id bigint"""
        self._bucket = hash_partition("company_name")
        super().__init__(
            spark,
            path,
            schema,
            _merge_observations,
            "response_id bigint",
            partition=self._bucket,
        )
        self.removals = UpsertTable(
            spark,
            f"{path}_removals",
            "company_name string, url string, source_uri string, last_seen timestamp_ntz, title string, status string",
            _ARTICLE_KEY,
        )

    def add_responses(self, load: Load) -> None:
        new_responses = deduplicate_responses(load.rows).join(
            self.receipts(), "response_id", "left_anti"
        )
        self.merge(
            _extract_observations(new_responses),
            load.start.isoformat(),
            receipts=new_responses,
        )

    def prune(self, aliases: DataFrame, blacklist: DataFrame) -> None:
        """Move rows of untracked companies and blacklisted sources to ``removals``, with the reason as ``status``.

        The removal log is written first, so an interruption loses no data. Only affected buckets are rewritten.
        """
        tracked = aliases.filter(is_usable("company_name")).select(
            "company_name", lit(True).alias("is_listed")
        )
        blacklisted = get_blacklisted_sources(blacklist).withColumn(
            "is_blocked", lit(True)
        )
        flagged = lookup_join(
            self.read(), tracked.distinct(), ["company_name"], "left", costly=True
        )
        flagged = lookup_join(
            flagged, blacklisted.distinct(), ["source_uri"], "left", costly=True
        )
        status = when(isnull("is_listed"), "untracked").when(
            col("is_blocked"), "blacklisted"
        )
        removed = materialize(
            flagged.select(*_OUTPUT_COLUMNS, status.alias("status")).dropna(
                subset="status"
            )
        )
        if buckets := collect_partitions(removed, self._bucket):
            self.removals.upsert(removed, "pruned")
            self.retain(lambda df: df.join(removed, _ARTICLE_KEY, "left_anti"), buckets)

    def with_removed(self) -> DataFrame:
        """Return every article ever archived, with ``status`` set to ``kept`` or the removal reason."""
        retained = self.read().select(*_OUTPUT_COLUMNS, lit("kept").alias("status"))
        return retained.unionByName(
            self.removals.read().join(retained, _ARTICLE_KEY, "left_anti")
        )


def _extract_observations(responses: DataFrame) -> DataFrame:
    """Return one observation per response and URL, taken from the first result with that URL."""
    sentiment = when(col("sentiment_is_number"), finite_number("sentiment")).alias(
        "sentiment"
    )
    return (
        extract_raw_articles(responses)
        .filter(col("url") != "")
        .groupBy(*_ARTICLE_KEY, "response_id", "fetched_at")
        .agg(
            min_by(
                struct("title", sentiment, "shares", "source_uri"), "result_no"
            ).alias("first")
        )
        .select(
            *_ARTICLE_KEY,
            col("fetched_at").alias("first_seen"),
            col("fetched_at").alias("last_seen"),
            lit(1).alias("n_loads"),
            "first.*",
            col("response_id").alias("last_response_id"),
        )
    )


def _merge_observations(sightings: DataFrame) -> DataFrame:
    latest = F.max(
        struct(
            "last_seen",
            "last_response_id",
            "title",
            "sentiment",
            "shares",
            "source_uri",
        )
    )
    return (
        sightings.groupBy(_ARTICLE_KEY)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.sum("n_loads").alias("n_loads"),
            latest.alias("last"),
        )
        .select(*_ARTICLE_KEY, "first_seen", "n_loads", "last.*")
    )
