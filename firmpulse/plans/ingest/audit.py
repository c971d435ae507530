"""Validate the news provider's results against the search criteria."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
)

from firmpulse.functions.dates import iso_date
from firmpulse.operators.joins import lookup_join
from firmpulse.plans.ingest.news import extract_raw_articles
from firmpulse.plans.ingest.responses import get_latest_responses, get_request_keys
from firmpulse.plans.news.mentions import TEXT_FIELDS, build_name_index
from firmpulse.plans.news.search import (
    LANGUAGES,
    LOOK_BACK_DAYS,
    get_blacklisted_sources,
)
from firmpulse.sources.scratch import materialize


def audit_results(
    aliases: DataFrame,
    blacklist: DataFrame,
    responses: DataFrame,
    languages: tuple[str, ...] = LANGUAGES,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Count the results that violate each search criterion, per company with results in its latest response."""
    latest_responses = get_latest_responses(responses).join(
        get_request_keys(aliases, "company_name"), "request_key", "left_semi"
    )
    age_days = datediff(col("fetched_at").cast("date"), iso_date("date"))
    results = materialize(
        extract_raw_articles(latest_responses).select(
            col("company_name").alias("asked_for"),
            "result_no",
            *TEXT_FIELDS,
            "source_uri",
            col("lang").isin(*languages).alias("in_language"),
            age_days.between(0, look_back_days).alias("in_span"),
        )
    )
    mention_counts = (
        build_name_index(aliases)
        .find(results, TEXT_FIELDS, keep=["asked_for", "result_no"])
        .filter(col("company_name") == col("asked_for"))
        .groupBy("asked_for")
        .agg(count_distinct("result_no").alias("n_mentioned"))
    )
    blacklisted = (
        get_blacklisted_sources(blacklist)
        .distinct()
        .withColumn("is_blocked", lit(True))
    )
    n_results = count("*")
    violation_counts = (
        lookup_join(results.drop(*TEXT_FIELDS), blacklisted, ["source_uri"], "left")
        .groupBy("asked_for")
        .agg(
            n_results.alias("n_results"),
            (n_results - count_if("in_language")).alias("n_wrong_language"),
            (n_results - count_if("in_span")).alias("n_out_of_span"),
            count("is_blocked").alias("n_blacklisted"),
        )
    )
    return (
        violation_counts.join(mention_counts, "asked_for", "left")
        .withColumn("n_unmentioned", col("n_results") - coalesce("n_mentioned", lit(0)))
        .withColumnRenamed("asked_for", "company_name")
        .drop("n_mentioned")
    )
