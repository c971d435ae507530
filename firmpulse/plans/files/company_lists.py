"""Read company lists from extracts and match the company names in stored news to company IDs."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    size,
    sort_array,
    struct,
    when,
)

from firmpulse.functions.text import is_usable, scrub
from firmpulse.plans.files.records import find_incomplete_files, parse_records
from firmpulse.sources.csv_files import COMPANY_LIST

log = logging.getLogger(__name__)


def extract_companies(lines: DataFrame) -> DataFrame:
    """Return the companies from every file with a name and an ID column, flagging the names valid for lookup.

    Other files are skipped and their count is logged; use :func:`find_incomplete_files` to list them all.
    """
    skipped_files = find_incomplete_files(lines, COMPANY_LIST)
    n_skipped, example = skipped_files.agg(
        count("*"), F.min(struct("file_name", "missing_columns"))
    ).first()
    if n_skipped:
        log.warning(
            "Skipped %d files that are no company list; for example, %s lacks %s",
            n_skipped,
            *example
        )
    return parse_records(lines, COMPANY_LIST, complete_files_only=True).select(
        "file_name",
        col("Company_Name").alias("company_name"),
        col("Company_ID").alias("company_id"),
        is_usable("Company_Name").alias("is_valid"),
    )


def match_news_company_ids(news: DataFrame, companies: DataFrame) -> DataFrame:
    """For each company name in the news, return the IDs of the companies whose sanitized name matches it."""
    news_by_name = news.filter(is_usable("Company_Name")).groupBy(
        col("Company_Name").alias("news_name")
    )
    ids_by_name = (
        companies.filter(col("company_id") != "")
        .groupBy(scrub("company_name").alias("news_name"))
        .agg(sort_array(collect_set("company_id")).alias("company_ids"))
        .filter(is_usable("news_name"))
    )
    n_ids = size("company_ids")
    return (
        news_by_name.agg(count("*").alias("n_records"))
        .join(ids_by_name, "news_name", "left")
        .withColumn("company_ids", coalesce("company_ids", array()))
        .withColumn(
            "status",
            when(n_ids == 0, "unmatched")
            .when(n_ids == 1, "matched")
            .otherwise("ambiguous"),
        )
    )
