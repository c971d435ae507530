"""Social share counts for articles. ``shares`` is a JSON object mapping each social network to its count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    desc,
    lit,
    map_entries,
    struct,
    to_json,
    transform,
)

from firmpulse.functions.arrays import deduplicate_by_key
from firmpulse.functions.json_text import (
    wrap_in_envelope,
    parse_envelope,
    extract_valid_document,
)
from firmpulse.functions.numbers import whole_number
from firmpulse.operators.partitions import evaluate_once
from firmpulse.operators.ranking import top_k
from firmpulse.plans.news.mentions import find_mentions


def with_share_totals(articles: DataFrame) -> DataFrame:
    """Add ``total_shares`` and ``top_network``, ignoring entries whose value is not a whole number."""

    def parse_share_count(entry: Column) -> Column:
        # Serialize to JSON to distinguish the number 3 from the string "3".
        count = whole_number(to_json(entry["value"]))
        return struct((-count).alias("negated"), entry["key"].alias("network"))

    with_envelope = evaluate_once(
        articles,
        "_opened",
        parse_envelope(wrap_in_envelope(col("shares")), "map<string, variant>"),
    )
    entries = map_entries(extract_valid_document(col("_opened")))
    parsed = evaluate_once(
        with_envelope, "_tallies", transform(entries, parse_share_count)
    ).drop("_opened")
    share_counts = F.filter(
        deduplicate_by_key(col("_tallies"), "network"),
        lambda entry: entry["negated"].isNotNull(),
    )
    total = aggregate(
        share_counts, lit(0).cast("bigint"), lambda acc, entry: acc - entry["negated"]
    )
    return parsed.withColumns(
        {"total_shares": total, "top_network": array_min(share_counts)["network"]}
    ).drop("_tallies")


def get_most_shared_articles(
    aliases: DataFrame, articles: DataFrame, per_company: int = 10
) -> DataFrame:
    """Return each company's top articles by total shares across all networks."""
    mentions = find_mentions(
        aliases, articles.filter(col("shares").contains(":")), ["title", "shares"]
    )
    shared_articles = with_share_totals(mentions).filter(col("total_shares") > 0)
    ranked = top_k(
        shared_articles,
        ["company_name"],
        [desc("total_shares"), "article_id"],
        per_company,
    )
    return ranked.select(
        "company_name", "rank_no", "article_id", "title", "total_shares", "top_network"
    )
