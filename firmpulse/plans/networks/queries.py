"""Entry points for the network reports, which read their tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from firmpulse.plans.networks import copies, identity, joint_mentions
from firmpulse.plans.news.mentions import find_mentions
from firmpulse.sources.tables import Tables


def _load_mentions(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return find_mentions(tables["company_aliases"], tables["articles"], keep)


def match_company_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match the alias list to the company list, tolerating typos and case differences."""
    tables = Tables(spark, data_dir)
    return identity.fuzzy_match_names(tables["company_aliases"], tables["companies"])


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that are transitively linked by a shared ID, stock symbol or alternative name."""
    tables = Tables(spark, data_dir)
    return identity.group_linked_companies(
        tables["companies"], tables["tracked_symbols"], tables["company_aliases"]
    )


def original_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each copied article back to its original article and source."""
    return copies.trace_originals(Tables(spark, data_dir)["articles"])


def source_copy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report copy volume and delay between sources, to identify scrapers for the blacklist."""
    return copies.compute_copy_flows(Tables(spark, data_dir)["articles"])


def co_mention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-mentioned company pairs with their shared article count and Jaccard similarity."""
    return joint_mentions.find_co_mention_pairs(
        _load_mentions(spark, data_dir, "pub_date")
    )


def company_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's PageRank centrality in the co-mention graph."""
    return joint_mentions.compute_pagerank(_load_mentions(spark, data_dir))


def bad_news_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's co-mention graph distance to the nearest of the ten with the lowest mean sentiment."""
    return joint_mentions.compute_exposure(_load_mentions(spark, data_dir, "sentiment"))


def company_peer_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of frequently co-mentioned companies."""
    return joint_mentions.detect_communities(_load_mentions(spark, data_dir))
