"""Analytics on the co-mention graph, which links companies mentioned in the same article.

All public functions take a mentions DataFrame with one row per ``company_name`` and ``article_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from firmpulse.functions.numbers import exact_mean
from firmpulse.operators.cooccurrence import count_cooccurrences
from firmpulse.operators.graph import Graph
from firmpulse.operators.joins import lookup_join
from firmpulse.sources.scratch import materialize

# Minimum number of shared articles for an edge, since a single co-mention may be coincidental.
MIN_JOINT_ARTICLES = 2


def _count_co_mentions(mentions: DataFrame, min_articles: int) -> DataFrame:
    memberships = mentions.withColumnsRenamed(
        {"article_id": "group", "company_name": "item"}
    )
    return count_cooccurrences(memberships, min_articles)


def _build_graph(pair_counts: DataFrame) -> Graph:
    return Graph(
        pair_counts.select("item_a", "item_b", "n_both").toDF(
            "node", "neighbour", "weight"
        )
    )


def find_co_mention_pairs(
    mentions: DataFrame, min_articles: int = MIN_JOINT_ARTICLES
) -> DataFrame:
    """Return company pairs sharing at least ``min_articles`` articles; ``overlap`` is their Jaccard similarity."""
    return _count_co_mentions(mentions, min_articles).select(
        col("item_a").alias("company_a"),
        col("item_b").alias("company_b"),
        "n_both",
        (col("n_both") / col("n_either")).alias("overlap"),
        col("pub_date").alias("last_date"),
    )


def compute_pagerank(mentions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank for each co-mentioned company, weighting edges by the number of shared articles."""
    return (
        _build_graph(_count_co_mentions(mentions, min_articles=1))
        .page_rank(iterations)
        .toDF("company_name", "n_links", "influence")
    )


def compute_exposure(
    mentions: DataFrame, n_seeds: int = 10, min_scored: int = 3
) -> DataFrame:
    """Compute each company's hop count to the nearest of the ``n_seeds`` companies with the lowest mean sentiment."""
    mentions = materialize(mentions)
    seeds = (
        mentions.groupBy(col("company_name").alias("node"))
        .agg(
            exact_mean("sentiment").alias("tone"), count("sentiment").alias("n_scored")
        )
        .filter(col("n_scored") >= min_scored)
        .orderBy("tone", "node")
        .limit(n_seeds)
    )
    distances = _build_graph(
        _count_co_mentions(mentions.drop("sentiment"), MIN_JOINT_ARTICLES)
    ).nearest_seed(seeds)
    return distances.select("node", "n_hops", "seed").toDF(
        "company_name", "n_hops", "troubled_company"
    )


def detect_communities(
    mentions: DataFrame, iterations: int = 10, min_percent: int = 5
) -> DataFrame:
    """Assign companies to communities using label propagation.

    Only edges with a Jaccard similarity of at least ``min_percent`` percent are used. Otherwise a
    frequently mentioned hub company would merge all others into a single community.
    """
    edges = _count_co_mentions(mentions, MIN_JOINT_ARTICLES).filter(
        col("n_both") * 100 >= col("n_either") * min_percent
    )
    members = materialize(
        _build_graph(edges)
        .propagate_labels(iterations)
        .toDF("company_name", "circle_name")
    )
    community_sizes = members.groupBy("circle_name").agg(
        count("*").alias("circle_size")
    )
    return lookup_join(members, community_sizes, ["circle_name"]).select(
        "company_name", "circle_name", "circle_size"
    )
