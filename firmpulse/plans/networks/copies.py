"""Trace copied articles back to their originals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from firmpulse.functions.dates import seconds_between
from firmpulse.functions.numbers import exact_mean
from firmpulse.operators.chains import find_roots
from firmpulse.operators.joins import join_materialized, lookup_join
from firmpulse.plans.news.corpus import deduplicate_articles
from firmpulse.sources.scratch import materialize


def find_copy_roots(unique_articles: DataFrame) -> DataFrame:
    """Return the ``root`` and ``n_hops`` of each copy. The input must be deduplicated and materialized."""
    ids = unique_articles.select(col("article_id").alias("parent"))
    edges = unique_articles.select(
        col("article_id").alias("node"), col("original_article_id").alias("parent")
    ).dropna()
    return find_roots(join_materialized(edges, ids, ["parent"])).withColumnRenamed(
        "node", "article_id"
    )


def trace_originals(articles: DataFrame) -> DataFrame:
    """Return each article with the root of its copy chain and the number of articles sharing that root.

    The status is ``complete`` if the root is an original, ``lost`` if the root was copied from an
    article missing from the corpus, and ``cycle``, with a null root, if the chain runs into a cycle.
    """
    unique_articles = materialize(
        deduplicate_articles(articles, "original_article_id", "source_uri")
    )
    copies = find_copy_roots(unique_articles)

    copy_counts = copies.groupBy(col("root").alias("article_id")).count()
    roots = materialize(
        unique_articles.join(copies, "article_id", "left_anti")
        .join(copy_counts, "article_id", "left")
        .select(
            col("article_id").alias("root"),
            when(isnull("original_article_id"), "complete")
            .otherwise("lost")
            .alias("status"),
            col("source_uri").alias("root_source_uri"),
            (coalesce("count", lit(0)) + 1).alias("family_size"),
        )
    )
    copies_with_roots = join_materialized(
        copies, roots.filter(col("family_size") > 1), ["root"], "left"
    )
    return copies_with_roots.unionByName(
        roots.withColumns({"article_id": col("root"), "n_hops": lit(0)})
    ).select(
        "article_id",
        coalesce("status", lit("cycle")).alias("status"),
        col("root").alias("root_article_id"),
        "root_source_uri",
        col("n_hops").cast("int"),
        "family_size",
    )


def compute_copy_flows(articles: DataFrame) -> DataFrame:
    """Compute the copy count and mean lag for each source and each other source that it copies directly.

    ``copied_share`` is the copy count as a fraction of all articles published by the copying source.
    """
    articles_with_source = articles.filter(isnotnull("source_uri"))
    unique_articles = materialize(
        deduplicate_articles(
            articles_with_source, "original_article_id", "source_uri", "published_at"
        )
    )
    originals = unique_articles.select("article_id", "source_uri", "published_at")
    originals = originals.toDF(
        "original_article_id", "original_source_uri", "original_at"
    )
    flows = (
        join_materialized(
            unique_articles.filter(isnotnull("original_article_id")),
            originals,
            ["original_article_id"],
        )
        .filter(col("source_uri") != col("original_source_uri"))
        .groupBy("source_uri", "original_source_uri")
        .agg(
            count("*").alias("n_copies"),
            exact_mean(seconds_between("original_at", "published_at")).alias(
                "mean_lag_seconds"
            ),
        )
    )
    source_totals = unique_articles.groupBy("source_uri").count()
    flows_with_totals = lookup_join(flows, source_totals, ["source_uri"], costly=True)
    return flows_with_totals.withColumn(
        "copied_share", col("n_copies") / col("count")
    ).drop("count")
