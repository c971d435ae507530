"""The article corpus, partitioned by publication date so that searches benefit from partition pruning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    length,
    lit,
)

from firmpulse.plans.history.loads import Load
from firmpulse.sources.stored_tables import AppendTable
from firmpulse.sources.tables import SCHEMAS

# An article is late if it arrives more than this many days after its publication date.
GRACE_DAYS = 1

# Deduplication and the anti-join against stored rows use the same key, so they share one shuffle.
_KEY = ["article_id", "pub_date"]


class ArticleCorpus:
    """Deduplicated articles, stored in ``dated`` by publication date, or in ``undated`` if that is null."""

    def __init__(self, spark: SparkSession, path: str):
        self.dated = AppendTable(
            spark, f"{path}/articles", SCHEMAS["articles"], _KEY, partition="pub_date"
        )
        self.undated = AppendTable(
            spark, f"{path}/undated_articles", SCHEMAS["articles"], ["article_id"]
        )

    def add_articles(self, load: Load) -> None:
        """Append new articles. The duplicate check reads only the ids stored for the load's publication dates."""
        pub_dates = [
            pub_date
            for (pub_date,) in load.rows.select("pub_date").distinct().collect()
        ]
        articles = load.rows.dropDuplicates(_KEY)
        has_date = isnotnull("pub_date")
        if partitions := [pub_date for pub_date in pub_dates if pub_date is not None]:
            # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
            new_articles = self.dated.without_stored(
                articles.filter(has_date), partitions
            ).hint("rebalance", "pub_date")
            self.dated.append(new_articles)
        if None in pub_dates:
            self.undated.append(self.undated.without_stored(articles.filter(~has_date)))

    def daily_totals(self) -> DataFrame:
        """Return article, late-arrival and source counts, body size and last ingestion time per publication date."""
        delay_days = datediff(col("ingested_at").cast("date"), "pub_date")
        return (
            self.dated.read()
            .groupBy("pub_date")
            .agg(
                count("*").alias("n_articles"),
                count_if(delay_days > GRACE_DAYS).alias("n_late"),
                count_distinct("source_uri").alias("n_sources"),
                F.sum(coalesce(length("body"), lit(0))).alias("body_chars"),
                F.max("ingested_at").alias("last_ingested_at"),
            )
        )
