"""Helpers for reading the article corpus, which may contain duplicate rows for an article."""

from pyspark.sql import DataFrame

from firmpulse.functions.columns import ColumnOrName

SOURCE_TITLE = "source_info.title"
SOURCE_RANK = "source_info.ranking.importance_rank"
SOURCE_COUNTRY = "source_info.location.country.label.eng"


def deduplicate_articles(articles: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the distinct rows of ``article_id`` and the given columns. No other columns are read or shuffled."""
    return articles.select("article_id", *columns).distinct()
