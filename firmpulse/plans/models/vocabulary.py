"""Term extraction, feature hashing and feature selection for the text models."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    flatten,
    lit,
    lower,
    pmod,
    split,
    transform,
)

from firmpulse.functions.text import null_to_empty, terms
from firmpulse.operators.joins import sieved
from firmpulse.plans.news.corpus import deduplicate_articles

# Number of buckets for feature hashing, which bounds model size without dropping any words.
N_FEATURES = 2**20

# A feature is selected if it occurs in enough articles and its z-score exceeds the threshold.
MIN_ARTICLES = 4
MIN_Z_SCORE = 3.0


def extract_article_text_terms(
    name_matches: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return the ``lang`` and the ``headline`` and ``body`` terms of each article in ``name_matches``.

    Words from matched company names are removed only from the articles that mention those names.
    """
    name_words = name_matches.groupBy("article_id").agg(
        flatten(collect_set(split("phrase", " "))).alias("names")
    )
    columns = (
        lower(null_to_empty("lang")).alias("lang"),
        terms("title").alias("headline"),
        terms("body").alias("body"),
    )
    # Repartition by id so that the deduplication and the join share a single shuffle.
    article_terms = (
        sieved(articles, name_matches, ["article_id"])
        .select("article_id", *columns)
        .repartition("article_id")
    )
    article_terms = deduplicate_articles(
        article_terms, "lang", "headline", "body"
    ).join(name_words, "article_id")
    return article_terms.withColumns(
        {field: array_except(field, "names") for field in ("headline", "body")}
    ).drop("names")


def hash_terms(words: Column) -> Column:
    """Replace each word with its hashed feature index, as a string."""
    return transform(
        words, lambda word: pmod(F.hash(word), lit(N_FEATURES)).cast("string")
    )


def select_informative_terms(term_scores: DataFrame) -> list[str]:
    """Return the hashed terms that predict a target, given ``term``, ``n_articles`` and ``surprise`` (z-score)."""
    significant_terms = term_scores.filter(
        (col("n_articles") >= MIN_ARTICLES) & (col("surprise") > MIN_Z_SCORE)
    )
    return sorted(term for (term,) in significant_terms.select("term").collect())


def with_term_counts(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add a ``counts`` vector with the frequency of each vocabulary term in the ``words`` array."""
    # Words are never empty strings, so an empty vocabulary gives a single feature that is always 0.
    return CountVectorizerModel.from_vocabulary(
        vocabulary or [""], "words", "counts"
    ).transform(df)
