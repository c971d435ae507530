"""Suggest short company names that appear in articles but are missing from the alias list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    isnull,
    lit,
    transform,
    when,
)

from firmpulse.functions.text import is_usable, words
from firmpulse.operators.phrases import PhraseIndex
from firmpulse.plans.news.mentions import TEXT_FIELDS, get_company_phrases
from firmpulse.sources.scratch import materialize


def find_unambiguous_prefixes(aliases: DataFrame) -> DataFrame:
    """Return company name prefixes as ``phrase``, excluding those that occur in any name of another company."""
    names = aliases.filter(is_usable("company_name")).select(
        words("company_name").alias("words")
    )
    prefix_array = transform(
        "words", lambda _, n_words: array_join(F.slice("words", 1, n_words), " ")
    )
    prefixes = (
        names.select(explode(prefix_array).alias("phrase"))
        .filter(col("phrase") != "")
        .distinct()
    )
    # Every prefix matches the name it came from, so if only one company matches, it is the source company.
    matches = PhraseIndex(prefixes).find(
        get_company_phrases(aliases).toDF("holder", "name"), ["name"], ["holder"]
    )
    company_bounds = matches.groupBy("phrase").agg(
        F.min("holder").alias("company_name"), F.max("holder").alias("last")
    )
    return company_bounds.filter(col("company_name") == col("last")).select(
        "company_name", "phrase"
    )


def suggest_aliases(aliases: DataFrame, articles: DataFrame) -> DataFrame:
    """Return prefixes that match articles not yet linked to their company, with one example article each.

    Existing and candidate aliases are matched together in a single pass over the corpus.
    """
    candidates = find_unambiguous_prefixes(aliases).withColumn("is_listed", lit(False))
    index = PhraseIndex(
        candidates.unionByName(
            get_company_phrases(aliases).withColumn("is_listed", lit(True))
        )
    )
    matches = materialize(
        index.find(articles, TEXT_FIELDS, ["article_id"])
        .drop("field", "word_no")
        .distinct()
    )
    join_keys = ["company_name", "article_id"]
    known_mentions = (
        matches.filter("is_listed")
        .select(*join_keys, lit(True).alias("is_known"))
        .distinct()
    )
    new_article_id = when(isnull("is_known"), col("article_id"))
    return (
        matches.filter(~col("is_listed"))
        .join(known_mentions, join_keys, "left")
        .groupBy("company_name", "phrase")
        .agg(count("*"), count(new_article_id), F.min(new_article_id))
        .toDF("company_name", "phrase", "n_articles", "n_gained", "example_article_id")
        .filter(col("n_gained") > 0)
    )
