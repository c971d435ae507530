"""Detection of company mentions in articles.

An article mentions a company if the words of its name, or of one of its alternative names, appear
consecutively in the title or body. Matching ignores case and punctuation but is accent-sensitive.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, explode

from firmpulse.functions.text import is_usable, phrase
from firmpulse.operators.phrases import PhraseIndex

ALIAS_COLUMNS = ("alternative_company_name_1", "alternative_company_name_2")
TEXT_FIELDS = ("title", "body")


def explode_company_names(aliases: DataFrame) -> DataFrame:
    """Return one row per company and raw ``name``, primary or alternative, including blank alternatives."""
    names = explode(array("company_name", *ALIAS_COLUMNS)).alias("name")
    return aliases.filter(is_usable("company_name")).select(
        col("company_name").alias("company_name"), names
    )


def get_company_phrases(aliases: DataFrame) -> DataFrame:
    """Return the distinct, non-empty search phrases for each company."""
    phrases = explode_company_names(aliases).select(
        "company_name", phrase("name").alias("phrase")
    )
    return phrases.filter(col("phrase") != "").distinct()


def build_name_index(aliases: DataFrame) -> PhraseIndex:
    return PhraseIndex(get_company_phrases(aliases))


def find_name_matches(
    aliases: DataFrame, articles: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Find every occurrence of a company name in the articles. Duplicate article rows produce duplicate matches."""
    return build_name_index(aliases).find(articles, TEXT_FIELDS, ["article_id", *keep])


def find_mentions(
    aliases: DataFrame, articles: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per company and article that mentions it, with the article's ``keep`` columns.

    Deduplicating after matching avoids shuffling the full corpus.
    """
    return (
        find_name_matches(aliases, articles, keep)
        .select("company_name", "article_id", *keep)
        .distinct()
    )


def find_mention_locations(aliases: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the mentions with ``in_title`` and ``in_body`` flags."""
    location_flags = (
        bool_or(col("field") == field).alias(f"in_{field}") for field in TEXT_FIELDS
    )
    return (
        find_name_matches(aliases, articles)
        .groupBy("company_name", "article_id")
        .agg(*location_flags)
    )
