"""Keyword extraction for company coverage and weekly headlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    isnotnull,
    log,
    pmod,
    size,
    trunc,
    xxhash64,
)

from firmpulse.functions.text import terms
from firmpulse.operators.joins import lookup_join
from firmpulse.operators.partitions import repartition_for_row_count
from firmpulse.operators.ranking import top_k
from firmpulse.plans.news.corpus import deduplicate_articles
from firmpulse.plans.news.mentions import (
    TEXT_FIELDS,
    explode_company_names,
    find_mentions,
)
from firmpulse.plans.news.search import LANGUAGES
from firmpulse.sources.scratch import materialize

# Companies whose articles contain more terms than this are salted into multiple buckets to limit skew.
_TERMS_PER_PIECE = 2**18


def extract_article_terms(articles: DataFrame) -> DataFrame:
    """Deduplicate articles and extract the ``terms`` of each title and body."""
    return deduplicate_articles(articles, *TEXT_FIELDS).select(
        "article_id", terms(*TEXT_FIELDS).alias("terms")
    )


def extract_name_terms(aliases: DataFrame) -> DataFrame:
    """Return one row per company and distinct ``term`` in its names."""
    return (
        explode_company_names(aliases)
        .select("company_name", explode(terms("name")).alias("term"))
        .distinct()
    )


def count_document_frequency(corpus: DataFrame) -> DataFrame:
    """Count the articles containing each ``term``, as ``n_corpus``."""
    return (
        corpus.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_corpus"))
    )


def count_terms_per_company(
    mentions: DataFrame, corpus: DataFrame, min_articles: int = 1
) -> DataFrame:
    """Count each company's articles per ``term`` as ``n_articles``, dropping counts below ``min_articles``.

    Articles are repartitioned by company before their terms are exploded and counted. Skewed companies
    are salted in proportion to their term count.
    """
    company_articles = materialize(
        mentions.join(corpus, "article_id").select(
            "company_name", "article_id", "terms"
        )
    )
    term_totals = materialize(
        company_articles.groupBy("company_name").agg(
            F.sum(size("terms")).alias("n_terms")
        )
    )
    skewed_companies = term_totals.filter(col("n_terms") > _TERMS_PER_PIECE)
    salt = pmod(xxhash64("article_id"), ceil(col("n_terms") / _TERMS_PER_PIECE))
    salted = lookup_join(company_articles, skewed_companies, ["company_name"], "left")
    salted = salted.select("company_name", salt.alias("piece"), "terms")
    return (
        repartition_for_row_count(
            salted,
            term_totals.agg(F.sum("n_terms")).first()[0] or 0,
            "company_name",
            "piece",
        )
        .select("company_name", "piece", explode("terms").alias("term"))
        .groupBy("company_name", "piece", "term")
        .count()
        .filter(isnotnull("piece") | (col("count") >= min_articles))
        .groupBy("company_name", "term")
        .agg(F.sum("count").alias("n_articles"))
        .filter(col("n_articles") >= min_articles)
    )


def rank_terms_by_tfidf(
    aliases: DataFrame,
    articles: DataFrame,
    terms_per_company: int = 10,
    min_articles: int = 2,
) -> DataFrame:
    """Return each company's top terms by TF-IDF over article counts, excluding terms from its own names."""
    corpus = materialize(extract_article_terms(articles))
    doc_freq = count_document_frequency(corpus)
    term_freq = count_terms_per_company(
        find_mentions(aliases, articles), corpus, min_articles
    )
    term_freq = term_freq.join(
        extract_name_terms(aliases), ["company_name", "term"], "left_anti"
    )
    scored = lookup_join(
        term_freq,
        doc_freq.filter(col("n_corpus") >= min_articles),
        ["term"],
        costly=True,
    )
    scored = scored.withColumn(
        "score", col("n_articles") * log(corpus.count() / col("n_corpus"))
    )
    # Round so that scores differing only by floating-point error are treated as ties.
    ranked = top_k(
        scored,
        ["company_name"],
        [F.round("score", 9).desc(), "term"],
        terms_per_company,
    )
    return ranked.select("company_name", "rank_no", "term", "n_articles", "score")


def find_frequent_headline_terms(
    articles: DataFrame, min_percent: int = 2, languages: tuple[str, ...] = LANGUAGES
) -> DataFrame:
    """Find the terms that occur in at least ``min_percent`` percent of the titles for each language and week.

    Partial aggregation before the shuffle reduces the data as much as a sketch would, so no
    approximation is needed and ``n_estimated`` is exact.
    """
    group_keys = ["lang", "week_start"]
    eligible_articles = articles.filter(
        isnotnull("pub_date") & isnotnull("title") & col("lang").isin(*languages)
    )
    titles = deduplicate_articles(
        eligible_articles,
        "lang",
        trunc("pub_date", "week").alias("week_start"),
        "title",
    )
    totals = titles.groupBy(group_keys).agg(count("*").alias("n_titles"))
    counts = (
        titles.select(*group_keys, explode(terms("title")).alias("term"))
        .groupBy(*group_keys, "term")
        .agg(count("*").alias("n_estimated"))
    )
    is_frequent = col("n_estimated") * 100 >= col("n_titles") * min_percent
    # Safe to broadcast: the totals have one row per week and requested language, regardless of corpus size.
    return (
        counts.join(broadcast(totals), group_keys)
        .filter(is_frequent)
        .select(*group_keys, "term", "n_titles", "n_estimated")
    )
