"""Entity disambiguation for ambiguous company mentions in articles.

A phrase is *unambiguous* if it maps to exactly one company and is part of that company's own name. All
other phrases are ambiguous: they map to several companies, or are aliases that may also be ordinary words.
Unambiguous mentions are used to build a term profile per company, against which the rest are scored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    exp,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    log1p,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
)

from firmpulse.functions.text import phrase, terms
from firmpulse.operators.joins import join_materialized, lookup_join
from firmpulse.operators.phrases import PhraseIndex
from firmpulse.plans.news.corpus import deduplicate_articles
from firmpulse.plans.news.keywords import (
    count_document_frequency,
    count_terms_per_company,
)
from firmpulse.plans.news.mentions import TEXT_FIELDS, get_company_phrases
from firmpulse.sources.scratch import materialize

# Prior odds that a phrase refers to a company whose name contains it, to a company that only lists
# it as an alias, or to no company.
OWN_NAME_PRIOR_ODDS = 0.9
ALIAS_PRIOR_ODDS = 0.05
NO_MATCH_PRIOR_ODDS = 0.1

# Multiplier on a company's odds when the same article also mentions it unambiguously.
CONFIRMATION_FACTOR = 20.0

# Each company's term profile is smoothed toward the corpus by adding this many average pseudo-articles.
SMOOTHING_ARTICLES = 20

_MIN_FUZZY_MATCH_LENGTH = 8
_AMBIGUOUS_MENTION_KEY = ["article_id", "phrase"]


def _is_subphrase(subphrase: Column, name: Column) -> Column:
    """Check if ``subphrase`` occurs in ``name``. Aliases are entered by hand, so long ones are fuzzy-matched."""
    needle, haystack = (concat(lit(" "), text, lit(" ")) for text in (subphrase, name))
    max_edits = when(length(subphrase) >= _MIN_FUZZY_MATCH_LENGTH, 2).otherwise(0)
    starts = sequence(lit(1), length(haystack))
    return exists(
        starts,
        lambda start: levenshtein(substring(haystack, start, length(needle)), needle)
        <= max_edits,
    )


def _classify_phrases(aliases: DataFrame) -> DataFrame:
    phrases = get_company_phrases(aliases)
    candidate_counts = phrases.groupBy("phrase").agg(count("*").alias("n_candidates"))
    return (
        lookup_join(phrases, candidate_counts, ["phrase"])
        .withColumn("is_own_name", _is_subphrase(col("phrase"), phrase("company_name")))
        .withColumn("is_sure", col("is_own_name") & (col("n_candidates") == 1))
    )


def _with_prior(candidates: DataFrame, unambiguous_mentions: DataFrame) -> DataFrame:
    """Add each candidate's prior ``odds``, which increase with the share of the phrase's mentions that confirm it."""
    confirmations = unambiguous_mentions.withColumn("is_confirmed", lit(True))
    flagged = materialize(
        candidates.join(confirmations, ["article_id", "company_name"], "left").fillna(
            False
        )
    )
    confirmed_share = count_if("is_confirmed") / count("*")
    confirmation_rates = flagged.groupBy("phrase", "company_name").agg(
        confirmed_share.alias("confirmed_share")
    )
    odds = when(col("is_own_name"), OWN_NAME_PRIOR_ODDS).otherwise(
        ALIAS_PRIOR_ODDS
    ) + col("confirmed_share")
    factor = when(col("is_confirmed"), CONFIRMATION_FACTOR).otherwise(1.0)
    return lookup_join(
        flagged, confirmation_rates, ["phrase", "company_name"]
    ).withColumn("odds", odds * factor)


def _extract_context_terms(articles: DataFrame) -> DataFrame:
    """Return each article's ``terms``, including its date, as a company already in that day's news is more likely."""
    terms_with_date = array_compact(
        array_append(terms(*TEXT_FIELDS), col("pub_date").cast("string"))
    )
    return deduplicate_articles(articles, *TEXT_FIELDS, "pub_date").select(
        "article_id", terms_with_date.alias("terms")
    )


def _build_term_profiles(
    unambiguous_mentions: DataFrame, corpus: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the log ratio of each company's term frequencies to the corpus's, split into gains and costs.

    Every term in an article incurs the company's ``cost``; terms seen in its coverage also add a ``gain``.
    """
    doc_frequencies = materialize(count_document_frequency(corpus))
    total_count = doc_frequencies.agg(F.sum("n_corpus")).first()[0] or 1
    pseudo_count = SMOOTHING_ARTICLES * total_count / max(1, corpus.count())

    counts = join_materialized(
        count_terms_per_company(unambiguous_mentions, corpus),
        doc_frequencies,
        ["term"],
        costly=True,
    )
    gain = log1p(col("n_articles") / col("n_corpus") * (total_count / pseudo_count))
    gains = materialize(counts.withColumn("gain", gain))
    return gains, gains.groupBy("company_name").agg(
        log1p(F.sum("n_articles") / pseudo_count).alias("cost")
    )


def _score_context(
    candidates: DataFrame, unambiguous_mentions: DataFrame, articles: DataFrame
) -> DataFrame:
    """Score each mention's context by its log-likelihood ratio under the candidate's profile versus the corpus.

    An article's terms are looked up once per phrase, regardless of how many companies share that phrase.
    """
    corpus = materialize(_extract_context_terms(articles))
    company_phrases = materialize(
        candidates.select("company_name", "phrase").distinct()
    )
    training_mentions = lookup_join(
        unambiguous_mentions,
        company_phrases.select("company_name").distinct(),
        ["company_name"],
        costly=True,
    )
    gains, costs = _build_term_profiles(training_mentions, corpus)

    context_terms = array_except("terms", split("phrase", " ")).alias("terms")
    contexts = materialize(
        candidates.select(_AMBIGUOUS_MENTION_KEY)
        .distinct()
        .join(corpus, "article_id")
        .select(*_AMBIGUOUS_MENTION_KEY, context_terms)
    )
    gains_by_phrase = join_materialized(
        gains.select("company_name", "term", "gain"), company_phrases, ["company_name"]
    )
    total_gains = (
        lookup_join(
            contexts.select(*_AMBIGUOUS_MENTION_KEY, explode("terms").alias("term")),
            gains_by_phrase,
            ["phrase", "term"],
        )
        .groupBy(*_AMBIGUOUS_MENTION_KEY, "company_name")
        .agg(F.sum("gain").alias("gain"))
    )
    # Terms within a text are far from independent, so the log ratio is divided by the square root of the term count.
    log_ratio = coalesce("gain", lit(0.0)) - col("cost") * col("n_terms")
    return (
        lookup_join(candidates, costs, ["company_name"])
        .join(
            contexts.select(*_AMBIGUOUS_MENTION_KEY, size("terms").alias("n_terms")),
            _AMBIGUOUS_MENTION_KEY,
        )
        .join(total_gains, [*_AMBIGUOUS_MENTION_KEY, "company_name"], "left")
        .select(
            *_AMBIGUOUS_MENTION_KEY,
            "company_name",
            try_divide(log_ratio, sqrt("n_terms")).alias("evidence")
        )
    )


def resolve_ambiguous_mentions(aliases: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the most likely company (null for no match) and its probability per article and ambiguous phrase."""
    matches = PhraseIndex(_classify_phrases(aliases)).find(
        articles, TEXT_FIELDS, ["article_id"]
    )
    matches = materialize(matches.drop("field", "word_no").distinct())
    unambiguous_mentions = (
        matches.filter("is_sure").select("article_id", "company_name").distinct()
    )
    candidates = _with_prior(matches.filter(~col("is_sure")), unambiguous_mentions)
    context_scores = _score_context(
        candidates.filter(~col("is_confirmed")), unambiguous_mentions, articles
    )

    posterior_odds = col("odds") * exp(coalesce("evidence", lit(0.0)))
    best = F.min(struct((-posterior_odds).alias("negated"), "company_name"))
    return (
        candidates.join(
            context_scores, [*_AMBIGUOUS_MENTION_KEY, "company_name"], "left"
        )
        .groupBy(*_AMBIGUOUS_MENTION_KEY, "n_candidates")
        .agg(
            when(-best["negated"] > NO_MATCH_PRIOR_ODDS, best["company_name"]).alias(
                "company_name"
            ),
            (
                greatest(-best["negated"], lit(NO_MATCH_PRIOR_ODDS))
                / (F.sum(posterior_odds) + NO_MATCH_PRIOR_ODDS)
            ).alias("probability"),
        )
    )
