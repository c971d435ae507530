"""Cluster articles that report the same company event.

Articles in different languages share few terms, so they are first blocked by company, subject and
time. The subject is the provider's main category, falling back to the category predicted from the
text. Each block (the ``occasion`` column) is then split into events by term overlap. A copy is always
assigned to its original's event, regardless of when it was published.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from firmpulse.functions.dates import hours_interval
from firmpulse.operators.components import connected_components
from firmpulse.operators.joins import join_materialized, lookup_join, sieved
from firmpulse.plans.models.article_labels import predict_category
from firmpulse.plans.models.vocabulary import extract_article_text_terms
from firmpulse.plans.networks.copies import find_copy_roots
from firmpulse.plans.news.corpus import deduplicate_articles
from firmpulse.plans.news.mentions import find_name_matches
from firmpulse.sources.scratch import materialize

# Maximum gap in coverage for two consecutive days to be merged into one event.
MAX_GAP_HOURS = 18

# A term is too common to link articles if its document frequency exceeds both this share and this count.
COMMON_SHARE, COMMON_REPORTS = 0.1, 30

_SUBJECT_KEY = ["company_name", "subject"]


def _assign_stories(articles: DataFrame) -> DataFrame:
    """Return each article with the ``story_id``, subject, timestamp and event flag of its original."""
    subject = coalesce("category", "predicted").alias("subject")
    subjects = predict_category(articles, test_from=date.max).select(
        "article_id", subject
    )
    reported_at = coalesce(
        "published_at", col("pub_date").cast("timestamp_ntz"), "ingested_at"
    ).alias("told_at")
    metadata = deduplicate_articles(
        articles, reported_at, "has_event", "original_article_id"
    )
    metadata = materialize(metadata.join(subjects, "article_id"))
    copies = (
        find_copy_roots(metadata)
        .filter(isnotnull("root"))
        .select("article_id", col("root").alias("story_id"))
    )

    stories = metadata.drop("original_article_id").withColumnRenamed(
        "article_id", "story_id"
    )
    originals = stories.withColumn("article_id", col("story_id")).join(
        copies, "article_id", "left_anti"
    )
    return originals.unionByName(join_materialized(copies, stories, ["story_id"]))


def _assign_peak_days(mentions: DataFrame) -> DataFrame:
    """Assign a ``peak_day`` to each day with coverage of a company and subject.

    A day is merged into the previous or next day if that day is a local maximum in article count. This lets
    an event span midnight without chaining a prominent company's continuous coverage into a single event.
    """
    day_window = Window.partitionBy(_SUBJECT_KEY).orderBy("day")
    max_gap = hours_interval(lit(MAX_GAP_HOURS))

    def lag_within_gap(name: str) -> Column:
        return when(
            col("first_at") <= lag("last_at").over(day_window) + max_gap,
            lag(name).over(day_window),
        )

    def lead_within_gap(name: str) -> Column:
        return when(
            lead("first_at").over(day_window) <= col("last_at") + max_gap,
            lead(name).over(day_window),
        )

    n_reports = col("n_reports")
    is_off_peak = coalesce(
        (lag_within_gap("n_reports") >= n_reports)
        | (lead_within_gap("n_reports") > n_reports),
        lit(False),
    )
    return (
        mentions.groupBy(*_SUBJECT_KEY, "day")
        .agg(
            count("*").alias("n_reports"),
            F.min("told_at").alias("first_at"),
            F.max("told_at").alias("last_at"),
        )
        .withColumn("if_peak", when(~is_off_peak, col("day")))
        .select(
            *_SUBJECT_KEY,
            "day",
            coalesce(
                "if_peak", lag_within_gap("if_peak"), lead_within_gap("if_peak"), "day"
            ).alias("peak_day"),
        )
    )


def _find_candidate_term_matches(
    story_articles: DataFrame, article_terms: DataFrame, term_leaders: DataFrame
) -> DataFrame:
    """Return each ``story`` with every ``term`` that another story in its block was first to use in a headline.

    Most terms appear in no headline, so a small Bloom filter per block drops them before the shuffle.
    The result may include a few false positives.
    """
    one = lit(1).cast("bigint")
    bit_masks = {
        f"bits_{seed}": call_function(
            "shiftleft", one, pmod(F.hash(lit(seed), "term"), lit(64))
        )
        for seed in (0, 1)
    }
    sole_leader = when(F.min("leader") == F.max("leader"), F.min("leader")).alias(
        "sole_leader"
    )
    bloom_filters = term_leaders.groupBy("occasion").agg(
        sole_leader, *(bit_or(mask).alias(name) for name, mask in bit_masks.items())
    )
    candidates = lookup_join(story_articles, bloom_filters, ["occasion"]).filter(
        ~col("story").eqNullSafe(col("sole_leader"))
    )
    candidates = materialize(candidates)
    story_terms = candidates.join(
        sieved(article_terms, candidates, ["article_id"]), "article_id"
    )
    story_terms = story_terms.withColumn(
        "term", explode(array_union("headline", "body"))
    )
    for name, mask in bit_masks.items():
        story_terms = story_terms.filter(mask.bitwiseAND(col(name)) != 0)
    return story_terms.select("occasion", "story", "term")


def _link_related_stories(mentions: DataFrame, article_terms: DataFrame) -> DataFrame:
    """Build edges between stories (``node``) in the same block (``occasion``) that report the same event.

    For each of its terms, a story is linked to the earliest story with that term in its headline (the
    ``leader``). Names and numbers also match across languages. If a language has no link to any other, its
    earliest story is assumed to be a version of the block's earliest story.
    """
    term = explode(array_union("headline", "body"))
    doc_frequencies = article_terms.select(term.alias("term")).groupBy("term").count()
    common_terms = doc_frequencies.filter(
        col("count") > max(COMMON_REPORTS, COMMON_SHARE * article_terms.count())
    ).select("term")
    story = struct("told_at", "story_id", "node", "lang").alias("story")
    story_articles = materialize(
        mentions.join(article_terms, "article_id").select(
            "article_id", "occasion", story, "headline"
        )
    )

    term_leaders = story_articles.withColumn("term", explode("headline")).groupBy(
        "occasion", "term"
    )
    term_leaders = term_leaders.agg(F.min("story").alias("leader"))
    term_leaders = materialize(
        lookup_join(term_leaders, common_terms, ["term"], "left_anti", costly=True)
    )
    candidate_matches = _find_candidate_term_matches(
        story_articles.drop("headline"), article_terms, term_leaders
    )
    edges = join_materialized(
        candidate_matches, term_leaders, ["occasion", "term"], costly=True
    )
    edges = materialize(edges.select("occasion", "story", "leader").distinct())

    cross_lang_edges = edges.filter(col("story.lang") != col("leader.lang"))
    linked_langs = cross_lang_edges.select(
        "occasion", explode(array("story.lang", "leader.lang")).alias("lang")
    ).distinct()
    earliest_per_lang = story_articles.groupBy(
        "occasion", col("story.lang").alias("lang")
    ).agg(F.min("story").alias("story"))
    earliest_per_lang = earliest_per_lang.withColumn(
        "leader", F.min("story").over(Window.partitionBy("occasion"))
    )
    fallback_edges = earliest_per_lang.join(
        linked_langs, ["occasion", "lang"], "left_anti"
    ).drop("lang")
    return edges.unionByName(fallback_edges).select(
        "story.node", col("leader.node").alias("neighbour")
    )


def cluster_company_events(aliases: DataFrame, articles: DataFrame) -> DataFrame:
    """Assign each mention to an event. Within a company, ``event_id`` is the id of the event's earliest story.

    A story that the provider flags as reporting no event is clustered only with its own copies.
    """
    name_matches = materialize(
        find_name_matches(aliases, articles)
        .select("company_name", "article_id", "phrase")
        .distinct()
    )
    day = when(~col("has_event").eqNullSafe(False), col("told_at").cast("date"))
    mentions = materialize(
        name_matches.drop("phrase")
        .distinct()
        .join(_assign_stories(articles), "article_id")
        .withColumn("day", day)
    )
    peak_days = _assign_peak_days(mentions.dropna(subset=["subject", "day"]))

    mentions = mentions.withColumn("node", xxhash64("company_name", "story_id"))
    blocked_mentions = lookup_join(
        mentions, peak_days, [*_SUBJECT_KEY, "day"]
    ).withColumn("occasion", xxhash64(*_SUBJECT_KEY, "peak_day"))
    clusters = connected_components(
        _link_related_stories(
            blocked_mentions,
            materialize(extract_article_text_terms(name_matches, articles)),
        )
    )
    clusters = lookup_join(mentions, clusters, ["node"], "left").withColumn(
        "matter", coalesce("component", "node")
    )
    events = clusters.groupBy("matter").agg(
        F.min(struct("told_at", "story_id"))["story_id"].alias("event_id"),
        F.min("told_at").alias("event_start"),
        count("*").alias("event_size"),
    )
    event_mentions = lookup_join(clusters, events, ["matter"])
    return event_mentions.select(
        "company_name", "article_id", "event_id", "subject", "event_start", "event_size"
    )
