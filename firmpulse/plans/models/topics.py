"""Unsupervised topic modelling of company news based on term co-occurrence.

A company's articles from one day are treated as a single document, since that is where reports of the same
event co-occur across languages. Every title and body term is embedded by its co-occurrences, and MLlib
clusters the embeddings by direction into topics (spectral clustering).
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trunc,
    try_divide,
    xxhash64,
    zip_with,
)

from firmpulse.functions.columns import ColumnOrName, array_literal
from firmpulse.operators.joins import join_materialized, lookup_join, sieved
from firmpulse.operators.ranking import top_k
from firmpulse.operators.spectral import compute_column_embeddings
from firmpulse.plans.models.vocabulary import extract_article_text_terms
from firmpulse.plans.news.mentions import TEXT_FIELDS, find_name_matches
from firmpulse.sources.scratch import materialize

TERMS_IN_LABEL = 12
# Sentinel topic for articles that contain only company names or share no terms with any other article.
NO_TOPIC = -1

# Smoothing constant: a term's counts get full weight only when its document frequency is well above this.
_SMOOTHING_ARTICLES = 20
# Between covariance (0) and correlation (0.5) scaling, so that neither common nor rare terms dominate.
_IDF_EXPONENT = 0.3
# Skew threshold: company-days with more articles are pre-aggregated by term, so no task has to hold all their articles.
_BUSY_ARTICLES = 2**12


def _compute_term_weights(article_terms: DataFrame) -> DataFrame:
    """Compute a positive ``weight`` per term, downweighting boilerplate confined to either headlines or bodies."""
    occurrences = article_terms.withColumn(
        "term", explode(array_union("headline", "body"))
    )
    min_field_count = least(
        *(
            count_if(array_contains(field, col("term")))
            for field in ("headline", "body")
        )
    )
    weight = sqrt((min_field_count + 0.5) / (count("*") + _SMOOTHING_ARTICLES)) / F.pow(
        count("*"), _IDF_EXPONENT
    )
    return occurrences.groupBy("term").agg(
        weight.alias("weight"), count("*").alias("n_articles")
    )


def _build_company_day_matrix(
    mentions: DataFrame, article_terms: DataFrame
) -> DataFrame:
    """Build a sparse document-term matrix with one row per company-day, stratified by that day's set of languages.

    Articles are normalised for length, and each day is weighted by the square root of its article count.
    A story's weight is split across its copies and the companies it mentions.
    """
    day_articles = lookup_join(
        mentions,
        mentions.groupBy("story").agg(count("*").alias("n_sharing")),
        ["story"],
    )
    day_articles = day_articles.select(
        "article_id", xxhash64("company_name", "pub_date").alias("row"), "n_sharing"
    )
    day_articles = materialize(
        day_articles.join(article_terms.select("article_id", "lang"), "article_id")
    )
    day_stats = day_articles.groupBy("row").agg(
        count("*").alias("n_told"), F.hash(sort_array(collect_set("lang")))
    )
    day_articles = materialize(
        lookup_join(
            day_articles.drop("lang"),
            day_stats.toDF("row", "n_told", "stratum"),
            ["row"],
        )
    )

    def build_entries(articles_df: DataFrame, terms_df: DataFrame) -> DataFrame:
        terms = terms_df.select(
            "article_id", array_union("headline", "body").alias("column")
        )
        joined = articles_df.join(terms, "article_id")
        divisor = sqrt(size("column") * col("n_told")) * col("n_sharing")
        return joined.select(
            "row", "stratum", "column", try_divide(lit(1.0), divisor).alias("value")
        )

    is_skewed = col("n_told") > _BUSY_ARTICLES
    skewed_entries = build_entries(
        day_articles.filter(is_skewed),
        sieved(article_terms, day_articles.filter(is_skewed), ["article_id"]),
    )
    skewed_entries = skewed_entries.withColumn("column", explode("column")).groupBy(
        "row", "stratum", "column"
    )
    skewed_entries = skewed_entries.agg(F.sum("value").alias("value")).withColumn(
        "column", array("column")
    )
    return build_entries(day_articles.filter(~is_skewed), article_terms).unionByName(
        skewed_entries
    )


def _dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _cluster_terms(
    embeddings: DataFrame, term_weights: DataFrame, n_topics: int
) -> DataFrame:
    """Assign a ``topic_no`` to each ``term`` that co-occurs with at least one other term.

    ``voice`` is the weight of one occurrence of the term, and ``typicality`` is how well it represents its topic.
    """
    term_vectors = materialize(
        embeddings.withColumnRenamed("column", "term").join(term_weights, "term")
    )
    norm = col("strength")
    sqrt_doc_frequency = sqrt("n_articles")
    term_vectors = term_vectors.withColumn(
        "strength", sqrt(_dot("position", "position"))
    ).filter(norm > 0)
    unit_vector = array_to_vector(transform("position", lambda x: x / norm))
    term_vectors = term_vectors.withColumns(
        {
            "features": unit_vector,
            "pull": norm**2 * sqrt_doc_frequency,
            "voice": norm / sqrt_doc_frequency,
        }
    )
    if n_topics == 1 or term_vectors.isEmpty():
        return term_vectors.select(
            "term", lit(0).alias("topic_no"), "voice", col("pull").alias("typicality")
        )

    model = KMeans(k=n_topics, weightCol="pull", predictionCol="topic_no", seed=0).fit(
        term_vectors
    )
    centroids = array_literal(
        [centroid.tolist() for centroid in model.clusterCenters()], "array<double>"
    )
    similarity = greatest(_dot("position", get(centroids, "topic_no")) / norm, lit(0.0))
    typicality = (sqrt("pull") * similarity**4).alias("typicality")
    return materialize(
        model.transform(term_vectors).select("term", "topic_no", "voice", typicality)
    )


def compute_monthly_topic_mix(
    aliases: DataFrame, articles: DataFrame, n_topics: int
) -> DataFrame:
    """Compute each topic's ``topic_share`` per company and month with news. Shares sum to 1 per company-month."""
    dated_articles = articles.filter(isnotnull("pub_date")).withColumn(
        "story", xxhash64(coalesce(*TEXT_FIELDS))
    )
    name_matches = materialize(
        find_name_matches(aliases, dated_articles, ["pub_date", "story"])
        .drop("field", "word_no")
        .distinct()
    )
    mentions = name_matches.drop("phrase").distinct()
    article_terms = materialize(
        extract_article_text_terms(name_matches, dated_articles)
    )
    term_weights = materialize(_compute_term_weights(article_terms))
    column_weights = term_weights.withColumnRenamed("term", "column")
    term_topics = _cluster_terms(
        compute_column_embeddings(
            _build_company_day_matrix(mentions, article_terms),
            n_topics,
            weights=column_weights,
        ),
        term_weights,
        n_topics,
    )

    occurrences = article_terms.select(
        "article_id", explode(array_union("headline", "body")).alias("term")
    )
    topic_scores = join_materialized(occurrences, term_topics, ["term"])
    topic_scores = topic_scores.groupBy("article_id", "topic_no").agg(
        F.sum("voice").alias("voice")
    )
    topic_shares = topic_scores.withColumn(
        "share", col("voice") / F.sum("voice").over(Window.partitionBy("article_id"))
    )

    top_terms = top_k(
        term_topics, ["topic_no"], [desc("typicality"), "term"], TERMS_IN_LABEL
    )
    label = array_join(sort_array(collect_list(struct("rank_no", "term")))["term"], " ")
    company_month_key = ["company_name", "month_start"]
    return (
        mentions.withColumn("month_start", trunc("pub_date", "month"))
        .join(topic_shares, "article_id", "left")
        .fillna({"topic_no": NO_TOPIC, "share": 1.0})
        .groupBy(*company_month_key, "topic_no")
        .agg(F.sum("share").alias("share"))
        .join(
            broadcast(top_terms.groupBy("topic_no").agg(label.alias("label"))),
            "topic_no",
            "left",
        )
        .select(
            *company_month_key,
            "topic_no",
            coalesce("label", lit("")).alias("topic_terms"),
            (
                col("share")
                / F.sum("share").over(Window.partitionBy(company_month_key))
            ).alias("topic_share"),
        )
    )
