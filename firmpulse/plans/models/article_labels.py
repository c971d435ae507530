"""Predict missing article sentiment and category from text, training on the provider's labels.

Features come only from the article text. Models are trained on articles published before a cutoff
date, so labelled articles from that date onward form a held-out test set.
"""

import math
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    isnull,
    lit,
    map_from_arrays,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from firmpulse.functions.numbers import clamp
from firmpulse.functions.text import words
from firmpulse.plans.models.vocabulary import (
    hash_terms,
    select_informative_terms,
    with_term_counts,
)
from firmpulse.plans.news.corpus import deduplicate_articles
from firmpulse.plans.news.mentions import TEXT_FIELDS
from firmpulse.sources.scratch import materialize

TRAIN, TEST, OTHER = "train", "test", "other"
TEST_START_DATE = date(2024, 2, 1)


def _build_examples(articles: DataFrame, target: Column, test_from: date) -> DataFrame:
    """Return each article's hashed ``words``, ``target`` (null if unlabelled) and ``data_split``."""
    split = (
        when(target.isNull() | isnull("pub_date"), OTHER)
        .when(col("pub_date") < test_from, TRAIN)
        .otherwise(TEST)
    )
    texts = deduplicate_articles(
        articles, *TEXT_FIELDS, target.alias("target"), split.alias("data_split")
    )
    return materialize(
        texts.withColumn("words", hash_terms(words(concat_ws(" ", *TEXT_FIELDS)))).drop(
            *TEXT_FIELDS
        )
    )


def _filter_training_examples(examples: DataFrame) -> DataFrame:
    return examples.filter(col("data_split") == TRAIN)


def _explode_training_terms(examples: DataFrame) -> DataFrame:
    return _filter_training_examples(examples).select(
        "target", explode(array_distinct("words")).alias("term")
    )


def predict_sentiment(
    articles: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Return each article's ``predicted`` sentiment, using ridge regression on terms associated with sentiment.

    ``sentiment_filled`` is the provider's value, falling back to the prediction. If no terms are
    selected, the prediction is the training mean, or 0 (neutral) when there is no training data.
    """
    examples = _build_examples(articles, col("sentiment").cast("double"), test_from)
    n_train, mean, stddev = (
        _filter_training_examples(examples)
        .agg(count("*"), avg("target"), stddev_pop("target"))
        .first()
    )
    z_score = try_divide(F.abs(avg("target") - mean) * sqrt(count("*")), lit(stddev))
    term_scores = (
        _explode_training_terms(examples)
        .groupBy("term")
        .agg(count("*").alias("n_articles"), z_score.alias("surprise"))
    )
    vocabulary = select_informative_terms(term_scores)

    if vocabulary:
        normalized = Normalizer(
            p=1.0, inputCol="counts", outputCol="features"
        ).transform(with_term_counts(examples, vocabulary))
        ridge = LinearRegression(
            labelCol="target", regParam=len(vocabulary) / n_train / 10, solver="l-bfgs"
        )
        scored = ridge.fit(_filter_training_examples(normalized)).transform(normalized)
    else:
        scored = examples.withColumn("prediction", lit(mean or 0.0))
    predicted = clamp("prediction", 1.0).alias("predicted")
    imputed = coalesce("target", predicted).alias("sentiment_filled")
    return scored.select("article_id", "data_split", predicted, imputed)


def predict_category(
    articles: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Return each article's ``predicted`` primary category and its ``confidence``, using naive Bayes.

    Both are null when there is no training data.
    """
    examples = _build_examples(articles, get("categories", 0), test_from)
    # Safe to collect: the provider uses a small, fixed set of categories.
    class_counts = dict(
        sorted(_filter_training_examples(examples).groupBy("target").count().collect())
    )
    if class_counts:
        class_names = lit(list(class_counts))
        vectorized = with_term_counts(
            examples,
            select_informative_terms(_score_terms_chi_squared(examples, class_counts)),
        )
        training_data = _filter_training_examples(vectorized).withColumn(
            "label", array_position(class_names, col("target")) - 1
        )
        examples = (
            NaiveBayes(featuresCol="counts").fit(training_data).transform(vectorized)
        )
        predicted = get(class_names, col("prediction").cast("int"))
        confidence = array_max(vector_to_array(col("probability")))
    else:
        predicted = confidence = lit(None)
    return examples.select(
        "article_id",
        "data_split",
        col("target").alias("category"),
        predicted.cast("string").alias("predicted"),
        confidence.cast("double").alias("confidence"),
    )


def _score_terms_chi_squared(
    examples: DataFrame, class_counts: dict[str, int]
) -> DataFrame:
    """Score each term by the standardised chi-squared statistic of its distribution across categories."""
    class_prior = map_from_arrays(
        lit(list(class_counts)), lit(list(class_counts.values()))
    )[col("target")] / sum(class_counts.values())
    n_articles = F.sum("count")
    chi_squared = F.sum(F.pow("count", 2) / class_prior) / n_articles - n_articles
    degrees_of_freedom = max(1, len(class_counts) - 1)
    z_score = (chi_squared - degrees_of_freedom) / math.sqrt(2 * degrees_of_freedom)
    term_class_counts = (
        _explode_training_terms(examples).groupBy("term", "target").count()
    )
    return term_class_counts.groupBy("term").agg(
        n_articles.alias("n_articles"), z_score.alias("surprise")
    )
