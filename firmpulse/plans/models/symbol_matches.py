"""Predict which search candidates are a company's stock, using the manually curated symbols as labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    log,
    pmod,
    size,
    try_divide,
)

from firmpulse.functions.text import null_to_empty, phrase, words
from firmpulse.operators.ranking import latest
from firmpulse.plans.ingest.symbols import get_latest_matches
from firmpulse.plans.models.linear import fit_logistic_regression
from firmpulse.sources.scratch import materialize


def _build_features() -> dict[str, Column]:
    """Build features for a candidate's name similarity, listing type and rank among the company's candidates."""
    company_name = null_to_empty("company_name")
    stock_name = null_to_empty("stock_name")
    max_length = greatest(
        length(phrase(company_name)), length(phrase(stock_name)), lit(1)
    )
    n_shared_words = size(array_intersect(words(company_name), words(stock_name)))
    # A company's candidates all come from one response, so each window partition is small.
    company_window = Window.partitionBy("company_name")
    features = {
        "provider_score": col("score"),
        "score_gap": F.max("score").over(company_window) - col("score"),
        "n_rivals": log(count("*").over(company_window)),
        "spelling": 1
        - levenshtein(phrase(company_name), phrase(stock_name)) / max_length,
        "own_words_found": try_divide(n_shared_words, size(words(company_name))),
        "offered_words_found": try_divide(n_shared_words, size(words(stock_name))),
        "is_equity": col("stock_type") == "Equity",
        "has_exchange_suffix": col("symbol").contains("."),
        "has_digit": col("symbol").rlike(r"\d"),
        "is_first": col("match_no") == 1,
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def predict_match_probabilities(
    responses: DataFrame, tracked_symbols: DataFrame, n_folds: int = 3
) -> DataFrame:
    """Return each candidate from the latest searches with the ``probability`` that it would be tracked.

    Companies are hashed into folds by name, and each fold is scored by a model trained on the others.
    These out-of-fold predictions are an independent check even for companies that are already tracked.
    """
    match_key = ["company_name", "symbol"]
    matches = get_latest_matches(responses).withColumnRenamed(
        "request_key", "company_name"
    )
    positive_labels = (
        tracked_symbols.select("company_name", "stock_symbol", lit(True))
        .toDF(*match_key, "is_kept")
        .distinct()
    )
    reviewed_companies = tracked_symbols.select(
        "company_name", lit(False).alias("if_not_kept")
    ).distinct()
    features = _build_features()
    candidates = materialize(
        latest(
            matches.dropna(subset=["symbol", "score"]), match_key, ["score", "match_no"]
        )
        .withColumns(features)
        .join(reviewed_companies, "company_name", "left")
        .join(positive_labels, match_key, "left")
        .withColumn("is_tracked", coalesce("is_kept", "if_not_kept"))
        .withColumn("fold", pmod(F.hash("company_name"), lit(n_folds)))
    )
    training_sets = (candidates.filter(col("fold") != fold) for fold in range(n_folds))
    fold_predictions = [
        fit_logistic_regression(training_set, list(features), "is_tracked")
        for training_set in training_sets
    ]
    return candidates.select(
        *match_key,
        "score",
        "is_tracked",
        get(array(fold_predictions), "fold").alias("probability")
    )
