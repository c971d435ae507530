"""Predict from news and prices whether a stock rises on the next trading day.

Predictions are made as of the evening before that day. They use bars up to the last close and articles
both published and ingested by then, which includes weekend news not yet reflected in any price.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    log1p,
    when,
)

from firmpulse.functions.numbers import clamp
from firmpulse.operators.joins import lookup_join
from firmpulse.plans.impact.alignment import (
    get_company_symbols,
    join_company_symbols,
    find_adjacent_bars,
)
from firmpulse.plans.models.article_labels import OTHER, TEST, TRAIN
from firmpulse.plans.models.linear import fit_logistic_regression
from firmpulse.plans.news.coverage import aggregate_daily_sentiment
from firmpulse.plans.prices.bars import symbol_date_window, with_returns
from firmpulse.plans.prices.peers import RETURN_LIMIT
from firmpulse.sources.scratch import materialize

MOVES_TEST_START_DATE = date(2024, 1, 20)
RECENT_BARS = 5

_BAR_KEY = ["company_name", "symbol", "trade_date"]
_PRICE_FEATURES = ["last_move", "recent_move", "recent_swing"]


def _build_price_features(bars: DataFrame) -> DataFrame:
    """Compute each bar's recent returns, at roughly unit scale, and the label: whether the next bar ``rose``."""
    scaled_return = coalesce(
        clamp("daily_return", RETURN_LIMIT) / RETURN_LIMIT, lit(0.0)
    )
    trailing_window = symbol_date_window().rowsBetween(
        1 - RECENT_BARS, Window.currentRow
    )
    return with_returns(bars).select(
        "symbol",
        "trade_date",
        lead("trade_date").over(symbol_date_window()).alias("next_date"),
        (lead("price").over(symbol_date_window()) > col("price")).alias("rose"),
        scaled_return.alias("last_move"),
        F.sum(scaled_return).over(trailing_window).alias("recent_move"),
        avg(F.abs(scaled_return)).over(trailing_window).alias("recent_swing"),
    )


def _aggregate_news_per_bar(daily_sentiment: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate news from each bar's date until the next bar's. ``fresh_*`` covers only news after the bar's date."""
    is_after_bar_date = ~col("after").eqNullSafe(col("pub_date"))
    return (
        lookup_join(
            daily_sentiment,
            find_adjacent_bars(daily_sentiment, bars, col("trade_date")),
            ["symbol", "pub_date"],
        )
        .withColumn(
            "trade_date",
            when(is_after_bar_date, col("before")).otherwise(col("pub_date")),
        )
        .groupBy(_BAR_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_articles", "n_scored", "sentiment_sum")
            ),
            *(
                F.sum(when(is_after_bar_date, col(name))).alias(f"fresh_{name}")
                for name in ("n_scored", "sentiment_sum")
            ),
        )
    )


def _smoothed_sentiment(sentiment_sum: Column, n_scored: Column) -> Column:
    """Return the mean sentiment shrunk toward neutral, so that a single article carries less weight."""
    return sentiment_sum.cast("double") / (n_scored + 1)


def predict_rise_probabilities(
    aliases: DataFrame,
    articles: DataFrame,
    tracked_symbols: DataFrame,
    bars: DataFrame,
    test_from: date = MOVES_TEST_START_DATE,
) -> DataFrame:
    """Predict the probability of a rise per company, symbol and bar since the first news date, with or without news.

    The model is trained on moves completed before ``test_from``; later moves form the test set. A symbol's
    latest bar has no label yet, so its row is the live forecast.
    """
    available_date = greatest("pub_date", col("ingested_at").cast("date"))
    available_articles = articles.filter(isnotnull("pub_date")).withColumn(
        "pub_date", available_date
    )
    daily_sentiment = materialize(
        join_company_symbols(
            aggregate_daily_sentiment(aliases, available_articles), tracked_symbols
        )
    )
    is_in_news_period = coalesce(
        col("next_date") > daily_sentiment.agg(F.min("pub_date")).scalar(), lit(True)
    )
    price_features = materialize(_build_price_features(bars).filter(is_in_news_period))

    company_bars = lookup_join(
        get_company_symbols(tracked_symbols), price_features, ["symbol"]
    )
    trailing_window = (
        Window.partitionBy("company_name", "symbol")
        .orderBy("trade_date")
        .rowsBetween(1 - RECENT_BARS, 0)
    )
    news_features = {
        "tone": _smoothed_sentiment(col("sentiment_sum"), col("n_scored")),
        "fresh_tone": _smoothed_sentiment(
            col("fresh_sentiment_sum"), col("fresh_n_scored")
        ),
        "recent_tone": _smoothed_sentiment(
            F.sum("sentiment_sum").over(trailing_window),
            F.sum("n_scored").over(trailing_window),
        ),
        "attention": log1p("n_articles"),
    }
    split = (
        when(isnull("rose"), OTHER)
        .when(col("next_date") < test_from, TRAIN)
        .otherwise(TEST)
    )
    examples = materialize(
        company_bars.join(
            _aggregate_news_per_bar(daily_sentiment, price_features), _BAR_KEY, "left"
        )
        .fillna(0)
        .withColumns(
            {
                **news_features,
                "n_recent_articles": F.sum("n_articles").over(trailing_window),
            }
        )
        .withColumn("data_split", split)
    )
    training_set = examples.filter(col("data_split") == TRAIN)
    probability = fit_logistic_regression(
        training_set, [*news_features, *_PRICE_FEATURES], "rose"
    )
    return examples.select(
        *_BAR_KEY,
        "next_date",
        "n_recent_articles",
        "data_split",
        probability.alias("rise_probability"),
        (probability > 0.5).alias("predicted_rise"),
        "rose",
    )
