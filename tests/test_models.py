"""Tests for model accuracy on held-out data and for the absence of data leakage."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from firmpulse.catalog import get_all_queries
from firmpulse.plans.models import queries
from firmpulse.plans.models.article_labels import (
    TEST_START_DATE,
    predict_category,
    predict_sentiment,
)
from firmpulse.plans.models.symbol_matches import predict_match_probabilities
from firmpulse.plans.models.topics import NO_TOPIC
from firmpulse.plans.models.trading import predict_volumes
from firmpulse.plans.prices.bars import priced_bars
from firmpulse.sources.tables import Tables
from tests.building import (
    BASE_TIME,
    make_article,
    make_bar,
    date_at_offset,
    write_tables,
)
from tests.comparing import assert_same_rows

MODEL_QUERY_NAMES = [
    name
    for name, job in get_all_queries().items()
    if job.__module__ == queries.__name__
]


@pytest.fixture
def tables(spark, data_dir):
    return Tables(spark, data_dir)


def pairwise_ranking_error(labels, scores):
    """Return the fraction of positive-negative pairs that the scores rank incorrectly (1 - ROC AUC)."""
    labels = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return 1 - (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def replace_where(df, condition, column, value):
    return df.withColumn(column, when(condition, value).otherwise(col(column)))


def test_sentiment_model_beats_mean_baseline_without_label_leakage(tables):
    result = predict_sentiment(tables["articles"])
    pdf = result.toPandas()
    train, test = (pdf[pdf["data_split"] == split] for split in ("train", "test"))
    baseline = (
        (test["sentiment_filled"] - train["sentiment_filled"].mean()).abs().mean()
    )
    assert (test["sentiment_filled"] - test["predicted"]).abs().mean() < 0.7 * baseline
    assert pdf["article_id"].is_unique and pdf["predicted"].between(-1, 1).all()

    altered = replace_where(
        tables["articles"],
        col("pub_date") >= TEST_START_DATE,
        "sentiment",
        lit(Decimal(-1)),
    )
    assert_same_rows(
        predict_sentiment(altered).select("article_id", "predicted"),
        result.select("article_id", "predicted"),
    )


def test_category_model_beats_majority_baseline_without_label_leakage(tables):
    result = predict_category(tables["articles"])
    pdf = result.toPandas()
    train, test = (pdf[pdf["data_split"] == split] for split in ("train", "test"))
    baseline = (test["category"] == train["category"].mode()[0]).mean()
    assert (test["category"] == test["predicted"]).mean() > baseline + 0.4
    assert (
        pdf["predicted"].isin(train["category"]).all()
        and pdf["confidence"].between(0, 1).all()
    )

    altered = replace_where(
        tables["articles"],
        col("pub_date") >= TEST_START_DATE,
        "categories",
        lit(["unheard of"]),
    )
    columns = ["article_id", "predicted", "confidence"]
    assert_same_rows(predict_category(altered).select(columns), result.select(columns))


def test_match_probability_beats_raw_score_without_label_leakage(tables):
    result = predict_match_probabilities(
        tables["symbol_responses"], tables["tracked_symbols"]
    )
    labeled = result.toPandas().dropna(subset="is_tracked")
    assert (
        pairwise_ranking_error(labeled["is_tracked"], labeled["probability"])
        < pairwise_ranking_error(labeled["is_tracked"], labeled["score"]) / 2
    )

    is_company = (
        col("company_name")
        == labeled.loc[labeled["is_tracked"].astype(bool), "company_name"].min()
    )
    altered = predict_match_probabilities(
        tables["symbol_responses"],
        replace_where(tables["tracked_symbols"], is_company, "stock_symbol", "?"),
    )
    assert_same_rows(
        altered.where(is_company).drop("is_tracked"),
        result.where(is_company).drop("is_tracked"),
    )


def test_volume_forecast_beats_naive_baseline_without_lookahead(tables):
    result = predict_volumes(priced_bars(tables["daily_bars"]))
    pdf = result.toPandas()
    error, naive_error = (
        np.log(pdf[column] / pdf["volume"]).abs().mean()
        for column in ("forecast", "previous_volume")
    )
    assert error < 0.9 * naive_error

    cutoff = date(2024, 1, 17)
    altered = replace_where(
        tables["daily_bars"], col("trade_date") >= cutoff, "volume", col("volume") * 9
    )
    assert_same_rows(
        *(
            df.where(col("trade_date") <= cutoff).drop("volume")
            for df in (predict_volumes(priced_bars(altered)), result)
        )
    )


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    pdf = queries.segment_symbols(spark, data_dir).toPandas()
    features = pd.concat([pdf["typical_move"], np.log(pdf["typical_turnover"])], axis=1)
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(pdf["segment"]).transform("mean")
    assert set(pdf["segment"]) == set(range(5))
    assert (residuals**2).to_numpy().sum() < 0.4 * (features**2).to_numpy().sum()


def test_synthetic_news_effect_is_learned_only_if_news_is_ingested_on_time(
    spark, tmp_path
):
    rng = random.Random(0)
    bars = []
    articles = []
    price = 100.0
    for day in range(300):
        polarity = rng.choice([-1, 1])
        bars.append(make_bar("ACM", day, price))
        articles.append(
            make_article(
                day,
                "Acme",
                BASE_TIME + timedelta(days=day),
                sentiment=str(0.8 * polarity),
            )
        )
        price *= 1 + 0.02 * polarity + rng.gauss(0, 0.01)

    def predict_by_split(delay):
        input_dir = write_tables(
            tmp_path / str(delay),
            company_aliases=[("Acme",)],
            tracked_symbols=[("1", "Acme", "Acme", "ACM")],
            daily_bars=bars,
            articles=[
                {**row, "ingested_at": row["published_at"] + timedelta(days=delay)}
                for row in articles
            ],
        )
        return (
            queries.predict_moves_from_news(
                spark, input_dir, test_from=date_at_offset(200)
            )
            .toPandas()
            .groupby("data_split")
        )

    on_time = predict_by_split(delay=0)
    late = predict_by_split(delay=1)
    assert on_time.get_group("test").eval("predicted_rise == rose").mean() > 0.9
    assert late.get_group("test").eval("predicted_rise == rose").mean() < 0.65
    assert on_time.get_group("other")["trade_date"].tolist() == [date_at_offset(299)]


def test_synthetic_topics_are_recovered_across_languages(spark, tmp_path):
    # Synthetic articles: each samples its words from one topic in one language.
    topics = {
        "labor": {
            "eng": ["strike", "wages", "union", "shift"],
            "deu": ["streik", "löhne", "tarif", "schicht"],
        },
        "deals": {
            "eng": ["merger", "stake", "offer", "buyout"],
            "deu": ["fusion", "anteil", "angebot", "kauf"],
        },
        "power": {
            "eng": ["grid", "solar", "fuel", "wind"],
            "deu": ["netz", "sonne", "kohle", "strom"],
        },
    }
    rng, articles = random.Random(0), []
    for i in range(900):
        topic, lang = list(topics)[i % 3], rng.choice(["eng", "deu"])
        headline, *body = rng.sample(topics[topic][lang], 3)
        published_at = BASE_TIME + timedelta(days=rng.randrange(28))
        articles.append(
            make_article(
                i,
                f"{topic}corp {headline} {i}",
                published_at,
                body=" ".join(body),
                lang=lang,
            )
        )
    input_dir = write_tables(
        tmp_path,
        company_aliases=[(f"{topic}corp",) for topic in topics],
        articles=articles,
    )
    topic_shares = queries.discover_news_topics(spark, input_dir, n_topics=3).toPandas()

    np.testing.assert_allclose(
        topic_shares.groupby(["company_name", "month_start"])["topic_share"].sum(), 1
    )
    top_topics = topic_shares.loc[
        topic_shares.groupby("company_name")["topic_share"].idxmax()
    ]
    assert {
        row.company_name: set(row.topic_terms.split())
        for row in top_topics.itertuples()
    } == {
        f"{topic}corp": {*words["eng"], *words["deu"]}
        for topic, words in topics.items()
    }


def test_events_group_across_languages_and_duplicates_but_not_categories_or_weeks(
    spark, tmp_path
):
    def make_event_article(article_id, title, hours, category=None, **overrides):
        categories = [category] if category else None
        return make_article(
            article_id,
            title,
            BASE_TIME + timedelta(hours=hours),
            categories=categories,
            **{"has_event": True, **overrides},
        )

    training_articles = [
        make_event_article(
            100 + n,
            *(
                ("strike Streik", -900, "labor")
                if n % 2
                else ("merger Fusion", -900, "deals")
            ),
        )
        for n in range(40)
    ]
    articles = [
        make_event_article(1, "Strike at Acme", 8, "labor"),
        make_event_article(2, "Streik bei Acme", 10, lang="deu"),
        make_event_article(3, "Acme strike goes on", 15, "labor"),
        make_event_article(
            4, "Strike at Acme", 200, original_article_id=1, has_event=False
        ),
        make_event_article(5, "Acme plans a merger", 9),
        make_event_article(6, "Another strike at Acme", 170, "labor"),
        make_event_article(
            7, "Working at Acme: a portrait", 9, "labor", has_event=False
        ),
    ]
    input_dir = write_tables(
        tmp_path, company_aliases=[("Acme",)], articles=training_articles + articles * 2
    )
    events = queries.group_articles_into_events(spark, input_dir).select(
        "article_id", "event_id", "event_size"
    )
    assert_same_rows(
        events,
        [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 1), (6, 6, 1), (7, 7, 1)],
    )


def test_context_disambiguates_companies_and_common_words(spark, tmp_path):
    training_titles = [
        "Delta Air adds flights, pilots and airports",
        "Delta Steel fires furnaces, mills and coils",
        "Birds nest in river marshes",
    ]
    ambiguous = {
        1: ("Delta needs pilots for flights to airports", "Delta Air"),
        2: ("Delta closes mills and furnaces for coils", "Delta Steel"),
        3: ("Birds of the river delta nest in marshes", None),
    }
    articles = [make_article(100 + i, training_titles[i % 3]) for i in range(300)]
    articles += [
        make_article(article_id, title) for article_id, (title, _) in ambiguous.items()
    ]
    input_dir = write_tables(
        tmp_path,
        company_aliases=[("Delta Air", "Delta"), ("Delta Steel", "DELTA")],
        articles=articles,
    )
    resolved = {
        row.article_id: row.company_name
        for row in queries.disambiguate_mentions(spark, input_dir).collect()
    }
    assert [resolved[article_id] for article_id in ambiguous] == [
        company for _, company in ambiguous.values()
    ]
    assert (resolved[100], resolved[101]) == ("Delta Air", "Delta Steel")


@pytest.mark.parametrize("name", MODEL_QUERY_NAMES)
def test_model_handles_empty_training_set(spark, tmp_path, name):
    input_dir = write_tables(
        tmp_path,
        company_aliases=[("Acme",)],
        articles=[make_article(1, None, at=None)],
        daily_bars=[make_bar("A", 0, 1)],
    )
    assert get_all_queries()[name](spark, input_dir).count() == (
        name in ("impute_sentiment", "classify_articles")
    )


def test_every_company_keeps_its_topics_with_large_vocabulary(spark, tmp_path):
    # Synthetic articles: twelve companies with 128 terms each, plus one company with no terms.
    rng = random.Random(1)
    articles = [make_article(0, "Silent")]
    for i in range(1, 1200):
        company_terms = [f"term{i % 12}x{term}" for term in rng.sample(range(128), 30)]
        published_at = BASE_TIME + timedelta(days=rng.randrange(28))
        articles.append(
            make_article(
                i,
                f"firm{i % 12} {company_terms[0]}",
                published_at,
                body=" ".join(company_terms),
            )
        )
    names = ["Silent", *(f"firm{i}" for i in range(12))]
    input_dir = write_tables(
        tmp_path, company_aliases=[(name,) for name in names], articles=articles
    )
    topic_shares = queries.discover_news_topics(spark, input_dir).toPandas()

    assert topic_shares.groupby("company_name")[
        "topic_share"
    ].sum().to_dict() == pytest.approx(dict.fromkeys(names, 1))
    top_topics = topic_shares.loc[
        topic_shares.groupby("company_name")["topic_share"].idxmax()
    ].set_index("company_name")
    assert (
        top_topics["topic_no"].is_unique
        and top_topics.loc["Silent", "topic_no"] == NO_TOPIC
    )


def test_unrelated_articles_with_same_day_and_category_are_separate_events(
    spark, tmp_path
):
    titles = {
        1: ("Acme buys a bakery chain in Lyon", "eng"),
        2: ("Acme sells its mining unit in Chile", "eng"),
        3: ("Acme trennt sich vom Bergbau in Chile", "deu"),
        4: ("Bakery group goes to Acme", "eng"),
    }
    articles = [
        make_article(n, title, lang=lang, categories=["deals"])
        for n, (title, lang) in titles.items()
    ]
    input_dir = write_tables(tmp_path, company_aliases=[("Acme",)], articles=articles)
    events = queries.group_articles_into_events(spark, input_dir).select(
        "article_id", "event_id"
    )
    assert_same_rows(events, [(1, 1), (2, 2), (3, 2), (4, 1)])


def test_stock_without_news_gets_forecast(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        tracked_symbols=[("1", "Acme", "Acme", "ACM")],
        daily_bars=[make_bar("ACM", n, 10 + n) for n in range(9)],
    )
    [forecast] = (
        queries.predict_moves_from_news(spark, input_dir)
        .where("data_split = 'other'")
        .collect()
    )
    assert (forecast.trade_date, forecast.n_recent_articles) == (
        date_at_offset(8),
        0,
    ) and 0 < forecast.rise_probability < 1
