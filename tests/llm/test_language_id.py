"""Test language identification on held-out documents and against a per-n-gram reference implementation."""

import re
from collections import Counter

import numpy as np
import pytest

from firmpulse.llm import queries
from firmpulse.llm.language_id import (
    DIMENSIONS,
    encode_ngrams,
    fit_prototypes,
    identify_languages,
)
from tests.llm.corpora import make_documents_df, sort_rows, with_clashing_columns

SENTENCES = {
    "de": "Die Kinder spielen im Garten, während die Eltern über das schöne Wetter sprechen.",
    "en": "The children are playing in the garden while their parents talk about the weather.",
    "ru": "Дети играют в саду, пока родители говорят о хорошей погоде.",
}


def make_training_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def encode_ngram(ngram):
    return sum(
        (ord(char) if char != " " else 0) << 21 * position
        for position, char in enumerate(ngram)
    )


def compute_language_profile(text):
    normalized = f" {' '.join(re.findall(r'[^ ,.0-9]+', text.lower()))} "
    counts = Counter(normalized[i : i + 3] for i in range(len(normalized) - 2))
    profile = sum(
        round(3 * n**0.5)
        * encode_ngrams(np.array([encode_ngram(g)]), DIMENSIONS)[0].astype(float)
        for g, n in counts.items()
    )
    return profile / np.linalg.norm(profile)


def test_ngram_encoding_is_order_sensitive():
    vectors = encode_ngrams(
        np.array(
            [encode_ngram(ngram) for ngram in ("abc", "acb", "abd", "aab", "ccb")]
        ),
        DIMENSIONS,
    )
    cosines = vectors.astype(float) @ vectors.T / DIMENSIONS
    assert np.abs(cosines - np.eye(5)).max() < 0.1


def test_scores_match_cosine_similarity_of_language_profiles(spark):
    prototypes = fit_prototypes(make_training_df(spark, list(SENTENCES.items())))
    texts = {
        "de": "DIE schönen  Gärten 12",
        "en": "the other weather",
        "ru": "родители",
    }
    predictions = sorted(
        identify_languages(
            make_documents_df(spark, list(enumerate(texts.values())), 1), prototypes
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == list(texts)
    assert [row.score for row in predictions] == pytest.approx(
        [
            compute_language_profile(texts[lang])
            @ compute_language_profile(SENTENCES[lang])
            for lang in texts
        ]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *SENTENCES.items(),
        ("twin", SENTENCES["en"]),
        (None, "no language"),
        ("xx", None),
        ("yy", "123"),
    ]
    prototypes = fit_prototypes(with_clashing_columns(make_training_df(spark, rows)))
    assert prototypes.languages == ["de", "en", "ru", "twin"]
    long_text = SENTENCES["en"] * 50 + SENTENCES["de"] * 30_000
    docs_df = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 ?!"),
            (4, "the"),
            (4, "the"),
            (None, "в"),
            (5, long_text),
        ],
    )
    predictions = identify_languages(
        with_clashing_columns(docs_df), prototypes
    ).collect()
    assert sort_rows(row[:2] for row in predictions) == [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "en"),
        (4, "en"),
        (5, "de"),
        (None, "ru"),
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )


def test_handles_empty_input(spark):
    prototypes = fit_prototypes(make_training_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), prototypes).count() == 0
    assert sort_rows(
        identify_languages(
            make_documents_df(spark, [(1, "text")]), prototypes
        ).collect()
    ) == [(1, "und", 0)]


def test_accuracy_on_held_out_documents(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    predictions_df = queries.predicted_languages(spark, data_dir).join(
        docs_df, "doc_id"
    )
    held_out = predictions_df.filter("held_out").select("lang", "lang_pred").collect()
    assert len(held_out) > 250
    assert np.mean([lang == predicted for lang, predicted in held_out]) >= 0.98
