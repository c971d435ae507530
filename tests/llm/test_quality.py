"""Test the label model on simulated labeling functions and the classifier on held-out manual labels."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmpulse.llm import queries
from firmpulse.llm.quality import (
    LabelModel,
    fit_quality_model,
    filter_by_quality,
    learn_abusive_words,
    score_quality,
    compute_text_statistics,
)
from firmpulse.llm.words import CASE_SENSITIVE_TABLE, TokenizedTexts
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents_df,
    sort_rows,
    with_clashing_columns,
)

CLEAN_TEXT = "The committee met on Tuesday, and agreed to repair the bridge before the first snow of the winter."


@pytest.fixture(scope="module")
def model(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    return fit_quality_model(docs_df.filter("doc_id % 2 = 0"), max_training_texts=400)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(6)
    accuracy_on_good = np.array([0.97, 0.9, 0.8, 0.95, 0.5])
    accuracy_on_bad = np.array([0.9, 0.6, 0.85, 0.4, 0.5])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_statistics_do_not_cross_text_boundaries():
    statistics = compute_text_statistics(
        TokenizedTexts([b"go", b"go go go GO | now!!", b""], CASE_SENSITIVE_TABLE)
    )
    assert statistics["n_words"].tolist() == [1, 6, 0]
    assert statistics["stutter_share"].tolist() == [0, 2 / 6, 0]
    assert statistics["repeated_pair_share"].tolist() == [0, 1 / 6, 0]
    assert statistics["letterless_word_share"].tolist() == [0, 1 / 6, 0]
    assert statistics["symbol_share"].tolist() == [0, 3 / 14, 0]
    assert statistics["capital_share"].tolist() == [0, 2 / 11, 0]


def test_held_out_scores_agree_with_labels(spark, data_dir, model):
    held_out_df = queries.read_table(spark, data_dir, "documents").filter(
        "doc_id % 2 = 1"
    )
    scored = (
        score_quality(held_out_df, model)
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.score >= 0.5 for row in scored if row.quality]) >= 0.99
    assert np.mean([row.score < 0.5 for row in scored if not row.quality]) >= 0.95


def test_detects_abuse_in_documents_with_held_out_labels(spark, data_dir, model):
    larger_data_dir = str(Path(data_dir).with_name("sf0.1"))
    docs_df, labels_df = (
        queries.read_table(spark, larger_data_dir, name)
        for name in ("documents", "labels")
    )
    abusive_words = learn_abusive_words(docs_df, labels_df.filter("doc_id % 3 > 0"))
    scored = (
        score_quality(docs_df, model, abusive_words=abusive_words)
        .join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    # A few hundred toxic examples do not cover every abusive word in the less common languages.
    assert np.mean([row.abusive and not row.keep for row in scored if row.toxic]) >= 0.8
    assert (
        np.mean([row.keep for row in scored if row.quality and not row.toxic]) >= 0.99
    )


def test_detects_abusive_passage_in_long_text(spark, model):
    # Each key lists the positions of synthetic insults in a 20,000-word text.
    cases = {
        range(9000, 9079): True,
        (499, 998): True,
        (499, 999): False,
        (0, 19_999): False,
        (1, 19_998): False,
    }
    texts = [
        " ".join("idiot" if i in positions else "word" for i in range(20_000))
        for positions in cases
    ]
    scored = score_quality(
        make_documents_df(spark, list(enumerate(texts)), 1), model, 0, ["idiot"]
    ).collect()
    assert [(row.abusive, row.keep) for row in sorted(scored)] == [
        (abusive, not abusive) for abusive in cases.values()
    ]


def test_handles_edge_case_rows(spark, model):
    # Synthetic low-quality and abusive texts.
    bad_texts = [
        "buy " * 200,
        "FREE!! OFFER!! NOW!! " * 9,
        "home | news | shop | help | " * 5,
        f"{CLEAN_TEXT} Stupid idiot.",
    ]
    long_text = " ".join(
        random.Random(7).choices(
            CLEAN_TEXT.split() + [f"word{c}" for c in "abcdefghij"], k=300_000
        )
    )
    good_rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, CLEAN_TEXT),
        (2, "Yes."),
        (3, long_text),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark,
            [*good_rows, (4, None), (5, ""), (6, " \n"), *enumerate(bad_texts, 7)],
        )
    )
    filtered_df = filter_by_quality(docs_df, model, abusive_words=["idiot", "stupid"])
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.collect()) == sort_rows(
        (*row, *CLASHING_NAMES) for row in good_rows
    )
    assert tuple(score_quality(docs_df, model).filter("doc_id = 4").first()) == (
        4,
        0,
        0,
        False,
        False,
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [(1, CLEAN_TEXT)],
        [(1, CLEAN_TEXT), (2, CLEAN_TEXT[30:]), (None, "Hello there")],
    ],
)
def test_model_trained_without_negative_examples_keeps_documents(spark, rows):
    fitted_model = fit_quality_model(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert score_quality(make_documents_df(spark, []), fitted_model).count() == 0
    scored_df = score_quality(
        make_documents_df(spark, [(1, CLEAN_TEXT), (2, "Something else entirely.")]),
        fitted_model,
    )
    assert scored_df.agg(F.min("keep")).first()[0]
