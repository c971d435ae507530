"""Tests for benchmark decontamination, checked against brute-force n-gram matching."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from firmpulse.llm import decontamination, queries
from firmpulse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from firmpulse.llm.words import TokenizedTexts
from firmpulse.statements import build_statement
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents_df,
    sort_rows,
    generate_random_text,
    with_clashing_columns,
)

QUESTION = "Which river flows through the old town of Köln, and into which sea?"


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def brute_force_contamination(text, items):
    def tokenize(raw_text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("shard_bytes", [2**20, 300])
def test_matches_brute_force_regardless_of_shard_size(spark, shard_bytes):
    rng = random.Random(1)
    items = [
        (i, generate_random_text(rng, n, 30))
        for i, n in enumerate([2, 3, 9, 10, 11, 25, 60])
    ]
    items += [
        (10, QUESTION),
        (10, QUESTION),
        (11, QUESTION),
        (12, None),
        (13, "?!"),
        (None, "no id here"),
    ]
    rows = [
        (
            i,
            f"{generate_random_text(rng, 20, 30)} {rng.choice(items)[1] or ''}"[
                : 60 + 5 * i
            ],
        )
        for i in range(60)
    ]
    rows += [
        (None, "NO-ID, here"),
        (70, None),
        (71, ""),
        (72, QUESTION.upper()),
        (73, QUESTION),
        (73, QUESTION),
    ]
    rows += [
        (74, QUESTION[:28]),
        (75, QUESTION[28:]),
        (76, f"{generate_random_text(rng, 300_000)} {QUESTION} {'x' * 10**6}"),
    ]
    result = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        shard_bytes=shard_bytes,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    ]
    assert sort_rows(result.drop("spans").collect()) == sort_rows(expected)


@pytest.mark.parametrize("shard_bytes", [2**20, 10])
def test_removes_spans_by_character_offset(spark, shard_bytes):
    docs = make_documents_df(
        spark,
        [
            (1, f"Größe 😀: {QUESTION} Rhine delta. Stay; rhine DELTA"),
            (2, "clean"),
            (3, None),
        ],
    )
    items = make_benchmark_df(
        spark, [(1, QUESTION), (2, "Rhine delta"), (3, "sea rhine")]
    )
    cleaned_df = remove_contaminated_spans(docs, items, shard_bytes=shard_bytes)
    assert sort_rows(cleaned_df.collect()) == [
        (1, "Größe 😀: . Stay; "),
        (2, "clean"),
        (3, None),
    ]


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs = with_clashing_columns(
        make_documents_df(
            spark, [(1, QUESTION), (2, "clean"), (2, "clean"), (None, None)]
        )
    )
    cleaned_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, QUESTION)]))
    assert cleaned_df.columns == docs.columns
    assert sort_rows(cleaned_df.collect()) == [(2, "clean", *CLASHING_NAMES)] * 2 + [
        (None, None, *CLASHING_NAMES)
    ]


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
        ).count()
        == 0
    )
    result = find_contamination(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert sort_rows(result.collect()) == [(1, 13, 0, [], [])]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes",
        property(lambda self: np.zeros(len(self.starts), np.uint64)),
    )
    index = decontamination._WindowHashIndex(pa.array([7]), [b"one two"], 10)
    hits = decontamination._find_hits(
        TokenizedTexts([b"three four", b"one, two", b"one", b"two"]), index
    )
    assert hits.field("item_ids").to_pylist() == [[], [7], [], []]


def test_report_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, data_dir),
        build_statement("benchmark_contamination"),
        data_dir,
    )
