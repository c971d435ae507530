"""Tests for the company-day term matrix used in topic modeling."""

from collections import Counter

import pytest

from firmpulse.plans.models import topics
from tests.building import date_at_offset, make_df


def test_terms_of_high_volume_day_are_pre_aggregated(spark, monkeypatch):
    monkeypatch.setattr(topics, "_BUSY_ARTICLES", 4)
    mention_rows = [
        ("Acme", article_id, date_at_offset(article_id // 8), article_id)
        for article_id in range(10)
    ]
    mentions_df = make_df(
        spark,
        "company_name string, article_id long, pub_date date, story long",
        mention_rows,
    )
    token_rows = [
        (article_id, "eng", ["strike"], ["wages"]) for article_id in range(10)
    ]
    tokens_df = make_df(
        spark,
        "article_id long, lang string, headline array<string>, body array<string>",
        token_rows,
    )

    entries = topics._build_company_day_matrix(mentions_df, tokens_df).collect()
    cell_totals = Counter()
    for entry in entries:
        cell_totals.update({(entry.row, term): entry.value for term in entry.column})
    assert sorted(cell_totals.values()) == pytest.approx([1, 1, 2, 2])
    assert len(entries) == 4
