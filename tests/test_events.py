"""Tests for shuffle size when clustering stories that share an `occasion` key into events."""

from firmpulse.operators import joins
from firmpulse.plans.models import events
from tests.building import BASE_TIME, make_df


def test_terms_absent_from_headlines_are_not_shuffled(spark, as_if_large, monkeypatch):
    shuffled_row_counts = {}
    original_salted_rows = joins.SaltedRows

    def spy_salted_rows(df, on):
        shuffled_row_counts[tuple(on)] = df.count()
        return original_salted_rows(df, on)

    monkeypatch.setattr(joins, "SaltedRows", spy_salted_rows)
    report_rows = [(n, n // 2, BASE_TIME, n, n) for n in range(20)]
    reports_df = make_df(
        spark,
        "article_id long, occasion long, told_at timestamp_ntz, story_id long, node long",
        report_rows,
    )
    text_rows = [
        (n, "eng", [f"head{n}"], [f"head{n - 1}", *(f"word{i}" for i in range(100))])
        for n in range(20)
    ]
    texts_df = make_df(
        spark,
        "article_id long, lang string, headline array<string>, body array<string>",
        text_rows,
    )

    edges = (
        events._link_related_stories(reports_df, texts_df)
        .filter("node != neighbour")
        .collect()
    )
    assert sorted(edges) == [(n, n - 1) for n in range(1, 20, 2)]
    assert shuffled_row_counts["occasion", "term"] < 100
