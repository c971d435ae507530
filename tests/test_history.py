"""Tests that history loads are idempotent and independent of load order."""

from datetime import timedelta
from decimal import Decimal

from firmpulse.plans.history.corpus import ArticleCorpus
from firmpulse.plans.history.loads import Load, split_into_loads
from firmpulse.plans.history.news import NewsArchive
from firmpulse.plans.history.quotes import QuoteHistory, QuoteLoads
from firmpulse.plans.history.symbols import SymbolHistory
from tests.building import (
    BASE_TIME,
    make_article,
    make_bar,
    date_at_offset,
    match,
    make_symbol_payload,
    make_response,
    make_news_payload,
    make_daily_series_payload,
    make_df,
)
from tests.comparing import assert_same_rows


def timestamp_at_day(day_offset):
    return BASE_TIME + timedelta(days=day_offset)


def make_daily_loads(spark, *payloads):
    """Build one load per payload on consecutive days, using the day offset as the response ID."""
    rows = [
        make_response(
            "Acme",
            payload,
            response_id=day_offset,
            fetched_at=timestamp_at_day(day_offset),
        )
        for day_offset, payload in enumerate(payloads)
    ]
    return list(
        split_into_loads(
            make_df(spark, "quote_responses", rows + rows[:1]), "fetched_at"
        )
    )


def test_replaying_load_adds_only_late_arriving_responses(spark, tmp_path):
    (load,) = make_daily_loads(
        spark, make_daily_series_payload(("2024-02-01", "1", "1"))
    )
    late_df = make_df(
        spark,
        "quote_responses",
        [
            make_response(
                "Acme",
                make_daily_series_payload(("2024-02-01", "1", "1")),
                response_id=9,
            )
        ],
    )
    quote_loads = QuoteLoads(spark, str(tmp_path / "loads"))
    quote_loads.add_responses(load)
    quote_loads.add_responses(Load(load.start, load.rows.union(late_df)))
    assert_same_rows(
        quote_loads.read().select("response_id", "load_date"),
        [(0, date_at_offset(0)), (9, date_at_offset(0))],
    )


def test_upsert_keeps_latest_version_regardless_of_load_order(spark, tmp_path):
    first, second = make_daily_loads(
        spark,
        make_daily_series_payload(("2024-02-01", "2", "2"), ("2024-01-31", "2", "2")),
        make_daily_series_payload(("2024-01-31", "", "3")),
    )
    history = QuoteHistory(spark, str(tmp_path))
    for load in (second, first, first):
        history.add_responses(load)
    history.add_bars(
        make_df(spark, "daily_bars", [make_bar("Acme", 0, 1), make_bar("Acme", -2, -1)])
    )
    assert_same_rows(
        history.read().select("trade_date", "price", "origin"),
        [
            (date_at_offset(0), Decimal(2), "response"),
            (date_at_offset(-1), None, "response"),
            (date_at_offset(-2), Decimal(1), "history"),
        ],
    )


def test_news_archive_does_not_double_count_responses(spark, tmp_path):
    first, second = make_daily_loads(
        spark,
        make_news_payload({"url": "a", "title": "Old"}),
        make_news_payload({"url": "a", "title": "New"}, {"url": "a", "title": "Again"}),
    )
    archive = NewsArchive(spark, str(tmp_path))
    archive.add_responses(second)
    archive.add_responses(first)
    archive.compact()
    archive.add_responses(Load(first.start, first.rows.union(second.rows)))
    assert_same_rows(
        archive.read().select("first_seen", "last_seen", "n_loads", "title"),
        [(timestamp_at_day(0), timestamp_at_day(1), 2, "New")],
    )


def test_late_responses_split_and_extend_validity_periods(spark, tmp_path):
    match_payload = make_symbol_payload(match("ACM"))
    earliest, first, no_match, outage, last = make_daily_loads(
        spark,
        match_payload,
        match_payload,
        make_symbol_payload(),
        "<html>",
        match_payload,
    )
    history = SymbolHistory(spark, str(tmp_path))

    history.add_responses(
        Load(last.start, first.rows.union(outage.rows).union(last.rows))
    )
    assert_same_rows(
        history.periods.read(), [("Acme", "ACM", 1, timestamp_at_day(1), None, 2)]
    )

    history.add_responses(
        Load(no_match.start, earliest.rows.union(no_match.rows).union(last.rows))
    )
    assert_same_rows(
        history.periods.read(),
        [
            ("Acme", "ACM", 0, timestamp_at_day(0), timestamp_at_day(2), 2),
            ("Acme", "ACM", 4, timestamp_at_day(4), None, 1),
        ],
    )


def test_late_articles_go_to_pub_date_partition_and_undated_are_stored_separately(
    spark, tmp_path
):
    rows = [
        make_article(1, "Prompt", body="𝒜b"),
        make_article(2, "Late", ingested_at=timestamp_at_day(2)),
        make_article(3, "Undated", at=None),
    ]
    first, second = split_into_loads(
        make_df(spark, "articles", rows * 2), "ingested_at"
    )
    corpus = ArticleCorpus(spark, str(tmp_path))
    for load in (first, second, first):
        corpus.add_articles(load)

    assert [
        partition_dir.name
        for partition_dir in (tmp_path / "articles").glob("pub_date=*")
    ] == ["pub_date=2024-02-01"]
    assert_same_rows(
        corpus.dated.read().union(corpus.undated.read()),
        make_df(spark, "articles", rows),
    )
    assert_same_rows(
        corpus.daily_totals(), [(date_at_offset(0), 2, 1, 1, 2, timestamp_at_day(2))]
    )
