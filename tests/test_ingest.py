"""Tests for ingesting API responses into snapshots. All payloads, including malformed ones, are synthetic."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from firmpulse.catalog import get_all_queries
from firmpulse.plans.ingest.datasets import NEWS, QUOTES
from firmpulse.plans.ingest.refresh import RefreshRun
from firmpulse.plans.ingest.requests import build_quote_requests
from firmpulse.plans.ingest.symbols import read_matches
from firmpulse.sources.tables import Tables
from tests.building import (
    BASE_TIME,
    match,
    make_symbol_payload,
    make_response,
    make_news_payload,
    make_daily_series_payload,
    make_df,
    write_tables,
)
from tests.comparing import assert_same_rows

TRACKED_SYMBOLS = [("1", "Acme", "Acme AG", "ACM", "North", "EUR")]


def test_symbol_response_is_parsed_up_to_first_malformed_match(spark):
    def make_payload_with(middle_match):
        return make_symbol_payload(match("A"), middle_match, match("C", "0.2991"))

    cases = {
        "at the threshold": (make_payload_with(match("B", "0.2990")), "ok", ["A", "C"]),
        "not a number": (make_payload_with(match("B", "NaN")), "ok", ["A", "C"]),
        "incomplete but low": (
            make_payload_with(match("B", "0.1", name=None)),
            "ok",
            ["A", "C"],
        ),
        "incomplete": (make_payload_with(match("B", name=None)), "malformed", ["A"]),
        "junk score": (make_payload_with(match("B", "high")), "malformed", ["A"]),
        "no object": (make_payload_with("B"), "malformed", ["A"]),
        "nothing good": (make_symbol_payload(match("B", "0.1")), "empty", []),
        "quota note": ({"Note": "Try later"}, "malformed", None),
        "cut off": ('{"bestMatches": [', "failed", None),
    }
    parsed_df = read_matches(
        make_df(
            spark,
            "symbol_responses",
            [make_response(key, case[0]) for key, case in cases.items()],
        )
    )
    assert_same_rows(
        parsed_df.select("request_key", "status", "rows.symbol"),
        [(key, *case[1:]) for key, case in cases.items()],
    )


def test_duplicate_date_keeps_first_position_and_last_value(spark):
    payload = make_daily_series_payload(
        ("2024-01-05", "1", "1"),
        ("holiday", "2", "2"),
        ("2024-01-04", "junk", "12.7"),
        ("2024-01-03", "4", None),
        ("2024-01-02", "5", "5"),
        ("2024-01-05", "-12.346", "12.0"),
    )
    quotes_df, report_df = QUOTES.build(
        make_df(spark, "tracked_symbols", TRACKED_SYMBOLS * 2),
        make_df(spark, "quote_responses", [make_response("ACM", payload)]),
    )
    expected = [
        (date(2024, 1, 5), Decimal("12.346"), 12),
        (date(2024, 1, 4), None, None),
    ]
    assert_same_rows(quotes_df.select("Date", "Stock_price", "Volume"), expected * 2)
    assert_same_rows(report_df, [("ACM", "malformed", 4)])


def test_news_preserves_number_literals_and_serializes_objects_as_compact_json(spark):
    payload = """{"articles": {"results": [{"title": "Up,\\nagain; \\"wgt\\": 1", "sentiment": 0.00010, "wgt": 1e3,
        "shares": {"z": 3, "a": 1}, "source": {"ranking": {"importanceRank": 120}, "location": "unknown"}}]}}"""
    news_df, _ = NEWS.build(
        make_df(spark, "company_aliases", [("A, Inc",)]),
        make_df(spark, "news_responses", [make_response("A, Inc", payload)]),
    )
    non_empty_fields = {
        name: value for name, value in news_df.first().asDict().items() if value != ""
    }
    assert non_empty_fields == {
        "Company_Name": "A Inc",
        "Title": 'Up again "wgt": 1',
        "Sentiment": "0.00010",
        "Shares": '{"z":3"a":1}',
        "Article_Weight": "1e3",
        "Source_Rank": "120",
    }


def test_strict_mode_fails_before_anything_is_written(spark, tmp_path):
    run = RefreshRun(spark, str(tmp_path))
    tracked_df = make_df(spark, "tracked_symbols", TRACKED_SYMBOLS)
    strict_quotes = QUOTES.with_options(strict=True)
    with pytest.raises(
        PySparkException, match="Unreadable number '1,5' in the series of ACM"
    ):
        run.refresh(
            strict_quotes,
            tracked_df,
            make_df(
                spark,
                "quote_responses",
                [
                    make_response(
                        "ACM", make_daily_series_payload(("2024-01-02", "1,5", "1"))
                    )
                ],
            ),
        )
    assert not list(tmp_path.iterdir())

    tolerated_responses = [
        make_response("ACM", make_daily_series_payload(("2024-01-02", "", "1"))),
        make_response("UNTRACKED", make_daily_series_payload(("2024-01-02", "x", "1"))),
    ]
    assert (
        run.refresh(
            strict_quotes,
            tracked_df,
            make_df(spark, "quote_responses", tolerated_responses),
        ).count()
        == 1
    )


def test_outage_is_reported_and_preserves_existing_snapshot(spark, tmp_path, caplog):
    tracked_df = make_df(spark, "tracked_symbols", TRACKED_SYMBOLS)
    ok_response = make_response(
        "ACM", make_daily_series_payload(("2024-01-02", "2.675", "1"))
    )
    failed_response = make_response(
        "ACM", None, fetch_error="timeout", fetched_at=BASE_TIME + timedelta(days=1)
    )
    RefreshRun(spark, str(tmp_path)).refresh(
        QUOTES, tracked_df, make_df(spark, "quote_responses", [ok_response])
    )
    outage_run = RefreshRun(spark, str(tmp_path))
    outage_run.refresh(
        QUOTES,
        tracked_df,
        make_df(spark, "quote_responses", [ok_response, failed_response]),
    )

    assert "quotes not_found" in caplog.text
    assert_same_rows(outage_run.report(QUOTES).read(), [("ACM", "failed", 0)])
    assert outage_run.snapshot(QUOTES).read().first().Stock_price == Decimal("2.68")


def test_restarted_run_skips_already_published_datasets(spark, tmp_path):
    tables = Tables(
        spark,
        write_tables(
            tmp_path / "tables",
            companies=[("1", "Acme")],
            company_aliases=[("Acme",), ("Silent",)],
            tracked_symbols=TRACKED_SYMBOLS,
            symbol_responses=[
                make_response("Acme", make_symbol_payload(match("ACM"), match("ACX")))
            ],
            news_responses=[
                make_response("Acme", make_news_payload({"title": "Up"}, None, {}))
            ],
        ),
    )
    store_dir = tmp_path / "store"
    tables_without_quotes = Tables(
        spark,
        overrides={name: tables[name] for name in ("companies", "symbol_responses")},
    )
    with pytest.raises(KeyError, match="tracked_symbols"):
        RefreshRun(spark, str(store_dir), "nightly").refresh_all(tables_without_quotes)

    restarted_run = RefreshRun(
        spark, str(store_dir), "nightly", file_names={"news": "press"}
    )
    expected = [
        ("symbols", "published", 1, 1, 2),
        ("quotes", "not_found", 1, 0, 0),
        ("news", "published", 2, 1, 3),
    ]
    assert_same_rows(restarted_run.refresh_all(tables), expected)
    assert [
        version.name for version in (store_dir / "_versions/stock_symbols").iterdir()
    ] == ["000001-nightly"]
    assert (store_dir / "press").is_dir()
    assert restarted_run.snapshot(NEWS).read().count() == 3


def test_quote_request_endpoint_and_size_are_configurable(spark):
    tracked_df = make_df(spark, "tracked_symbols", TRACKED_SYMBOLS)
    url = (
        build_quote_requests(tracked_df, "https://other.example/q", "full").first().url
    )
    assert (
        url
        == "https://other.example/q?function=TIME_SERIES_DAILY_ADJUSTED&symbol=ACM&outputsize=full&datatype=json"
    )
    with pytest.raises(ValueError, match="size"):
        build_quote_requests(tracked_df, size="huge")


def test_only_strictly_valid_json_is_accepted(spark):
    valid_json = json.dumps(make_symbol_payload(match("A")))
    invalid_payloads = [
        f'{valid_json},"x":1',
        f'{valid_json},"x":{{}}',
        f"{valid_json}}}}} junk",
        f"{valid_json}{valid_json}",
        f'{valid_json[:-1]},"x":NaN}}',
    ]
    responses_df = make_df(
        spark,
        "symbol_responses",
        [
            make_response(payload, payload)
            for payload in [f" {valid_json} ", *invalid_payloads]
        ],
    )
    parsed_df = read_matches(responses_df).select("request_key", "status", "n_rows")
    assert_same_rows(
        parsed_df,
        [
            (f" {valid_json} ", "ok", 1),
            *((payload, "failed", 0) for payload in invalid_payloads),
        ],
    )


def test_json_numbers_preserve_formatting_and_type(spark, tmp_path):
    payload = r"""{"articles": {"results": [
        {"url": "a", "title": "Say \"wgt\": 1, \\", "sentiment": 0.00010, "wgt": 1E3,
         "shares": { "wgt":3, "fb": 1.50, "big": [12345678.0], "note": "7" }},
        {"url": "b", "title": 2.50, "sentiment": "0.5"}]}}"""
    data_dir = write_tables(
        tmp_path,
        company_aliases=[("Acme",)],
        news_responses=[make_response("Acme", payload)],
    )
    shares = '{"wgt":3,"fb":1.50,"big":[12345678.0],"note":"7"}'
    assert_same_rows(
        get_all_queries()["refresh_news"](spark, data_dir).select(
            "Title", "Sentiment", "Article_Weight", "Shares"
        ),
        [
            ('Say "wgt": 1 \\', "0.00010", "1E3", shares.replace(",", "")),
            ("2.50", "0.5", "", ""),
        ],
    )
    archive_df = get_all_queries()["upsert_news_archive"](spark, data_dir).select(
        "url", "sentiment", "shares"
    )
    assert_same_rows(archive_df, [("a", 0.0001, shares), ("b", None, None)])


def test_publish_reports_snapshot_diff_and_preserves_files_on_outage(spark, tmp_path):
    first_fetched_at = BASE_TIME
    second_fetched_at = BASE_TIME + timedelta(days=9)
    data_dir = write_tables(
        tmp_path,
        companies=[("1", "Zeta\nWorks")],
        tracked_symbols=[("1", "Zeta\nWorks", "Zeta", "ZET")] * 2,
        symbol_responses=[
            make_response(
                "Zeta\nWorks",
                make_symbol_payload(match("ZET")),
                fetched_at=first_fetched_at,
            ),
            make_response("Zeta\nWorks", None, fetched_at=second_fetched_at),
        ],
        quote_responses=[
            make_response(
                "ZET",
                make_daily_series_payload(
                    ("2024-01-31", "1.005", "5"), ("2024-01-30", "3", "5")
                ),
                fetched_at=first_fetched_at,
            ),
            make_response(
                "ZET",
                make_daily_series_payload(
                    ("2024-01-31", "2", "5"), ("2024-01-30", "3", "5")
                ),
                fetched_at=second_fetched_at,
            ),
        ],
    )
    changes_df = get_all_queries()["publish_snapshot_changes"](
        spark, data_dir, f"{tmp_path}/lake", {"symbols": "own.csv"}
    )
    record_template = '"Zeta\nWorks";1;ZET;2024-01-31;{};5;;'
    assert_same_rows(
        changes_df,
        [
            ("quotes", record_template.format("1,01"), 2, 0),
            ("quotes", record_template.format("2,00"), 0, 2),
        ],
    )
    assert {file.name for file in (tmp_path / "lake").iterdir()} == {
        "own.csv",
        "stock_quotes.csv",
    }
    assert (
        (tmp_path / "lake/own.csv")
        .read_text()
        .endswith('Currency\n"Zeta\nWorks",1,Stock,ZET,North,EUR\n')
    )
