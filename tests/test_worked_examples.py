"""Small cases with hand-computed results, to catch bugs shared by a job and its equivalent SQL statement."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from firmpulse.catalog import get_all_queries
from firmpulse.plans.news.search import NewsSearch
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
    write_tables,
)
from tests.comparing import assert_same_rows

ACME_TABLES = {
    "company_aliases": [("Acme",)],
    "tracked_symbols": [("1", "Acme", "Acme", "ACM", "North", "EUR")],
}
# Two articles link Acme to Bolt and two link Bolt to Core. Only Acme has three articles with a sentiment score.
COMPANY_CHAIN_TABLES = {
    "company_aliases": [("Acme",), ("Bolt",), ("Core",), ("Dyn",)],
    "articles": [
        *(
            make_article(article_id, "Acme sues Bolt", sentiment="-0.5")
            for article_id in (1, 1, 2)
        ),
        *(make_article(article_id, "Bolt buys Core") for article_id in (3, 4)),
        make_article(5, "Acme meets Dyn", sentiment="0.1"),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, options=None, **tables):
        return get_all_queries()[name](
            spark, write_tables(tmp_path, **tables), **(options or {})
        )

    return run_query


def make_bars(*prices, symbol="ACM"):
    return [
        make_bar(symbol, day_offset, price) for day_offset, price in enumerate(prices)
    ]


def make_quote_response(symbol, *prices, first=0):
    return make_response(
        symbol,
        make_daily_series_payload(
            *(
                (str(date_at_offset(n)), str(price), "7")
                for n, price in enumerate(prices, first)
            )
        ),
    )


def timestamp_after(**offset):
    return BASE_TIME + timedelta(**offset)


def test_split_requires_reload_but_one_cent_restatement_does_not(run):
    bars = [
        row
        for symbol in ("SPLIT", "CENT", "NOISY", "SHORT")
        for row in make_bars(*[1.5] * 12, symbol=symbol)
    ]
    responses = [
        make_quote_response("SPLIT", *[0.75] * 4, *[1.5] * 8),
        make_quote_response("CENT", 1.51, *[1.5] * 5),
        make_quote_response("NOISY", 1.6, 1.7, 1.8, 1.9, 2.0),
        make_quote_response("SHORT", 1.51),
    ]
    classified_rows = [
        ("SPLIT", 12, 4, 0.5, True),
        ("CENT", 6, 1, 1.0, False),
        ("NOISY", 5, 5, 1.2, False),
    ]
    result_df = run("rebased_symbols", daily_bars=bars, quote_responses=responses)
    assert_same_rows(result_df, [*classified_rows, ("SHORT", 1, 1, None, None)])


def test_historical_prices_are_halved_after_split(run):
    responses = [
        make_quote_response("ACM", 5, 5, 5, 6, 5, 7, first=1),
        make_response("ACM", None, fetched_at=timestamp_after(days=1)),
    ]
    spliced_df = run(
        "splice_adjusted_history",
        daily_bars=make_bars(8, *[10] * 5),
        quote_responses=responses,
    )
    response_rows = [
        ("ACM", date_at_offset(n), price, 7, 0.5, "response")
        for n, price in enumerate([5.0, 5.0, 5.0, 6.0, 5.0, 7.0], 1)
    ]
    assert_same_rows(
        spliced_df,
        [("ACM", date_at_offset(0), 4.0, 100, 0.5, "history"), *response_rows],
    )


def test_point_in_time_signals_avoid_lookahead_on_retractions_and_late_articles(run):
    minutes_per_day = 24 * 60
    bar_versions = [
        *make_bars(10, 11),
        make_bar("ACM", 1, None, version=minutes_per_day),
        make_bar("ACM", 0, 9, version=3 * minutes_per_day),
    ]
    articles = [
        make_article(1, "Acme", timestamp_after(days=-29), sentiment="0.5"),
        make_article(2, "Acme", ingested_at=timestamp_after(days=3), sentiment="-0.5"),
    ]
    assert_same_rows(
        run(
            "point_in_time_signals",
            **ACME_TABLES,
            daily_bars=bar_versions,
            articles=articles,
        ).drop("company_name", "symbol"),
        [
            (date_at_offset(0), date_at_offset(0), 10.0, 1, 0.5),
            (date_at_offset(1), date_at_offset(1), 11.0, 1, 0.5),
            (date_at_offset(2), date_at_offset(0), 10.0, 0, None),
            (date_at_offset(3), date_at_offset(0), 9.0, 1, -0.5),
        ],
    )


def test_suggests_only_unambiguous_aliases_that_match_more_articles(run):
    aliases = [
        ("Acme Steel AG",),
        ("Zeta Works", "Zeta"),
        ("Nord Bank",),
        ("Other", "Grand Nord"),
    ]
    articles = [
        make_article(n, title)
        for n, title in enumerate(
            ["Acme Steel AG", "ACME-Steel", "Acme, Zeta and Nord"]
        )
    ]
    suggestions_df = run(
        "suggest_company_aliases", company_aliases=aliases, articles=articles * 2
    )
    assert_same_rows(
        suggestions_df,
        [("Acme Steel AG", "acme", 3, 2, 1), ("Acme Steel AG", "acme steel", 2, 1, 1)],
    )


def test_refresh_intervals_report_page_fill_time_and_missed_late_articles(run):
    articles = [
        make_article(n, "Acme", timestamp_after(seconds=n))
        for n in (100, 400, 430, 490)
    ]
    articles.append(
        make_article(
            1,
            "Acme",
            timestamp_after(seconds=1),
            ingested_at=timestamp_after(seconds=400),
        )
    )
    options = {"search": NewsSearch(date_at_offset(9), page_size=2)}
    intervals_df = run(
        "news_refresh_intervals",
        options,
        company_aliases=[("Acme",), ("Zeta",)],
        articles=articles,
    )
    assert_same_rows(
        intervals_df,
        [
            ("Acme", 5, 90, timestamp_after(seconds=400), 1),
            ("Zeta", 0, 30 * 86400, None, 0),
        ],
    )


def test_archive_pruning_is_idempotent(run, tmp_path):
    payload = make_news_payload(
        {"url": "a", "source": {"uri": "spam.example"}}, {"url": "b"}
    )
    tables = {
        "news_responses": [
            make_response("Acme", payload),
            make_response("Gone", payload),
        ],
        **ACME_TABLES,
    }
    options = {"output_dir": f"{tmp_path}/out"}
    expected = [
        ("Acme", "a", "blacklisted"),
        ("Acme", "b", "kept"),
        *(("Gone", url, "untracked") for url in "ab"),
    ]
    for _ in range(2):
        pruned_df = run(
            "prune_news_archive",
            options,
            source_blacklist=[(" spam.example\t",)],
            **tables,
        )
        assert_same_rows(pruned_df.select("company_name", "url", "status"), expected)
    assert_same_rows(
        run("upsert_news_archive", options).select("company_name", "url"),
        [("Acme", "b")],
    )


def test_backfill_adds_only_missing_days_regardless_of_file_order(run, spark, tmp_path):
    header = "Company_Name;Stock_Symbol;Date;Stock_price;Volume\n"
    files = {
        "b.csv": f'{header}A;ACM;2022-06-30;1,5;1\n"A\nB";ACM;2022-06-30;-2,5;\nA;ACM;{date_at_offset(0)};3;1\n',
        "a.csv": f"{header}A;ACM;2022-06-30;9;9\nA;N/A;2022-06-30;9;9\n",
    }
    (tmp_path / "in").mkdir()
    options = {"output_dir": f"{tmp_path}/out", "files": f"{tmp_path}/in"}
    bars = make_bars(None)
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text)
        backfilled_df = run("backfill_quote_history", options, daily_bars=bars)
    assert_same_rows(
        backfilled_df, [("ACM", date(2022, 6, 30), Decimal("2.5"), None, "b.csv", 3)]
    )
    rejected_df = spark.read.parquet(
        f"{tmp_path}/out/quote_backfill/quarantine/*/rows/*=0"
    )
    assert_same_rows(rejected_df, [("a.csv", 3, "A;N/A;2022-06-30;9;9")])


def test_shares_are_counted_only_from_valid_json_objects(run):
    share_payloads = [
        '{"a":3} junk',
        '{"a":3},"b":{}',
        '{"a":NaN,"b":1}',
        '{"a":2,"b":5,"c":"9"}',
    ]
    result_df = run(
        "most_shared_articles",
        **ACME_TABLES,
        articles=[
            make_article(n, "Acme", shares=s) for n, s in enumerate(share_payloads)
        ],
    )
    assert_same_rows(result_df, [("Acme", 1, 3, "Acme", 7, "b")])


@pytest.mark.parametrize("size, n_days", [("compact", 100), ("full", 130)])
def test_history_sizes(run, size, n_days):
    history_df = run(
        "compact_history", {"size": size}, daily_bars=make_bars(*range(130))
    )
    assert_same_rows(
        history_df.select("trade_date", "recency"),
        [(date_at_offset(130 - n), n) for n in range(1, n_days + 1)],
    )


def test_max_drawdown_starts_at_latest_tied_peak(run):
    result_df = run(
        "max_drawdown",
        daily_bars=make_bars(10, 8, 10, 5, 9, 10, 5) + make_bars(1, 2, symbol="UP"),
    )
    assert_same_rows(
        result_df,
        [
            ("ACM", 0.5, date_at_offset(2), date_at_offset(3), date_at_offset(5)),
            ("UP", 0.0, None, None, None),
        ],
    )


def test_crossovers_treat_equal_moving_averages_as_not_above(run):
    result_df = run(
        "moving_average_crossovers", daily_bars=make_bars(*[10] * 51, 15, 5)
    )
    assert_same_rows(
        result_df,
        [
            ("ACM", date_at_offset(51), "up", 15.0, 10.25, 10.1),
            ("ACM", date_at_offset(52), "down", 5.0, 10.0, 10.0),
        ],
    )


def test_bar_is_outlier_only_beyond_factor_of_five_from_median(run):
    latest_bars = [
        make_bar("ACM", 20, 50, 500),
        make_bar("ACM", 21, "1.99"),
        make_bar("ACM", 22, 10, 501),
    ]
    assert_same_rows(
        run("unusual_bars", daily_bars=make_bars(*[10] * 19, 999) + latest_bars).drop(
            "symbol"
        ),
        [
            (date_at_offset(21), 1.99, 100, 10.0, 100.0, True, False),
            (date_at_offset(22), 10.0, 501, 10.0, 100.0, False, True),
        ],
    )


def test_turnover_rollup_counts_multi_region_symbol_once_per_currency(run):
    tracked_symbols = [
        ("1", "Acme", "Acme", "ACM", region, "EUR")
        for region in ("North", "North", "South")
    ]
    rollup_levels = [("month", date_at_offset(0)), ("region", None)]
    expected = [
        (grain, "EUR", region, month, 1, 2, 500.0)
        for grain, month in rollup_levels
        for region in ("North", "South")
    ]
    result_df = run(
        "turnover_rollup",
        tracked_symbols=tracked_symbols,
        daily_bars=[*make_bars(2, 3), make_bar("ACM", 2, 9, -1)],
    )
    assert_same_rows(
        result_df, [*expected, ("currency", "EUR", None, None, 1, 2, 500.0)]
    )


def test_news_burst_requires_five_articles_and_thirty_days_of_history(run):
    day_offsets = [0] * 6 + [30] * 5 + [31] * 4
    articles = [
        make_article(
            n, "Acme", timestamp_after(days=day_offset), wgt=9 if n > 7 else None
        )
        for n, day_offset in enumerate(day_offsets)
    ]
    assert_same_rows(
        run("news_bursts", **ACME_TABLES, articles=articles),
        [("Acme", date_at_offset(30), 5, 0.2, 8)],
    )


def test_event_study_returns_are_relative_to_market_median(run):
    market_bars = (
        make_bars(100, 110, 110)
        + make_bars(100, 102, 102, symbol="MID")
        + make_bars(100, 100, 50, symbol="LOW")
    )
    articles = [
        make_article(1, "Acme", timestamp_after(days=1), sentiment="0.3"),
        make_article(2, "Acme", timestamp_after(days=2), sentiment="-0.299"),
    ]
    result_df = run(
        "news_event_study", **ACME_TABLES, daily_bars=market_bars, articles=articles
    )
    assert_same_rows(result_df, [("good", 0, 1, 0.08), ("good", 1, 1, 0.0)])


def test_article_is_joined_to_previous_and_next_bars(run):
    articles = [
        make_article(day_offset, "Acme", timestamp_after(days=day_offset))
        for day_offset in (0, 2, 4)
    ]
    result_df = run(
        "news_with_prices",
        **ACME_TABLES,
        daily_bars=[make_bar("ACM", 0, 8), make_bar("ACM", 3, 10)],
        articles=articles,
    )
    assert_same_rows(
        result_df.drop("company_name", "symbol", "pub_date"),
        [
            (0, None, None, date_at_offset(0), 8.0, None),
            (2, date_at_offset(0), 8.0, date_at_offset(3), 10.0, 0.25),
            (4, date_at_offset(3), 10.0, None, None, None),
        ],
    )


def test_copy_flows_report_share_of_articles_copied_from_another_source(run):
    scraped_articles = [
        make_article(
            article_id,
            "x",
            timestamp_after(minutes=article_id),
            source_uri="copy.example",
            original_article_id=original_id,
        )
        for article_id, original_id in [(2, 1), (4, 1), (5, 4), (6, None)]
    ]
    result_df = run(
        "source_copy_flows",
        articles=[make_article(1, "x"), *scraped_articles, *scraped_articles],
    )
    assert_same_rows(result_df, [("copy.example", "daily.example", 2, 180.0, 0.5)])


def test_ema_starts_at_first_price_and_skips_zero_prices(run):
    trend = 12 / (296 / 27)
    expected = [
        ("ACM", date_at_offset(0), 10.0, 10.0, 1.0, 1.0),
        ("ACM", date_at_offset(2), 12.0, 296 / 27, trend, 0.8 + 0.2 * trend),
    ]
    assert_same_rows(
        run("exponential_price_trend", daily_bars=make_bars(10, 0, -23)), expected
    )


def test_monthly_return_requires_bars_in_previous_month(run):
    bars = [
        make_bar("ACM", -2, 10),
        make_bar("ACM", -1, -20, 300),
        make_bar("ACM", 0, 30, -5),
        make_bar("ACM", 60, 5, 1),
    ]
    expected = [
        ("ACM", date(2024, 1, 1), 2, 10.0, 20.0, 20.0, 10.0, 400, 17.5, None),
        ("ACM", date(2024, 2, 1), 1, 30.0, 30.0, 30.0, 30.0, 0, None, 0.5),
        ("ACM", date(2024, 4, 1), 1, 5.0, 5.0, 5.0, 5.0, 1, 5.0, None),
    ]
    assert_same_rows(run("monthly_price_summary", daily_bars=bars), expected)


def test_weekends_do_not_count_toward_or_split_gaps(run):
    bars = [
        *(make_bar("ALL", day_offset, 1) for day_offset in (0, 1, 4, 5, 6)),
        *make_bars(10, 0),
        make_bar("ACM", 5, 12),
    ]
    expected = [
        ("ACM", date_at_offset(1), date_at_offset(4), 2, 10.0, False),
        ("ACM", date_at_offset(6), date_at_offset(6), 1, 12.0, True),
    ]
    assert_same_rows(run("quote_history_gaps", daily_bars=bars), expected)


def test_sign_change_is_not_a_restatement(run):
    bars = [
        make_bar("ACM", 0, price, version=version)
        for version, price in enumerate([10, -10, 11, 11])
    ]
    expected = [
        (
            bars[2]["bar_id"],
            "ACM",
            date_at_offset(0),
            timestamp_after(minutes=2),
            10,
            11,
            100,
            100,
            False,
        )
    ]
    assert_same_rows(run("quote_restatements", daily_bars=bars * 2), expected)


def test_forward_filled_day_has_last_price_and_zero_volume(run):
    result_df = run(
        "quotes_on_every_day",
        daily_bars=[
            make_bar("ACM", 0, 10, None),
            make_bar("ACM", 1, 0),
            make_bar("ACM", 2, 12),
        ],
    )
    expected = [
        (date_at_offset(0), date_at_offset(0), 10, None, False),
        (date_at_offset(1), date_at_offset(0), 10, 0, True),
        (date_at_offset(2), date_at_offset(2), 12, 100, False),
    ]
    assert_same_rows(result_df, [("ACM", *row) for row in expected])


def test_top_movers_are_limited_to_five_and_exclude_unchanged_prices(run):
    prices = dict(zip("ABCDEFGH", [11, 11, 12, 13, 14, 15, 10, 9], strict=True))
    bars = [
        row
        for symbol, price in prices.items()
        for row in make_bars(10, price, symbol=symbol)
    ]
    tracked_symbols = [
        ("1", "Acme", "Acme", symbol, "North", "EUR") for symbol in prices
    ] * 2
    gains = [
        ("gain", rank, symbol, (6 - rank) / 10)
        for rank, symbol in enumerate("FEDCA", 1)
    ]
    expected = [
        ("North", date_at_offset(1), *row) for row in [*gains, ("loss", 1, "H", -0.1)]
    ]
    assert_same_rows(
        run("top_movers_by_region", daily_bars=bars, tracked_symbols=tracked_symbols),
        expected,
    )


def test_sentiment_correlation_flips_sign_at_one_day_lag_for_alternating_prices(run):
    articles = [
        make_article(
            n, "Acme", timestamp_after(days=n), sentiment="0.5" if n % 2 else "-0.5"
        )
        for n in range(11)
    ]
    result_df = run(
        "sentiment_return_correlation",
        **ACME_TABLES,
        articles=articles,
        daily_bars=make_bars(*[10, 20] * 6),
    )
    assert_same_rows(
        result_df, [("Acme", "ACM", 0, 10, 1.0), ("Acme", "ACM", 1, 11, -1.0)]
    )


def test_overview_ignores_future_records_and_includes_companies_without_data(run):
    articles = [
        make_article(1, "Acme, first", sentiment="0.4"),
        make_article(2, "Acme; last", timestamp_after(hours=1)),
    ]
    articles += [
        make_article(3, "Acme ahead", timestamp_after(days=10)),
        make_article(4, "Acme", lang="fra", sentiment="1"),
    ]
    bars = [make_bar("ACM", 9, -7), make_bar("ACM", 10, 8)]
    result_df = run(
        "company_overview",
        **ACME_TABLES,
        companies=[("1", "Acme"), ("2", "Bolt")],
        articles=articles,
        daily_bars=bars,
    )
    acme_row = ("Acme", 1, "ACM", date_at_offset(9), 7.0, 2, 0.4, "Acme; last")
    assert_same_rows(
        result_df, [acme_row, ("Bolt", 0, None, None, None, 0, None, None)]
    )


def test_trailing_sentiment_looks_back_exactly_thirty_days(run):
    articles = [
        make_article(1, "Acme", sentiment="0.2", wgt=3),
        make_article(2, "Acme", sentiment="0.6", wgt=1),
    ]
    articles += [
        make_article(3, "Acme", timestamp_after(days=30), sentiment="-0.5", wgt=0),
        make_article(4, "Acme", timestamp_after(days=31)),
    ]
    expected = [
        ("Acme", date_at_offset(0), 2, 2, 0.4, 0.3, 2, 0.4),
        ("Acme", date_at_offset(30), 1, 1, -0.5, None, 3, 0.1),
        ("Acme", date_at_offset(31), 1, 0, None, None, 2, -0.5),
    ]
    assert_same_rows(
        run("company_daily_sentiment", **ACME_TABLES, articles=articles * 2), expected
    )


def test_only_articles_matching_search_filters_count_toward_page_overflow(run):
    articles = [
        *(make_article(n, "Acme") for n in range(102)),
        make_article(200, "Acme", timestamp_after(days=1), source_uri=None),
    ]
    articles += [
        make_article(201, "Acme", data_type="blog"),
        make_article(202, "Acme", source_uri="spam.example"),
    ]
    result_df = run(
        "news_count_per_company",
        **ACME_TABLES,
        articles=articles,
        source_blacklist=[(" spam.example",)],
    )
    assert_same_rows(result_df, [("Acme", 103, 3, 1, date_at_offset(1))])


def test_blacklist_matching_is_case_sensitive(run):
    articles = [
        make_article(1, ""),
        make_article(2, "", timestamp_after(days=-22)),
        make_article(3, "", source_uri="Daily.example"),
    ]
    blacklist = [
        ("daily.example",),
        ("\u00a0daily.example\t",),
        ("gone.example",),
        (" ",),
    ]
    expected = [
        ("daily.example", 2, 2, 1, 1, date_at_offset(0)),
        ("gone.example", 1, 0, 0, 0, None),
    ]
    assert_same_rows(
        run("blacklist_impact", articles=articles * 2, source_blacklist=blacklist),
        expected,
    )


def test_phrases_match_whole_words_ignoring_punctuation(run):
    aliases = [("Acme", "The Group", "-"), ("Bolt", None, " THE-GROUP ")]
    articles = [
        make_article(1, "the group!", body="Acme"),
        make_article(2, "Bolts of the", body="group"),
    ]
    expected = [
        ("acme", 1, "Acme", 1, 0),
        ("bolt", 1, "Bolt", 0, 0),
        ("the group", 2, "Acme", 1, 1),
    ]
    assert_same_rows(
        run("alias_quality_report", company_aliases=aliases, articles=articles),
        expected,
    )


def test_keywords_require_multiple_articles_and_exclude_company_name(run):
    articles = [
        make_article(1, "Acme anvil anvil news day once"),
        make_article(2, "Acme anvil news day"),
        make_article(3, "news"),
    ]
    expected = [
        ("Acme", 1, "anvil", 2, 2 * math.log(3 / 2)),
        ("Acme", 2, "news", 2, 0.0),
    ]
    assert_same_rows(
        run("company_keywords", **ACME_TABLES, articles=articles), expected
    )


def test_headline_term_must_appear_in_two_percent_of_titles(run):
    titles = ["Merger merger", "MERGER rumour", *["a b"] * 98, None]
    result_df = run(
        "approx_headline_terms",
        articles=[make_article(*id_and_title) for id_and_title in enumerate(titles)],
    )
    assert_same_rows(result_df, [("eng", date(2024, 1, 29), "merger", 100, 2)])


def test_source_median_delay_interpolates_between_middle_values(run):
    articles = [
        make_article(
            n, "", ingested_at=timestamp_after(seconds=n), is_duplicate=n == 1 or None
        )
        for n in (1, 10, 21, 900)
    ]
    result_df = run(
        "source_scorecard",
        articles=[*articles, articles[0], make_article(0, "", None, sentiment="0.3")],
    )
    assert_same_rows(
        result_df, [("daily.example", None, None, 5, 0.2, 0.3, 15.5, False)]
    )


def test_share_of_voice_counts_article_for_every_mentioned_company(run):
    expected = [
        ("Bolt", 4, 0.8, 1),
        ("Acme", 3, 0.6, 2),
        ("Core", 2, 0.4, 3),
        ("Dyn", 1, 0.2, 4),
    ]
    assert_same_rows(
        run("share_of_voice", **COMPANY_CHAIN_TABLES),
        [("", date_at_offset(0), *row) for row in expected],
    )


def test_co_mention_pair_requires_at_least_two_articles(run):
    expected = [
        ("Acme", "Bolt", 2, 2 / 5, date_at_offset(0)),
        ("Bolt", "Core", 2, 2 / 4, date_at_offset(0)),
    ]
    assert_same_rows(run("co_mention_pairs", **COMPANY_CHAIN_TABLES), expected)


def test_bad_news_exposure_propagates_through_repeated_co_mentions(run):
    assert_same_rows(
        run("bad_news_exposure", **COMPANY_CHAIN_TABLES),
        [("Acme", 0, "Acme"), ("Bolt", 1, "Acme"), ("Core", 2, "Acme")],
    )


def test_label_propagation_breaks_ties_by_smallest_label(run):
    assert_same_rows(
        run("company_peer_circles", **COMPANY_CHAIN_TABLES),
        [(name, "Acme", 3) for name in ("Acme", "Bolt", "Core")],
    )


def test_hub_pagerank_after_exactly_twenty_iterations(run):
    # Each iteration updates the hub's rank from h to 0.05 + 0.85 * (1 - h).
    hub_rank = 18 / 37 + (1 / 3 - 18 / 37) * 0.85**20
    result_df = run(
        "company_influence",
        **COMPANY_CHAIN_TABLES | {"articles": COMPANY_CHAIN_TABLES["articles"][:-1]},
    )
    assert_same_rows(
        result_df,
        [
            ("Acme", 1, (1 - hub_rank) / 2),
            ("Bolt", 2, hub_rank),
            ("Core", 1, (1 - hub_rank) / 2),
        ],
    )


def test_companies_are_grouped_transitively_by_shared_id_symbol_or_alias(run):
    result_df = run(
        "company_groups",
        companies=[("1", "Acme"), ("1", "Bolt"), ("N/A", "Bolt"), ("N/A", "Solo")],
        tracked_symbols=[("2", "Bolt", "", "B"), ("3", "Core", "", "B")],
        company_aliases=[
            ("Core", "The Group"),
            ("Dyn", "-", "the-group!"),
            ("Solo", "Acme", "-"),
        ],
    )
    assert_same_rows(
        result_df,
        [
            *((name, "Acme", 4) for name in ("Acme", "Bolt", "Core", "Dyn")),
            ("Solo", "Solo", 1),
        ],
    )


def test_copy_chains_are_classified_as_complete_lost_or_cyclic(run):
    parent_ids = {1: None, 2: 1, 3: 2, 4: 99, 5: 6, 6: 5, 7: 5}
    result_df = run(
        "original_articles",
        articles=[
            make_article(n, "", original_article_id=parent_id)
            for n, parent_id in parent_ids.items()
        ],
    )
    complete_rows = [
        (article_id, "complete", 1, "daily.example", article_id - 1, 3)
        for article_id in (1, 2, 3)
    ]
    cyclic_rows = [
        (article_id, "cycle", None, None, None, None) for article_id in (5, 6, 7)
    ]
    assert_same_rows(
        result_df, [*complete_rows, (4, "lost", 4, "daily.example", 0, 1), *cyclic_rows]
    )


def test_company_name_is_percent_encoded_as_utf8(run):
    result_df = run(
        "symbol_requests",
        companies=[("1", "A & Bé*~"), ("2", "A & Bé*~"), ("3", "N/A")],
    )
    url = "https://quotes.example/query?function=SYMBOL_SEARCH&keywords=A%20%26%20B%C3%A9*%7E&datatype=json"
    assert_same_rows(result_df, [("A & Bé*~", url, 2)])


def test_quote_requests_are_deduplicated_by_symbol(run):
    tracked_symbols = [
        ("1", name, "", "NA") for name in ("Acme", "Acme", "Bolt", None)
    ] + [("2", "Core", "", "N/A")]
    url = "https://quotes.example/query?function=TIME_SERIES_DAILY_ADJUSTED&symbol=NA&outputsize=compact&datatype=json"
    assert_same_rows(
        run("quote_requests", tracked_symbols=tracked_symbols), [("NA", url, 4, 2)]
    )


def test_company_name_resolves_to_quotes_of_accepted_symbols(run):
    result_df = run(
        "quotes_from_company_names",
        companies=[("007", "Acme")],
        symbol_responses=[
            make_response(
                "Acme", make_symbol_payload(match("LOW", "0.2990"), match("ACM", "0.3"))
            )
        ],
        quote_responses=[
            make_quote_response("ACM", -1.5),
            make_quote_response("LOW", 2),
        ],
    )
    assert_same_rows(
        result_df,
        [("Acme", "007", "ACM", date_at_offset(0), Decimal("1.5"), 7, "North", "EUR")],
    )


def test_tracked_symbols_are_confirmed_proposed_or_unconfirmed(run):
    payload = make_symbol_payload(
        match("OLD", "junk"),
        match("ACM", "0.4"),
        match("ACM", "0.8"),
        match("ABC", "0.8"),
    )
    tracked_symbols = [("1", "Acme", "", "ACM"), ("1", "Acme", "", "OLD")]
    result_df = run(
        "reconcile_tracked_symbols",
        tracked_symbols=tracked_symbols,
        symbol_responses=[make_response("Acme", payload)],
    )
    expected = [
        ("ABC", "proposed", 0.8, True),
        ("ACM", "confirmed", 0.8, False),
        ("OLD", "unconfirmed", None, False),
    ]
    assert_same_rows(result_df, [("Acme", *row) for row in expected])


def test_quote_validation_continues_after_invalid_day(run):
    response = make_response(
        "ACM",
        make_daily_series_payload(
            ("2024-02-02", None, "12.0"),
            ("2024-02-30", "", "12.7"),
            ("2024-02-01", "-1", ""),
        ),
    )
    expected_errors = [
        ("2024-02-02", "price", "ACM", "missing", None),
        ("2024-02-30", "volume", "ACM", "unreadable", "12.7"),
    ]
    expected_errors.append(("2024-02-30", "day", "ACM", "unreadable", "2024-02-30"))
    result_df = run("quote_value_rejects", quote_responses=[response] * 2)
    assert_same_rows(
        result_df, [(response["response_id"], *error) for error in expected_errors]
    )


def test_refetch_backlog_schedules_never_loaded_symbols_first(run):
    responses = [
        make_quote_response("A", 1),
        make_response("A", None, fetched_at=timestamp_after(days=1)),
        make_response("B", "[]"),
    ]
    responses.append(
        make_quote_response("G", 1) | {"fetched_at": timestamp_after(days=9)}
    )
    tracked_symbols = [("1", "Acme", "", symbol) for symbol in "ABCDEFG"]
    never_loaded_rows = [
        (symbol, None, int(symbol == "B"), position, 0)
        for position, symbol in enumerate("BCDEF", 1)
    ]
    result_df = run(
        "quote_refetch_backlog",
        tracked_symbols=tracked_symbols,
        quote_responses=responses,
    )
    assert_same_rows(result_df, [*never_loaded_rows, ("A", BASE_TIME, 1, 6, 1)])


def test_provider_audit_counts_each_filter_violation_separately(run):
    valid_article = {"title": "Acme", "lang": "eng", "date": str(date_at_offset(-30))}
    articles = [
        valid_article,
        valid_article | {"lang": "ENG", "date": str(date_at_offset(-31))},
        valid_article | {"source": {"uri": "spam.example"}},
        None,
    ]
    responses = [
        make_response(
            "Acme",
            make_news_payload(
                *articles,
                valid_article | {"title": "Acmes", "date": str(date_at_offset(1))},
            ),
        )
    ]
    result_df = run(
        "audit_provider_news",
        **ACME_TABLES,
        source_blacklist=[("spam.example ",)],
        news_responses=responses,
    )
    assert_same_rows(result_df, [("Acme", 5, 2, 3, 1, 2)])


def test_outage_requires_five_responses_in_hourly_window(run):
    responses = [
        make_response("Acme", payload)
        for payload in (
            make_symbol_payload(),
            make_symbol_payload(),
            make_symbol_payload(),
            "[]",
            {"Note": "wait"},
        )
    ]
    result_df = run(
        "stream_fetch_health",
        symbol_responses=responses * 2,
        quote_responses=[make_response("ACM", None)],
    )
    assert_same_rows(
        result_df,
        [("symbols", BASE_TIME, 5, 1, 1, True), ("quotes", BASE_TIME, 1, 1, 0, False)],
    )


def test_names_that_collide_after_sanitizing_are_ambiguous(run):
    lines = [
        "Company_Name,Title",
        "Acme Inc,a",
        "Acme Inc,a",
        "",
        "Bolt,b",
        "bolt,c",
        "nan,d",
    ]
    result_df = run(
        "link_news_to_company_ids",
        news_file_lines=[
            ("news.csv", *numbered_line) for numbered_line in enumerate(lines, 1)
        ],
        companies=[("2", "Acme, Inc"), ("1", "Acme; Inc"), ("3", "Bolt"), ("", "Bolt")],
    )
    expected = [
        ("Acme Inc", 2, ["1", "2"], "ambiguous"),
        ("Bolt", 1, ["3"], "matched"),
        ("bolt", 1, [], "unmatched"),
    ]
    assert_same_rows(result_df, expected)
