"""Tests for streaming jobs across multiple input batches and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmpulse.catalog import get_all_queries
from firmpulse.sources.stored_tables import month_index
from firmpulse.statements import build_statement, statement_names
from firmpulse.streaming import queries
from firmpulse.streaming.responses import get_quote_quarantine_table
from tests.building import (
    BASE_TIME,
    make_article,
    make_bar,
    date_at_offset,
    append_input_file,
    make_response,
    make_news_payload,
    make_daily_series_payload,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_tables import write_edge_case_tables

STREAMING_TABLES = (
    "symbol_responses",
    "quote_responses",
    "news_responses",
    "articles",
    "daily_bars",
)


def timestamp_at_hour(hours):
    return BASE_TIME + timedelta(hours=hours)


def delete_last_commit(output_dir: Path):
    """Delete each checkpoint's latest commit to simulate a crash after the last batch was written."""
    for commits_dir in output_dir.glob("*/checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name", sorted(name for name in statement_names() if name.startswith("stream_"))
)
def test_result_is_independent_of_batching_order_and_crashes(spark, tmp_path, name):
    full_input_dir = Path(write_edge_case_tables(tmp_path / "whole"))
    rows_by_table = {
        path.stem: pq.read_table(path).to_pylist() for path in full_input_dir.iterdir()
    }
    for table in STREAMING_TABLES:
        random.Random(0).shuffle(rows_by_table[table])
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"

    write_tables(
        landing_dir,
        **{
            **rows_by_table,
            **{table: rows_by_table[table][::2] for table in STREAMING_TABLES},
        },
    )
    get_all_queries()[name](spark, str(landing_dir), str(output_dir))
    delete_last_commit(output_dir)
    for table in STREAMING_TABLES:
        append_input_file(landing_dir, table, rows_by_table[table][1::2])
    assert_matches_sql(
        get_all_queries()[name](spark, str(landing_dir), str(output_dir)),
        build_statement(name),
        full_input_dir,
    )


def test_emitted_article_is_never_updated_or_duplicated(spark, tmp_path):
    first_response = make_response(
        "Acme", make_news_payload({"url": "a", "title": "First"})
    )
    job_dirs = (
        write_tables(tmp_path, news_responses=[first_response]),
        f"{tmp_path}/output",
    )
    queries.stream_new_articles(spark, *job_dirs)
    delete_last_commit(tmp_path / "output")
    append_input_file(
        tmp_path,
        "news_responses",
        [
            make_response(name, make_news_payload({"url": "a", "title": "Again"}))
            for name in ("Acme", "Zeta")
        ],
    )
    emitted_df = queries.stream_new_articles(spark, *job_dirs)
    assert_same_rows(
        emitted_df.select("company_name", "title"),
        [("Acme", "First"), ("Zeta", "Again")],
    )


def test_failed_and_malformed_series_are_quarantined(spark, tmp_path):
    malformed_payload = make_daily_series_payload(
        ("2024-02-01", "1", "1"), ("2024-01-31", None, "1")
    )
    responses = [
        make_response("GOOD", make_daily_series_payload(("2024-02-01", "1", "1"))),
        make_response("CUT", malformed_payload),
        make_response("DOWN", "<html>"),
    ]
    quotes_df = queries.stream_upsert_quotes(
        spark,
        write_tables(tmp_path, quote_responses=responses * 2),
        f"{tmp_path}/output",
    )
    quarantine_df = get_quote_quarantine_table(
        spark, f"{tmp_path}/output/current_quotes"
    ).read()
    assert_same_rows(quotes_df.select("symbol"), [("GOOD",), ("CUT",)])
    assert_same_rows(
        quarantine_df.select("status", "payload"),
        [("malformed", malformed_payload), ("failed", "<html>")],
    )


def test_restated_bar_retracts_its_alerts(spark, tmp_path):
    bars = [
        make_bar("ACM", day_offset, price)
        for day_offset, price in enumerate([100, 10_000, 100, 105])
    ]
    job_dirs = write_tables(tmp_path, daily_bars=bars), f"{tmp_path}/output"
    assert_same_rows(
        queries.stream_price_alerts(spark, *job_dirs).select("trade_date"),
        [(date_at_offset(1),), (date_at_offset(2),), (date_at_offset(3),)],
    )
    append_input_file(tmp_path, "daily_bars", [make_bar("ACM", 1, 101, version=1)])
    assert_same_rows(
        queries.stream_price_alerts(spark, *job_dirs).select("trade_date"),
        [(date_at_offset(3),)],
    )


def test_late_article_merges_two_news_waves(spark, tmp_path):
    initial_articles = [
        make_article(1, "Acme", timestamp_at_hour(0)),
        make_article(2, "Acme", timestamp_at_hour(24)),
    ]
    job_dirs = (
        write_tables(tmp_path, company_aliases=[("Acme",)], articles=initial_articles),
        f"{tmp_path}/output",
    )
    assert queries.stream_news_waves(spark, *job_dirs).count() == 2
    append_input_file(
        tmp_path,
        "articles",
        [
            make_article(3, "Acme", timestamp_at_hour(12), sentiment="-0.2"),
            initial_articles[0],
        ],
    )
    assert_same_rows(
        queries.stream_news_waves(spark, *job_dirs),
        [("Acme", timestamp_at_hour(0), timestamp_at_hour(24), 3, -0.2)],
    )


def test_watermarked_windows_quarantine_late_articles_and_deduplicate(spark, tmp_path):
    on_time_article = make_article(1, "Acme")
    late_article = make_article(2, "Acme", ingested_at=timestamp_at_hour(73))
    job_dirs = (
        write_tables(tmp_path, company_aliases=[("Acme",)], articles=[on_time_article]),
        f"{tmp_path}/output",
    )
    queries.stream_mention_windows(spark, *job_dirs, max_disorder="1 day")
    append_input_file(
        tmp_path,
        "articles",
        [
            on_time_article,
            make_article(3, "Acme", ingested_at=timestamp_at_hour(72)),
            late_article,
            late_article,
        ],
    )
    windows_df = queries.stream_mention_windows(spark, *job_dirs, max_disorder="1 day")

    assert_same_rows(
        windows_df,
        [("Acme", timestamp_at_hour(-hours), 2, None) for hours in (0, 6, 12, 18)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/output/mention_windows/set_aside").select(
            "article_id"
        ),
        [(2,)],
    )


@pytest.mark.parametrize(
    "name",
    ["stream_price_alerts", "stream_bad_news_with_quotes", "upsert_quote_history"],
)
def test_incremental_run_does_not_read_or_rewrite_earlier_partitions(
    spark, tmp_path, name
):
    bars = [
        make_bar("ACM", day_offset, 100 + 10 * (day_offset % 2))
        for day_offset in range(-345, 20)
    ]
    lookup_tables = {
        "company_aliases": [("Acme",)],
        "tracked_symbols": [("1", "Acme", "Acme", "ACM")],
    }
    articles = [
        make_article(
            day_offset, "Acme", timestamp_at_hour(24 * day_offset), sentiment="-0.9"
        )
        for day_offset in (-200, 19)
    ]
    job_dirs = (
        write_tables(tmp_path, daily_bars=bars, articles=articles, **lookup_tables),
        f"{tmp_path}/output",
    )
    get_all_queries()[name](spark, *job_dirs)

    def read_earlier_partition_files():
        files = tmp_path.glob("output/**/rows/partition_no=2*/*.parquet")
        return {
            file: file.read_bytes()
            for file in files
            if file.parent.name != f"partition_no={month_index(date_at_offset(20))}"
        }

    # Corrupt the files on purpose so that reading any of them fails the job.
    original_contents = read_earlier_partition_files()
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    append_input_file(
        tmp_path, "daily_bars", [make_bar("ACM", 20, 300), make_bar("NEW", 20, 1)]
    )
    result_df = get_all_queries()[name](spark, *job_dirs)

    assert (
        len(original_contents) >= 11
        and read_earlier_partition_files().keys() == original_contents.keys()
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_matches_sql(result_df, build_statement(name), tmp_path)


def test_price_alerts_find_previous_bar_after_long_trading_halt(spark, tmp_path):
    job_dirs = (
        write_tables(
            tmp_path, daily_bars=[make_bar("ACM", -300, 50), make_bar("ACM", -40, 0)]
        ),
        f"{tmp_path}/output",
    )
    queries.stream_price_alerts(spark, *job_dirs)
    append_input_file(tmp_path, "daily_bars", [make_bar("ACM", 0, 100)])
    assert_same_rows(
        queries.stream_price_alerts(spark, *job_dirs),
        [("ACM", date_at_offset(0), 100.0, date_at_offset(-300), 50.0, 1.0)],
    )
