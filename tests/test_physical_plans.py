"""Tests for the physical plan properties that job performance at scale depends on."""

import re

import pytest

from firmpulse.catalog import get_all_queries
from firmpulse.plans.files.export import build_quote_export
from firmpulse.plans.news.search import build_news_file_rows
from firmpulse.plans.prices.bars import get_current_bars
from firmpulse.sources.tables import Tables
from firmpulse.statements import build_statement
from firmpulse.streaming import articles as article_streams
from tests.comparing import assert_matches_sql


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(name):
        get_all_queries()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def test_mentions_use_only_equi_joins_and_tokenize_text_once(plan_of):
    plan = plan_of("company_mentions")
    assert not re.search("NestedLoop|Cartesian|Python|Pandas", plan)
    assert plan.count("lower(") == 1
    assert "ReadSchema: struct<article_id:bigint,title:string,body:string>" in plan


def test_search_pushes_down_filters_and_limits_before_shuffle(plan_of):
    plan = plan_of("rank_news_by_relevance")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(pub_date,2024-01-11\).*In\(lang", plan
    )
    assert "row_number(), 100, Partial" in plan


@pytest.mark.parametrize(
    "name", ["symbol_candidates", "quote_ingest_status", "news_ingest_status"]
)
def test_well_formed_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count('{"document":') == 1


def test_bar_versions_are_partially_aggregated_before_shuffle(plan_of):
    plan = plan_of("returns_and_volatility")
    assert plan.index("partial_max") < plan.index("hashpartitioning(symbol")
    assert plan.count("hashpartitioning(") == 2
    assert "volume" not in plan


def test_streaming_aggregation_state_excludes_article_text(
    spark, data_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, data_dir)
    state_columns = []
    monkeypatch.setattr(
        article_streams,
        "first_deliveries",
        lambda df, *_: state_columns.extend(df.columns) or df,
    )
    article_streams.news_waves(
        tables.stream("articles"), tables["company_aliases"], str(tmp_path)
    )
    assert state_columns == [
        "phrase",
        "article_id",
        "published_at",
        "ingested_at",
        "sentiment",
    ]


def test_news_file_rows_are_filtered_to_paged_articles_before_shuffle(
    spark, data_dir, capsys
):
    tables = Tables(spark, data_dir)
    build_news_file_rows(tables["company_aliases"], tables["articles"], 100).explain()
    shuffle_subplan = re.search(
        r"(?s)Exchange hashpartitioning\([^)]*Title.*", capsys.readouterr().out
    )[0]
    assert re.search(r"BroadcastHashJoin .*LeftSemi", shuffle_subplan)


@pytest.mark.usefixtures("as_if_large")
def test_export_does_not_materialize_price_history(spark, data_dir):
    tables = Tables(spark, data_dir)
    export_df = build_quote_export(
        tables["tracked_symbols"], get_current_bars(tables["daily_bars"])
    )
    assert any("daily_bars" in file for file in export_df.inputFiles())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    ["refresh_quotes", "lake_copy", "news_pages", "symbol_beta", "stream_latest_news"],
)
def test_results_match_sql_with_broadcast_disabled(spark, data_dir, name):
    assert_matches_sql(
        get_all_queries()[name](spark, data_dir), build_statement(name), data_dir
    )
