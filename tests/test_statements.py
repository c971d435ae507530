"""Tests that every job with a reference SQL statement returns exactly the same result as that statement."""

import json
from datetime import date
from decimal import Decimal

import pytest

from firmpulse.catalog import get_all_queries
from firmpulse.statements import build_statement, statement_names
from tests.comparing import assert_matches_sql, run_sql
from tests.odd_tables import write_edge_case_tables

QUERIES = get_all_queries()


@pytest.fixture(scope="module", params=["sample", "odd"])
def tables(request, spark, data_dir, tmp_path_factory):
    return (
        data_dir
        if request.param == "sample"
        else write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in statement_names()]
)
def test_job_matches_reference_sql(spark, data_dir, tables, name):
    assert_matches_sql(
        QUERIES[name](spark, tables),
        build_statement(name),
        tables,
        may_be_empty=tables != data_dir,
    )


@pytest.mark.parametrize(
    ("name", "stated"),
    [("serve_quotes_json", "stored_quotes"), ("serve_news_json", "stored_news")],
)
def test_served_json_records_match_stored_rows(spark, tables, name, stated):
    served_df = QUERIES[name](spark, tables)
    assert_matches_sql(served_df.drop("record"), build_statement(stated), tables)
    for *values, record in served_df.collect():
        fields = json.loads(record, parse_float=Decimal)
        assert list(fields) == served_df.columns[:-1]
        assert list(fields.values()) == [
            value.isoformat() if isinstance(value, date) else value for value in values
        ]


def test_news_request_body_contains_search_terms(spark, tables):
    requests = QUERIES["news_requests"](spark, tables)
    assert_matches_sql(
        requests.drop("request_body"), build_statement("news_request_terms"), tables
    )
    for request in requests.collect():
        body = json.loads(request.request_body)
        query = body["query"]["$query"]
        assert query["keyword"]["$or"] == request.keywords
        assert query["ignoreSourceUri"]["$or"] == request.ignored_sources
        assert (query["dateStart"], query["dateEnd"], body["articlesCount"]) == (
            "2024-01-11",
            "2024-02-10",
            100,
        )
        assert {name for name, value in body.items() if value is False} == {
            "includeArticleConcepts",
            "includeConceptLabel",
        }


def test_article_stream_emits_one_source_record_per_key(spark, tables):
    _, source_rows = run_sql(build_statement("wanted_deliveries"), tables)
    emitted_rows = [
        tuple(row) for row in QUERIES["stream_new_articles"](spark, tables).collect()
    ]
    assert sorted(row[:2] for row in emitted_rows) == sorted(
        {row[:2] for row in source_rows}
    )
    assert set(emitted_rows) <= set(source_rows)


def test_approx_reach_is_within_tolerance_of_exact_counts(spark, tables):
    _, exact_rows = run_sql(build_statement("exact_company_reach"), tables)
    approx_rows = QUERIES["approx_company_reach"](spark, tables).collect()
    for approx_row, exact_row in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        for estimate, count in zip(approx_row[3:], exact_row[3:], strict=True):
            assert abs(estimate - count) <= (max(1, 0.05 * count) if count else 0)
