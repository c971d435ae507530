"""Test the glob automaton against regular expressions and the URL filter on edge-case URLs."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmpulse.llm import queries
from firmpulse.llm.url_filter import ALLOW, BLOCK, GlobAutomaton, Rule, apply_url_rules
from firmpulse.statements import build_statement
from tests.comparing import assert_matches_sql
from tests.llm.corpora import sort_rows, with_clashing_columns


def get_url_verdicts(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return [
        tuple(row)[1:]
        for row in sorted(apply_url_rules(pages_df, rules, **options).collect())
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abé#*?", max_size=9), max_size=60),
    st.lists(st.text("abéc#", max_size=8), min_size=1),
)
def test_returns_first_matching_glob(globs, texts):
    patterns = [glob.replace("?", "[^#]").replace("*", "[^#]*") for glob in globs] + [
        ".*"
    ]
    expected = [
        next(i for i, pattern in enumerate(patterns) if re.fullmatch(pattern, text))
        for text in texts
    ]
    assert GlobAutomaton(globs).first_matches(texts).tolist() == expected


def test_glob_can_span_multiple_bitmask_words():
    automaton = GlobAutomaton(["a" * 62, "a" * 63 + "*" + "b?" * 70])
    assert automaton.first_matches(
        ["a" * 62, "a" * 63, "a" * 99 + "bc" * 70]
    ).tolist() == [0, 2, 1]


def test_handles_edge_case_urls(spark):
    cases = {
        "HTTP://Blog.EXAMPLE.org/es/x?q=/en/#top": (
            "blog.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://Ä.org?x=/": ("Ä.org", "", None, ALLOW),
        "http://a.net/b.com/de/http://c.com/de/": (
            "a.net",
            "/b.com/de/http://c.com/de/",
            None,
            ALLOW,
        ),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
        f"://com/de/\n{'x' * 50_000}": (
            "com",
            f"/de/\n{'x' * 50_000}",
            "com/de/",
            BLOCK,
        ),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert get_url_verdicts(spark, cases, queries.URL_RULES) == list(cases.values())


def test_handles_wildcards_ties_and_large_rule_sets(spark):
    rules = [Rule(BLOCK, f"site{i}.test") for i in range(2000)]
    rules += [
        Rule(BLOCK, "*casino*"),
        Rule(ALLOW, "a.test", "/?"),
        Rule(BLOCK, "a.test", "/x"),
    ]
    rules += [Rule(ALLOW, "b", r"/\*")]
    urls = [
        "x://w.site1999.test",
        "x://mycasino.test/",
        "x://a.test/casino",
        "x://a.test/x",
        "x://b/*",
        "x://b/c",
    ]
    assert [
        row[2:] for row in get_url_verdicts(spark, urls, rules, otherwise=BLOCK)
    ] == [
        ("site1999.test", BLOCK),
        ("*casino*", BLOCK),
        ("a.test/?", ALLOW),
        ("a.test/x", BLOCK),
        (r"b/\*", ALLOW),
        (None, BLOCK),
    ]


def test_handles_edge_case_input_and_rejects_invalid_rule(spark):
    assert get_url_verdicts(spark, [], queries.URL_RULES) == []
    pages_df = with_clashing_columns(
        spark.createDataFrame([(None, "x://a")] * 2, "page_id long, url string")
    )
    assert (
        sort_rows(apply_url_rules(pages_df, []).collect())
        == [(None, "a", "", None, ALLOW)] * 2
    )
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "a.test")


def test_url_verdicts_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), build_statement("url_verdicts"), data_dir
    )
