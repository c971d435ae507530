"""Tests for the partitioning of per-company term counts."""

from collections import Counter

from firmpulse.operators import partitions
from firmpulse.plans.news import keywords
from tests.building import make_df
from tests.comparing import assert_same_rows


def test_partition_count_scales_with_term_count(spark, monkeypatch, capsys):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 1, raising=False)
    monkeypatch.setattr(keywords, "_TERMS_PER_PIECE", 12, raising=False)
    terms_by_article = {n: ["news", f"pair{n // 2}", f"own{n}"] for n in range(24)}
    mentions = [("Bolt" if n < 3 else "Acme", n) for n in terms_by_article]
    mentions_df = make_df(spark, "company_name string, article_id long", mentions)
    corpus_df = make_df(
        spark, "article_id long, terms array<string>", terms_by_article.items()
    )
    term_counts = Counter(
        (company, term) for company, n in mentions for term in terms_by_article[n]
    )

    keywords.count_terms_per_company(mentions_df, corpus_df).explain()
    assert (
        f", {max(72, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in capsys.readouterr().out
    )
    for min_count in (1, 2):
        expected = [
            (*key, count) for key, count in term_counts.items() if count >= min_count
        ]
        assert_same_rows(
            keywords.count_terms_per_company(mentions_df, corpus_df, min_count),
            expected,
        )
