"""End-to-end pipeline tests: each stage's filtering must carry through to the packed sequences."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from firmpulse.llm import line_dedup
from firmpulse.llm.queries import read_table
from firmpulse.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    make_near_duplicates_with_distractors,
    with_clashing_columns,
)

CLEAN_TEXT = "The committee met on Tuesday, and agreed to repair the bridge before the first snow of the winter."


def test_each_stage_removes_expected_documents(spark, data_dir):
    sample_df = read_table(spark, data_dir, "documents")
    question = read_table(spark, data_dir, "benchmark").first().text.replace("\n", " ")
    words = [
        f"{a}{b}{c}on" for a in "bdfgklmnprst" for b in "aeiou" for c in "bdfgklmnprst"
    ]
    # Synthetic cases: spam, an exact duplicate, a duplicate with different line breaks, and a quoted benchmark item.
    texts = {
        -9: CLEAN_TEXT,
        -8: f"{CLEAN_TEXT}\nWork is to start in May.",
        -7: "BUY!! NOW!! " * 50,
        -6: CLEAN_TEXT,
        -5: " ".join(words),
        -4: f"{' '.join(words[:360])}\n{' '.join(words[360:])}",
        -3: f"Here is what they will ask: {question}",
        -2: None,
        None: "A document that has lost its number is still worth reading.",
    }
    synthetic_df = spark.createDataFrame(
        [(i, text, None, None, None) for i, text in texts.items()] * 2, sample_df.schema
    )
    docs_df, remaining_by_stage = (
        with_clashing_columns(sample_df.union(synthetic_df)),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        remaining_by_stage.append(
            {
                row.doc_id: row.text
                for row in docs_df.filter("coalesce(doc_id, -1) < 0").collect()
            }
        )
    assert [set(texts) - set(remaining) for remaining in remaining_by_stage] == [
        {-7, -2},
        {-7, -2, -6},
        {-7, -2, -6, -4},
        {-7, -2, -6, -4, -3},
    ]
    assert remaining_by_stage[-1][-8] == "Work is to start in May."
    assert docs_df.filter(length("text") != col("n_chars")).isEmpty()
    assert docs_df.count() > 0.6 * sample_df.count()

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert pieces_df.filter("start = 0").count() == docs_df.count()


def test_line_candidates_are_computed_once_without_broadcast(
    spark, as_if_large, monkeypatch
):
    rows_computed = spark.sparkContext.accumulator(0)
    row_counts = []
    original_prefilter = line_dedup.sieved

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    def prefilter_spy(df, keys_df, on):
        filtered_df = original_prefilter(df, keys_df, on)
        if on != ["token"]:
            return filtered_df
        row_counts.append(filtered_df.count())
        return filtered_df.mapInArrow(count_rows, filtered_df.schema)

    monkeypatch.setattr(line_dedup, "sieved", prefilter_spy)
    deduplicated_df = corpus_pipeline.remove_repeated_lines(
        spark,
        make_documents_df(spark, make_near_duplicates_with_distractors(150, 100)),
        "",
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(150, 250),
    ]
    assert rows_computed.value == sum(row_counts) > 0


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, CLEAN_TEXT), (2, CLEAN_TEXT), (3, None)], [1])]
)
def test_run_pipeline_reads_input_directory(spark, tmp_path, rows, expected):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert [
        piece.doc_id
        for piece in corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    ] == expected
