"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest

from firmpulse.llm import line_dedup, queries
from firmpulse.llm.line_dedup import deduplicate_lines, remove_repeated_lines
from firmpulse.llm.words import TokenizedTexts
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents_df,
    apply_random_edits,
    make_near_duplicates_with_distractors,
    sort_rows,
    generate_random_text,
    with_clashing_columns,
)


def brute_force_line_dedup(rows, similarity=0.8):
    num, den = Fraction(str(similarity)).as_integer_ratio()
    seen_by_size, result = defaultdict(set), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for line_index, line in enumerate(lines):
            words = frozenset(re.findall(rb"[0-9a-z\x80-\xff]+", line.encode().lower()))
            n = len(words)
            candidates = (
                other
                for size in range(n * num // den, n * den // num + 1)
                for other in seen_by_size.get(size, ())
            )
            if words and any(
                (num + den) * len(words & other) >= num * (n + len(other))
                for other in candidates
            ):
                removed.append(line_index)
            seen_by_size[n].add(words)
        deduplicated_text = "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        result.append((doc_id, deduplicated_text, len(lines), removed))
    return sort_rows(result)


@pytest.mark.parametrize("similarity, neighbours", [(0.8, 128), (0.8, 0), (0.5, 2)])
def test_near_duplicate_clusters_match_brute_force(
    spark, as_if_large, similarity, neighbours
):
    rng = random.Random(3)
    base_lines = [
        generate_random_text(rng, n, 400)
        for n in (1, 2, 4, 5, 9, 10, 20, 20, 20, 45, 300)
    ]

    def generate_line():
        variant = apply_random_edits(rng, rng.choice(base_lines), rng.randrange(5), 400)
        return rng.choice(
            [
                variant,
                variant,
                f"{variant} {generate_random_text(rng, 2, 400)}",
                generate_random_text(rng, 6, 12),
                "",
                "--",
            ]
        )

    rows = [
        (i, "\n".join(generate_line() for _ in range(rng.randint(1, 12))))
        for i in range(250)
    ]
    result_df = deduplicate_lines(
        make_documents_df(spark, rows), similarity, neighbours
    )
    assert sort_rows(result_df.collect()) == brute_force_line_dedup(rows, similarity)


def test_lines_sharing_single_words_skip_full_join(spark, monkeypatch):
    # Synthetic lines with a vocabulary so small that even the rarest word appears in hundreds of them.
    rng = random.Random(5)
    unresolved_counts = []
    original_match = line_dedup._matched_in_full
    lines = [
        " ".join(f"w{word}" for word in rng.sample(range(300), 20)) for _ in range(4000)
    ]
    lines.append(f"{lines[0]} again")

    def match_spy(unresolved_df, *args):
        unresolved_counts.append(unresolved_df.count())
        return original_match(unresolved_df, *args)

    monkeypatch.setattr(line_dedup, "_matched_in_full", match_spy)
    result_df = deduplicate_lines(make_documents_df(spark, list(enumerate(lines))))
    assert [row.doc_id for row in result_df.collect() if row.removed_lines] == [4000]
    assert unresolved_counts == [0]


def test_candidate_lookup_skips_lines_sharing_one_word_with_unresolved_line(
    spark, monkeypatch
):
    fetched_docs = set()
    original_prefilter = line_dedup.sieved

    def prefilter_spy(df, keys_df, on):
        filtered_df = original_prefilter(df, keys_df, on)
        if on == ["token"]:
            fetched_docs.update(row.doc_order for row in filtered_df.collect())
        return filtered_df

    monkeypatch.setattr(line_dedup, "sieved", prefilter_spy)
    rows = make_near_duplicates_with_distractors(150, 1000)
    assert sort_rows(
        deduplicate_lines(make_documents_df(spark, rows)).collect()
    ) == brute_force_line_dedup(rows)
    assert fetched_docs == set(range(150))


def test_falls_back_to_second_candidate_when_best_is_false_positive(spark, as_if_large):
    # Synthetic lines. Words that flip the same bit cancel out, so the first and last lines have equal bitmaps.
    words = [f"w{i}" for i in range(3000)]
    bit_positions = TokenizedTexts([" ".join(words).encode()]).hashes % 128
    colliding_words = [word for word, bit in zip(words, bit_positions) if bit == 0]
    shared_words = [f"shared{i}" for i in range(20)]
    lines = [
        [*shared_words, *colliding_words[:4]],
        [*shared_words, "own", "words"],
        [*shared_words, *colliding_words[4:6]],
    ]
    # Repeat the colliding words to make them frequent, which keeps them out of the prefixes.
    rows = [*enumerate(map(" ".join, lines)), (3, " ".join(colliding_words[:6] * 20))]
    results = sort_rows(deduplicate_lines(make_documents_df(spark, rows)).collect())
    assert results == brute_force_line_dedup(rows)
    assert [doc_id for doc_id, _, _, removed in results if removed] == [2]


def test_token_is_split_across_batches_only_if_reported_as_oversized(monkeypatch):
    monkeypatch.setattr(line_dedup, "_ENTRIES_AT_ONCE", 2)
    monkeypatch.setattr(line_dedup, "_MAX_ENTRIES_OF_WORD", 4)
    tokens = [1] * 3 + [2] * 9 + [3] * 8 + [4] * 4 + [5]
    batches = pa.table({"token": tokens}).to_batches(2)
    rebatched = [
        (batch["token"].to_pylist(), oversized)
        for batch, oversized in line_dedup._rebatch_by_token(batches)
    ]
    assert [token for batch_tokens, _ in rebatched for token in batch_tokens] == tokens
    assert all(
        token in oversized or batch_tokens.count(token) == tokens.count(token)
        for batch_tokens, oversized in rebatched
        for token in batch_tokens
    )


def test_threshold_is_inclusive_and_removed_lines_still_match(spark):
    rows = [
        (1, "a b c d\nA, b c d e!\n\n* * *\n\nb c d e\nc d e f"),
        (2, "* * *\nd c b a a"),
        (3, None),
        (4, ""),
    ]
    assert sort_rows(deduplicate_lines(make_documents_df(spark, rows)).collect()) == [
        (1, "a b c d\n\n* * *\n\nc d e f", 7, [1, 5]),
        (2, "* * *", 2, [1]),
        (3, None, 0, []),
        (4, "", 1, []),
    ]


def test_handles_null_ids_duplicate_ids_and_clashing_columns(spark):
    rows = [
        (1, "menu\nown"),
        (1, "menu\nown"),
        (2, "menu\n--"),
        (3, "menu\nx"),
        (3, "y\nmenu"),
        (None, "own\nz"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*rows, (None, None), (5, "")])
    )
    deduplicated_df = remove_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, "menu\nown"),
        (3, "x"),
        (3, "y"),
        (5, ""),
        (None, "z"),
        (None, None),
    ]
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        (*row, *CLASHING_NAMES) for row in expected
    )


def test_handles_long_lines_and_large_line_counts(spark):
    rng = random.Random(4)
    long_line = generate_random_text(rng, 200_000, 10**6)
    many_lines = "\n".join(f"n{i % 30_000}" for i in range(40_000))
    rows = [
        (1, long_line),
        (2, f"kept\n{apply_random_edits(rng, long_line, 5000)}"),
        (3, many_lines),
    ]
    removed_by_doc = {
        row.doc_id: row.removed_lines
        for row in deduplicate_lines(make_documents_df(spark, rows)).collect()
    }
    assert removed_by_doc == {1: [], 2: [1], 3: list(range(30_000, 40_000))}


def test_drops_duplicate_document_with_many_lines(spark):
    many_lines = "\n".join(f"line{i}" for i in range(60_000))
    assert [
        row.doc_id
        for row in remove_repeated_lines(
            make_documents_df(spark, [(1, many_lines), (2, many_lines)])
        ).collect()
    ] == [1]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="above 0"):
        deduplicate_lines(make_documents_df(spark, []), 0)


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sort_rows(
        queries.deduplicated_lines(spark, data_dir).collect()
    ) == brute_force_line_dedup(rows)
