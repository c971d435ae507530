"""Tests comparing the generic operators with brute-force results, on skewed input and large-data code paths."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lag,
    lead,
    lit,
    row_number,
    sha1,
    spark_partition_id,
    struct,
)

from firmpulse.operators.chains import find_roots
from firmpulse.operators.components import connected_components
from firmpulse.operators.cooccurrence import count_cooccurrences, deduplicate_groups
from firmpulse.operators.edit_distance import edit_distance_join
from firmpulse.operators.graph import Graph
from firmpulse.operators.joins import fits_broadcast, lookup_join, sieved
from firmpulse.operators.neighbours import nearest_neighbours
from firmpulse.operators.ordering import exact_median, add_row_position
from firmpulse.operators.phrases import PhraseIndex
from firmpulse.operators.ranking import latest, top_k
from firmpulse.operators.spectral import compute_column_embeddings
from firmpulse.plans.news.pacing import count_missed_articles
from firmpulse.sources.scratch import materialize
from tests.building import BASE_TIME, make_df
from tests.comparing import assert_same_rows, edit_distance

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def chance():
    return random.Random(1)


@pytest.fixture
def skewed(spark, chance):
    keys = ["hot"] * 12 + ["warm"] * 3 + [None] * 3 + list("abcd")
    rows = [
        (
            chance.choice(keys),
            row_id,
            chance.choice([0, 0, None, chance.randint(-9, 99)]),
        )
        for row_id in range(900)
    ]
    return make_df(
        spark,
        "key string, row_id int, value int",
        [*rows, ("single", 900, 5), ("blank", 901, None)],
    )


def max_partition_fraction(df):
    sizes = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup = make_df(
        spark,
        "key string, note int",
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)],
    )
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_salted_join_spreads_duplicate_rows_across_partitions(spark, hot_key):
    duplicates = make_df(spark, "key string", [(hot_key,)] * 800)
    joined = lookup_join(
        duplicates,
        make_df(spark, "key string, note int", [("hot", 1)]),
        ["key"],
        "left",
    )
    assert max_partition_fraction(joined) < 0.5


def test_only_materialized_tables_within_threshold_are_broadcast(spark):
    small, large = (
        materialize(spark.range(size).select(sha1(F.hex("id"))).coalesce(1))
        for size in (10, 10_000)
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64KB")
    assert [fits_broadcast(df) for df in (small, large, spark.range(1))] == [
        True,
        False,
        False,
    ]


def test_table_small_only_when_compressed_is_not_broadcast(spark):
    compressed = materialize(
        spark.range(10_000).withColumn("note", lit("x" * 1000)).coalesce(1)
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "128KB")
    assert (fits_broadcast(compressed), fits_broadcast(compressed.drop("note"))) == (
        False,
        True,
    )


def test_row_position_matches_window_row_number_lag_and_lead(skewed):
    order = [desc_nulls_last("value"), "row_id"]
    window = Window.partitionBy("key").orderBy(*order)
    value_struct = struct("value")
    expected = skewed.select(
        "*",
        row_number().over(window),
        lag(value_struct).over(window),
        lead(value_struct).over(window),
    )
    assert_same_rows(
        add_row_position(skewed, ["key"], order, neighbours=["value"]), expected
    )


def test_single_group_is_numbered_across_multiple_partitions(skewed):
    numbered = add_row_position(skewed, [], ["row_id"]).filter(
        col("position") == col("row_id") + 1
    )
    assert numbered.count() == skewed.count()
    assert max_partition_fraction(numbered) < 0.6


def test_exact_median(skewed):
    groups = defaultdict(list)
    for key, _, value in skewed.dropna(subset="value").collect():
        groups[key].append(value)
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(exact_median(skewed, ["key"], "value", "row_id"), expected)


@pytest.mark.parametrize("size", [2, 8, 9, 16])
def test_exact_median_at_partition_boundary(spark, size):
    df = make_df(
        spark, "key int, row_id int, value int", [(0, i, i**2) for i in range(size)]
    )
    assert exact_median(
        df, ["key"], "value", "row_id"
    ).first().median == statistics.median(n**2 for n in range(size))


@pytest.mark.parametrize("k", [3, 5000])
def test_top_k(skewed, k):
    ranked = skewed.withColumn(
        "rank_no",
        row_number().over(Window.partitionBy("key").orderBy("value", "row_id")),
    )
    assert_same_rows(
        top_k(skewed, ["key"], ["value", "row_id"], k),
        ranked.filter(col("rank_no") <= k),
    )


def test_latest_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        "key string, at int, row_id int, value int",
        [("a", 1, 9, 5), ("a", 2, 1, 6), ("a", 2, 2, None)],
    )
    assert_same_rows(latest(df, ["key"], ["at", "row_id"]), [("a", 2, 2, None)])


def test_phrase_index_finds_every_occurrence(spark, chance):
    def random_words(max_words):
        return chance.choices(
            ["united", "nord", "ag", "a", "börde"], k=chance.randint(1, max_words)
        )

    phrases = {tuple(random_words(4)) for _ in range(40)}
    texts = [random_words(30) for _ in range(30)] + [
        ["filler"] * 20_000 + list(max(phrases, key=len))
    ]
    expected = [
        (text_id, offset, " ".join(phrase))
        for text_id, words in enumerate(texts)
        for offset in range(len(words))
        for phrase in phrases
        if tuple(words[offset : offset + len(phrase)]) == phrase
    ]
    documents = make_df(
        spark,
        "id int, body string",
        [(n, "(" + ", ".join(words).upper()) for n, words in enumerate(texts)],
    )
    index = PhraseIndex(
        make_df(spark, "phrase string", [(" ".join(phrase),) for phrase in phrases])
    )
    assert_same_rows(
        index.find(documents, ["body"], ["id"]).select("id", "word_no", "phrase"),
        expected,
    )


@pytest.mark.parametrize(("max_distance", "crowded_above"), [(1, 200), (2, 3)])
def test_edit_distance_join_finds_all_pairs(spark, chance, max_distance, crowded_above):
    def add_typos(name):
        for _ in range(chance.randint(0, 3)):
            offset = chance.randint(0, len(name))
            name = (
                name[:offset]
                + chance.choice(["", "a", "𝒜"])
                + name[offset + chance.randint(0, 1) :]
            )
        return name

    right = {
        "".join(chance.choices("abü", k=chance.randint(0, 4)))
        + chance.choice(["", " holding ag"])
        for _ in range(120)
    }
    left = {add_typos(name) for name in sorted(right)}
    expected = [
        (a, b, distance)
        for a in left
        for b in right
        if (distance := edit_distance(a, b)) <= max_distance
    ]
    dfs = (
        make_df(spark, "text string", [(name,) for name in names])
        for names in (left, right)
    )
    assert_same_rows(edit_distance_join(*dfs, max_distance, crowded_above), expected)


@pytest.mark.parametrize("min_count", [1, 2, 3])
def test_cooccurrences_with_group_spanning_multiple_blocks(spark, chance, min_count):
    groups = [
        set(range(40)),
        set(range(10, 35)),
        *(set(chance.sample(range(50), chance.randint(1, 6))) for _ in range(60)),
    ]
    groups += [set(range(30, 48))] * 3 + groups[-5:]
    counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, count, sum(a in group or b in group for group in groups))
        for (a, b), count in counts.items()
        if count >= min_count
    ]
    members = make_df(
        spark,
        "group int, item int",
        [(n, item) for n, group in enumerate(groups) for item in group],
    )
    result = count_cooccurrences(members, min_count=min_count, block_size=7)
    assert_same_rows(result.select("item_a", "item_b", "n_both", "n_either"), expected)


def test_find_roots_on_long_chains_stars_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 34)]
    star = [(node, 0) for node in range(100, 200)]
    cycles = [(300, 300), (301, 302), (302, 303), (303, 301), (304, 301)]
    expected = (
        [(n, 0, n) for n, _ in chain]
        + [(n, 0, 1) for n, _ in star]
        + [(n, None, None) for n, _ in cycles]
    )
    assert_same_rows(
        find_roots(make_df(spark, "node int, parent int", chain + star + cycles)),
        expected,
    )


def test_connected_components_on_chain_star_and_pair(spark):
    edges = [
        *pairwise(range(20)),
        *((100, leaf) for leaf in range(101, 160)),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "node int, neighbour int", edges)
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(20)),
        set(range(100, 160)),
        {200, 201},
    ]


@pytest.fixture
def hub_links():
    return [(0, leaf, 1 + leaf % 3) for leaf in range(1, 30)] + [
        (29, 30, 2),
        (30, 31, 9),
        (32, 33, 1),
    ]


@pytest.fixture
def hub_graph(spark, hub_links):
    return Graph(make_df(spark, "node int, neighbour int, weight int", hub_links))


def test_page_rank_matches_power_iteration(hub_links, hub_graph):
    weights = np.zeros((34, 34))
    for a, b, weight in hub_links:
        weights[a, b] = weights[b, a] = weight
    ranks = np.full(34, 1 / 34)
    for _ in range(7):
        ranks = 0.15 / 34 + 0.85 * weights @ (ranks / weights.sum(axis=0))
    expected = zip(
        range(34), (weights > 0).sum(axis=0).tolist(), ranks.tolist(), strict=True
    )
    assert_same_rows(hub_graph.page_rank(7), expected)


def test_nearest_seed_breaks_ties_by_smallest_id(spark, hub_graph):
    nearest = {
        row.node: row[1:]
        for row in hub_graph.nearest_seed(
            make_df(spark, "node int", [(5,), (31,), (99,)])
        ).collect()
    }
    assert (nearest[29], nearest[30], nearest[99]) == ((5, 2), (31, 1), (99, 0))
    assert set(nearest) == {*range(32), 99}


def test_label_propagation_does_not_oscillate_on_node_pairs(hub_graph):
    labels = dict(hub_graph.propagate_labels(3).collect())
    assert (labels[7], labels[30], labels[31], labels[32], labels[33]) == (
        0,
        30,
        30,
        32,
        32,
    )


def test_nearest_neighbours_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(200, 40))
    vectors = np.vstack(
        [originals, originals + 0.3 * rng.normal(size=(200, 40)), np.ones((200, 40))]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = make_df(
        spark, "item int, vector array<double>", list(enumerate(vectors.tolist()))
    )
    result = nearest_neighbours(df, k=3, block_size=32).collect()

    assert Counter(row.item for row in result) == dict.fromkeys(range(600), 3)
    assert all(
        row.similarity == pytest.approx(vectors[row.item] @ vectors[row.neighbour])
        for row in result
    )
    assert (
        sum(
            row.neighbour == row.item + 200
            for row in result
            if row.item < 200 and row.rank_no == 1
        )
        >= 195
    )


@pytest.mark.parametrize("n_articles", [20, 600])
def test_identical_groups_are_deduplicated(spark, n_articles):
    members = spark.range(600 * n_articles).selectExpr(
        "id div 600 AS group", "id % 600 AS item"
    )
    assert_same_rows(
        deduplicate_groups(members, []), [(0, item, n_articles) for item in range(600)]
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 10)
    retained_keys = {
        key for (key,) in sieved(spark.range(100_000), keys_df, ["id"]).collect()
    }
    assert retained_keys >= set(range(0, 100_000, 10)) and len(retained_keys) < 10_200


def test_oversized_phrase_filter_is_coarsened(spark):
    index = PhraseIndex(
        spark.range(500).selectExpr("concat('w', id, ' inc') AS phrase"),
        max_filter_bytes=1000,
    )
    matches = index.find(
        make_df(spark, "text string", [("W7 Inc. and w500 inc, w499 inc",)]),
        ["text"],
        [],
    )
    assert index._filter.count() <= 1000 // 60
    assert_same_rows(matches.select("phrase"), [("w7 inc",), ("w499 inc",)])


def test_column_embeddings_match_truncated_eigendecomposition(spark):
    rng = np.random.default_rng(0)
    matrix = rng.random((60, 6)) * 0.1 + np.kron(np.eye(3), np.ones((20, 2))) * (
        1 + rng.random((60, 1))
    )
    row_sums = matrix.sum(axis=1, keepdims=True)
    gram = matrix.T @ (
        matrix - row_sums @ (row_sums.T @ matrix) / (row_sums.T @ row_sums)
    ) - np.diag((matrix**2).sum(axis=0))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)

    entries = [
        (row, 0, column, value) for (row, column), value in np.ndenumerate(matrix)
    ]
    result = compute_column_embeddings(
        make_df(spark, "row int, stratum int, column int, value double", entries),
        3,
        steps=2,
    )
    embeddings = np.array([embedding for _, embedding in sorted(result.collect())])
    np.testing.assert_allclose(
        embeddings @ embeddings.T,
        eigenvectors * eigenvalues.clip(0) @ eigenvectors.T,
        atol=1e-6,
    )


def test_column_embeddings_with_weighted_partial_rows_across_blocks(spark):
    rng = np.random.default_rng(1)
    matrix = np.zeros((90, 6))
    weights = 0.5 + rng.random(6)
    partial_rows = []
    for row in [*range(90)] * 3:
        columns = sorted({row % 3, row % 3 + 3, int(rng.integers(6))}) if row else []
        value = 0.1 + rng.random()
        matrix[row, columns] += value * weights[columns]
        partial_rows.append((row, row % 2, columns, value))
    gram = matrix.T @ matrix - np.diag((matrix**2).sum(axis=0))
    for stratum in (matrix[0::2], matrix[1::2]):
        baseline = stratum.sum(axis=1) @ stratum
        gram -= np.outer(baseline, baseline) / baseline.sum()
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    assert eigenvalues.max() > 1

    entries = make_df(
        spark, "row int, stratum int, column array<int>, value double", partial_rows
    )
    weights_df = make_df(spark, "column int, weight double", enumerate(weights))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        result = compute_column_embeddings(
            entries, 3, steps=2, weights=weights_df, block_entries=12
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    embeddings = np.array([embedding for _, embedding in sorted(result)])
    np.testing.assert_allclose(
        embeddings @ embeddings.T,
        eigenvectors * eigenvalues.clip(0) @ eigenvectors.T,
        atol=1e-6,
    )


def test_missed_article_count_matches_brute_force_across_blocks(spark, chance):
    rows = [
        ("A", *(BASE_TIME + timedelta(hours=chance.randrange(12)) for _ in range(2)))
        for _ in range(150)
    ]
    n_missed = sum(
        sum(at > row[1] and ingested_at <= row[2] for _, at, ingested_at in rows) >= 20
        for row in rows
    )
    df = make_df(
        spark, "company_name string, at timestamp_ntz, ingested_at timestamp_ntz", rows
    )
    assert_same_rows(count_missed_articles(df, 20, block_rows=7), [("A", n_missed)])
