"""Test the M-tree and sharded top-k search against brute force."""

import math

import numpy as np
import pytest

from firmpulse.llm import queries
from firmpulse.llm.metric_tree import MTree
from firmpulse.llm.vector_search import quantize_embedding, search_top_k
from firmpulse.statements import build_statement
from tests.comparing import assert_matches_sql
from tests.llm.corpora import with_clashing_columns


def brute_force_top_k(vectors, query_ids, k):
    def find_top_k(query_id):
        scores = [
            (-sum(map(int.__mul__, vectors[query_id], candidate)), i)
            for i, candidate in vectors.items()
            if i != query_id
        ]
        return [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]

    return [row for query_id in sorted(query_ids) for row in find_top_k(query_id)]


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


@pytest.mark.parametrize(
    "size, width, spread",
    [(1, 3, 9), (4, 2, 9), (700, 3, 2), (700, 8, 300), (300, 4, 10**9)],
)
@pytest.mark.parametrize("page_entries", [3, 64])
def test_tree_returns_top_k_and_breaks_ties_by_smaller_id(
    size, width, spread, page_entries
):
    rng = np.random.default_rng(size)
    ids = rng.permutation(size)
    vectors = rng.integers(-spread, spread, (size, width))
    vectors[: size // 3] = vectors[-1]
    results = MTree(ids, vectors, page_entries).search(ids[::7], vectors[::7], 5)
    expected = brute_force_top_k(
        dict(zip(ids.tolist(), vectors.tolist())), ids[::7].tolist(), 5
    )
    assert sorted(zip(*results)) == sorted(
        (query_id, i, score) for query_id, _, i, score in expected
    )


def test_tree_prunes_most_dot_products_for_low_dimensional_vectors():
    points = np.random.default_rng(8).normal(size=(20_000, 4))
    vectors = (1000 * points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
        np.int64
    )
    tree = MTree(np.arange(20_000), vectors)
    _, _, scores = tree.search(np.arange(100), vectors[:100], 5)
    dot_products = vectors[:100] @ vectors.T
    np.fill_diagonal(dot_products, 0)
    assert scores.tolist() == np.sort(dot_products)[:, :-6:-1].ravel().tolist()
    assert tree.n_scored < 0.05 * dot_products.size


def test_handles_edge_case_rows_across_shards(spark):
    rng = np.random.default_rng(9)
    valid_vectors = {
        i: rng.integers(-3, 4, 4 + i % 2).tolist() for i in range(-5, 400)
    } | {400: [], 401: [2**31, 1]}
    edge_case_rows = [
        (500, None),
        (501, [1, None]),
        (None, [9, 9]),
        (502, [2**62]),
        (7, valid_vectors[7]),
        (7, [99]),
    ]
    vectors_df = make_vectors_df(spark, [*valid_vectors.items(), *edge_case_rows])
    results = search_top_k(vectors_df, vectors_df, shard_components=64 * 20).collect()
    assert sorted(map(tuple, results)) == brute_force_top_k(
        valid_vectors, valid_vectors, 5
    )


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = make_vectors_df(spark, [(1, [1]), (2, [-4])])
    empty_df = make_vectors_df(spark, [])
    assert sorted(map(tuple, search_top_k(vectors_df, vectors_df).collect())) == [
        (1, 1, 2, -4),
        (2, 1, 1, -4),
    ]
    assert (
        search_top_k(empty_df, vectors_df).count()
        == search_top_k(vectors_df, empty_df).count()
        == 0
    )


def test_quantization_rounds_down_and_maps_non_finite_values_to_null(spark):
    embedding_df = spark.createDataFrame(
        [([0.5, -0.001, math.nan, -math.inf, None],)], "embedding array<float>"
    )
    assert embedding_df.select(quantize_embedding("embedding")).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, data_dir),
        build_statement("nearest_embeddings"),
        data_dir,
    )
