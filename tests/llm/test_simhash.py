"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from firmpulse.llm import queries
from firmpulse.llm.components import connected_components
from firmpulse.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    generate_random_text,
    with_clashing_columns,
)


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(fingerprints, max_distance):
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= max_distance
        ],
    )


def brute_force_simhash_dedup(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    clusters = cluster_by_hamming_distance({value for _, value in fingerprints}, 3)
    min_id_by_cluster = {}
    for doc_id, value in sorted(pair for pair in fingerprints if pair[0] is not None):
        min_id_by_cluster.setdefault(clusters[value], doc_id)
    return [
        (doc_id, value, min_id_by_cluster.get(clusters[value]))
        for doc_id, value in fingerprints
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_hamming_edges_match_brute_force_clusters(spark, distance):
    rng = random.Random(distance)
    fingerprints = {
        0,
        7,
        2**64 - 1,
        2**61 - 1,
        2**63 + 2**40 - 1,
        2**40 - 1,
        2**63 + 2**20 - 2,
        2**20 - 1,
    }
    for _ in range(150):
        center = rng.getrandbits(64)
        fingerprints |= {
            center,
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))),
        }
    for _ in range(12):
        center = rng.getrandbits(64)
        fingerprints |= {
            center ^ rng.getrandbits(9) << 55 for _ in range(rng.choice([4, 8, 30]))
        }
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(fingerprints_df, distance).collect()
    ]
    assert all((a ^ b).bit_count() <= distance for a, b in edges)
    assert len(set(map(frozenset, edges))) == len(edges)
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, distance)


def test_connected_components_of_chain_and_star_graphs(spark, as_if_large):
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(-1, -i) for i in range(2, 300)]
        + [(900, 901), (901, 900)]
    )
    results = connected_components(
        spark.createDataFrame(edges, "node long, neighbour long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(results) == len(nodes) and len({row.component for row in results}) == 3
    assert find_connected_components(nodes, results) == find_connected_components(
        nodes, edges
    )


def test_edge_case_rows_match_brute_force(spark, as_if_large):
    rng = random.Random(2)
    base_text = generate_random_text(rng, 400)
    rows = [(i, apply_random_edits(rng, base_text, i % 7)) for i in range(40)] + [
        (50, generate_random_text(rng, 200_000))
    ]
    rows += [
        (60, None),
        (61, ""),
        (62, " \t\x0b"),
        (63, "One"),
        (64, "ONE\n"),
        (64, "ONE\n"),
        (65, "É b c"),
    ]
    rows += [(66, "a\0 b  c\r\nd"), (None, base_text), (None, "all by itself")]
    results = find_near_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, rows))
    ).collect()
    assert sort_rows(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in results
    ) == sort_rows(brute_force_simhash_dedup(rows))


def test_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (2, "A  b c"),
        (2, "A  b c"),
        (None, "a b c"),
        (None, "other"),
        (7, None),
        (8, ""),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.collect()) == [
        (*row, *CLASHING_NAMES) for row in [(2, "A  b c"), (7, None), rows[4]]
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in brute_force_simhash_dedup(rows)
    ]
    assert sort_rows(queries.simhash_groups(spark, data_dir).collect()) == sort_rows(
        expected
    )
