"""An exact edit distance join that avoids comparing all pairs of texts.

Each text is split into segments. ``k`` edits can change at most ``k`` of them, so a text within distance
``k`` contains all the others, shifted by at most ``k`` positions. Each choice of edited segments gives
a signature of the unchanged ones, and only texts that share a signature are compared.

When a signature bucket is oversized, e.g. for names with a long common suffix, its texts are retried
with twice as many segments. Once segments are single characters, texts that share a signature are
guaranteed to be similar.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, length, levenshtein, substring, xxhash64

from firmpulse.functions.columns import array_literal
from firmpulse.operators.joins import join_materialized
from firmpulse.operators.partitions import ensure_parallelism
from firmpulse.sources.scratch import materialize

INITIAL_SEGMENTS = 8
MAX_BUCKET_SIZE = 200


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs of ``left_text`` and ``right_text`` within ``max_distance``, with their ``distance``.

    Both inputs must have a ``text`` column of distinct values. Pass the smaller one as ``left``.
    """
    n_segments = max(INITIAL_SEGMENTS, max_distance + 1)
    candidates = []
    while True:
        probes = _generate_signatures(
            materialize(left), n_segments, max_distance, max_growth=max_distance
        )
        entries = _generate_signatures(
            materialize(right), n_segments, max_distance, max_growth=0
        )
        bucket_sizes = (
            entries.filter(length("text") > n_segments).groupBy("signature").count()
        )
        hot_keys = materialize(
            bucket_sizes.filter(col("count") > max_bucket_size).select("signature")
        )

        cold_probes = join_materialized(
            probes, hot_keys, ["signature"], "left_anti"
        ).withColumnRenamed("text", "left_text")
        cold_entries = join_materialized(entries, hot_keys, ["signature"], "left_anti")
        # Force a sort-merge join: the planner underestimates the signatures per text and would broadcast them.
        candidates.append(cold_probes.join(cold_entries.hint("merge"), "signature"))
        if hot_keys.isEmpty():
            break
        left = (
            join_materialized(probes, hot_keys, ["signature"]).select("text").distinct()
        )
        right = (
            join_materialized(entries, hot_keys, ["signature"])
            .select("text")
            .distinct()
        )
        n_segments *= 2

    pairs = (
        reduce(DataFrame.unionByName, candidates)
        .select("left_text", col("text").alias("right_text"))
        .distinct()
    )
    scored_pairs = pairs.withColumn("distance", levenshtein("left_text", "right_text"))
    return scored_pairs.filter(col("distance") <= max_distance)


def _iter_edit_patterns(
    n_segments: int, n_edited: int, max_growth: int
) -> Iterator[dict[str, list[int]]]:
    """Yield the unchanged spans around each choice of edited segments, and how far the edits shift each span."""
    for edited in combinations(range(n_segments), n_edited):
        for length_deltas in product(
            range(-max_growth, max_growth + 1), repeat=n_edited
        ):
            if sum(map(abs, length_deltas)) <= max_growth:
                yield {
                    "starts": [0, *(segment + 1 for segment in edited)],
                    "ends": [*edited, n_segments],
                    "shifts": list(accumulate(length_deltas, initial=0)),
                }


def _generate_signatures(
    texts: DataFrame, n_segments: int, n_edited: int, max_growth: int
) -> DataFrame:
    patterns = array_literal(
        list(_iter_edit_patterns(n_segments, n_edited, max_growth)),
        "struct<starts: array<int>, ends: array<int>, shifts: array<int>>",
    )
    original_length = length("text") - col("shifts")[n_edited]

    def segment_offset(segment: Column) -> Column:
        return (segment * original_length / n_segments).cast("int")

    def extract_span(index: int) -> Column:
        start = segment_offset(col("starts")[index])
        end = segment_offset(col("ends")[index])
        return substring("text", start + col("shifts")[index] + 1, end - start)

    signature = xxhash64(
        original_length, "ends", *map(extract_span, range(n_edited + 1))
    )
    return (
        ensure_parallelism(texts)
        .select("text", inline(patterns))
        .select(signature.alias("signature"), "text")
    )
