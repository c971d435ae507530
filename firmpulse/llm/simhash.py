"""SimHash near-duplicate detection using a meet-in-the-middle search.

Two fingerprints within a small Hamming distance share a bit-flipped variant halfway between them. Each distinct
fingerprint therefore emits its variants within half the maximum distance, and these serve as the shuffle key.
The number of fingerprints per variant is bounded, so large groups of duplicates cannot create a hot key.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    first,
    lit,
    split,
    struct,
    try_subtract,
    when,
)
from xxhash import xxh64_intdigest

from firmpulse.llm.batches import (
    to_utf8_bytes,
    sizes_to_offsets,
    enumerate_runs,
    map_texts,
)
from firmpulse.llm.components import connected_components
from firmpulse.llm.documents import (
    DOCUMENT_KEY,
    join_documents,
    keyed,
    restore_columns,
    alias_passthrough_columns,
    select_texts,
)
from firmpulse.llm.words import LOWERCASE_TABLE, TokenizedTexts
from firmpulse.operators.joins import lookup_join
from firmpulse.operators.partitions import get_shuffle_partitions
from firmpulse.sources.scratch import materialize, materialize_steps

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_VARIANTS_PER_TASK = 2_000_000
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def compute_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count every time, and a text
    shorter than ``shingle_words`` forms a single shingle. Null text and text without words hash to zero.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates and null ids.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id in
    the connected component, and is null only if all its ids are null. Texts without words are duplicates of
    each other.
    """
    fingerprints_df = _materialize_fingerprints(docs, shingle_words)
    clusters_df = _cluster_fingerprints(fingerprints_df, max_distance)
    component_ids_df = clusters_df.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labels_df = lookup_join(
        clusters_df.select("fingerprint", "component"), component_ids_df, ["component"]
    ).drop("component")
    labelled_df = lookup_join(
        fingerprints_df.select("doc_id", "fingerprint"), labels_df, ["fingerprint"]
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the first by id, per group from :func:`find_near_duplicate_groups`, with all columns."""
    clusters_df = _cluster_fingerprints(
        _materialize_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys_df = (
        clusters_df.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
        .select(*DOCUMENT_KEY)
    )
    return restore_columns(
        join_documents(
            alias_passthrough_columns(docs), materialize(canonical_keys_df), "left_semi"
        ),
        docs,
    )


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``node``/``neighbour`` edges that connect all distinct fingerprints within ``max_distance`` bits.

    Every fingerprint that emits a variant is within ``max_distance`` of all fingerprints at most
    ``max_distance // 2`` bits from that variant. It is linked only to the lowest-ranked of those, which gives the
    same connectivity as linking all pairs. A pair collides at several variants and is kept at just one. If a
    lower-ranked fingerprint displaces it there, both endpoints are within range of that fingerprint, and so are
    connected through it by the same argument.
    """
    half_distance = max_distance // 2
    fingerprint = col("fingerprint")
    flips = col("flips")
    variant = fingerprint.bitwiseXOR(flips)

    # For an odd distance, one side must flip an extra bit. The one with more set bits can do so by only clearing bits.
    masks = [
        sum(bits)
        for n in range(max_distance - half_distance + 1)
        for bits in combinations(_single_bit_masks(), n)
    ]
    variants_df = fingerprints_df.select(
        fingerprint, explode(_long_array_literal(masks)).alias("flips")
    )
    variants_df = variants_df.filter(
        (bit_count(flips) <= half_distance) | (fingerprint.bitwiseAND(flips) == flips)
    )

    n_variants = fingerprints_df.count() * sum(
        1 if n <= half_distance else 0.5**n for n in map(_popcount, masks)
    )
    n_partitions = max(
        get_shuffle_partitions(fingerprints_df.sparkSession),
        math.ceil(n_variants / _VARIANTS_PER_TASK),
    )
    is_near = bit_count(flips) <= half_distance
    variant_window = Window.partitionBy("variant").orderBy(
        is_near.desc(), bit_count(fingerprint), fingerprint
    )
    candidates_df = variants_df.repartition(n_partitions, variant).withColumn(
        "variant", variant
    )
    candidates_df = candidates_df.withColumn(
        "least",
        first(fingerprint).over(
            variant_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )

    diff_bits = fingerprint.bitwiseXOR(col("least"))
    canonical_flips = when(
        bit_count(diff_bits) <= 2 * half_distance,
        _lowest_set_bits(diff_bits, half_distance),
    )
    canonical_flips = canonical_flips.otherwise(
        _lowest_set_bits(diff_bits.bitwiseAND(fingerprint), half_distance + 1)
    )
    verified_df = candidates_df.filter(
        bit_count(diff_bits).between(1, max_distance) & (flips == canonical_flips)
    )
    return verified_df.select(
        fingerprint.alias("node"), col("least").alias("neighbour")
    )


def _single_bit_masks() -> list[int]:
    """Return the 64 signed longs that have exactly one bit set."""
    return [*(2**bit for bit in range(63)), -(2**63)]


def _popcount(mask: int) -> int:
    return (mask % 2**64).bit_count()


def _long_array_literal(values: list[int]) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _lowest_set_bits(bits: Column, n: int) -> Column:
    """Return a mask of the ``n`` lowest set bits."""
    remaining_bits = bits
    for _ in range(n):
        remaining_bits = remaining_bits.bitwiseAND(
            coalesce(try_subtract(remaining_bits, lit(1)), lit(0))
        )
    return bits.bitwiseXOR(remaining_bits)


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprints_df = keyed(select_texts(docs)).withColumn(
        "fingerprint", compute_simhash("text", shingle_words)
    )
    return materialize(fingerprints_df.drop("text"))


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and its connected ``component``."""

    def build_clusters() -> DataFrame:
        distinct_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        )
        distinct_df = materialize(distinct_df)
        # Each narrow row explodes into hundreds of variants, so use more partitions than the input size suggests.
        repartitioned_df = distinct_df.select("fingerprint").repartition(
            get_shuffle_partitions(fingerprints_df.sparkSession)
        )
        components_df = connected_components(
            find_hamming_edges(repartitioned_df, max_distance)
        )
        labelled_df = distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        return labelled_df.withColumn("component", coalesce("component", "fingerprint"))

    return materialize_steps(fingerprints_df.sparkSession, build_clusters)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts(to_utf8_bytes(texts), LOWERCASE_TABLE)
    single_spaced = np.frombuffer(words.folded, np.uint8)[
        words.inside | np.roll(words.inside, 1)
    ].tobytes()
    word_offsets = sizes_to_offsets(words.ends - words.starts + 1)

    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - shingle_sizes + 1, 0)
    text_idx, shingle_idx = enumerate_runs(n_shingles)
    first_word_idx = words.bounds[text_idx] + shingle_idx
    shingles = map(
        single_spaced.__getitem__,
        map(
            slice,
            word_offsets[first_word_idx].data,
            (word_offsets[first_word_idx + shingle_sizes[text_idx]] - 1).data,
        ),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_word_idx)
    )

    # Building a histogram per hash byte and deriving the bit counts from it takes 8 passes instead of 64.
    bin_offsets = text_idx * 256
    byte_counts = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view("8u1").T
    )
    bit_counts = np.hstack(
        [counts.reshape(-1, 256) @ _BYTE_TO_BITS for counts in byte_counts]
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
