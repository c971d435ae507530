"""Remove lines that are near-duplicates of an earlier line, using an exact set-similarity join.

Exact duplicates are removed first. The words of each distinct line are then sorted from rare to common, and the
line is indexed under a prefix long enough that similar lines must share two of its words (Xiao et al., WWW 2008;
Wang et al., SIGMOD 2016). Candidate pairs go through length, positional and bitmap filters and are then
verified.

One shared word would not be selective enough: in a large corpus even rare words occur in thousands of lines. The
index still has only one entry per prefix word. Its ``followers`` column holds short hash tags of the later words
it can be paired with.

A line needs only one earlier match, so clusters of similar lines are never expanded into all pairs:

1. Each line is compared with the best candidate among its neighbours in the index. This resolves nearly every
   line, at a cost independent of the size of its cluster.
2. Unmatched lines that may have unchecked candidates are joined with all of those candidates. The first step
   flags every entry that could be one, so the index is not scanned again.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, identified by their hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bit_count,
    broadcast,
    coalesce,
    collect_list,
    explode,
    get,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    split,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from firmpulse.llm.batches import (
    MAX_SLICE_ROWS,
    Batches,
    to_utf8_bytes,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    enumerate_runs,
    map_texts,
    slice_by_size,
    coalesce_batches,
    run_start_mask,
    split_text_batches,
    slice_by_text_bytes,
)
from firmpulse.llm.counting import count_hash_buckets
from firmpulse.llm.documents import (
    DOCUMENT_KEY,
    join_documents,
    keyed,
    restore_columns,
    alias_passthrough_columns,
    select_texts,
)
from firmpulse.llm.words import TokenizedTexts, hash_to_bucket
from firmpulse.operators.joins import find_skewed_keys, join_materialized, sieved
from firmpulse.sources.scratch import materialize, materialize_steps

MIN_SIMILARITY = 0.8
NEIGHBOURS = 128

_COUNT_BITS = 22
_RARITY_BITS = 6
# Pack the line's index in its slice, the word's rarity and its hash into 64 bits, so one sort orders by all three.
_TOKEN_BITS = 64 - _RARITY_BITS - (MAX_SLICE_ROWS - 1).bit_length()
_ENTRIES_AT_ONCE = 2**16
_MAX_ENTRIES_OF_WORD = 2**18
_PAIRS_PER_BATCH = 2**18
_ENTRY_BITS = 23
_TAG_DTYPE = np.dtype("<u2")
_WORDS_PER_CLASS = 4
_LINES_PER_ESTIMATE = 32

_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
_BITMAP_COLUMNS = ["bitmap_0", "bitmap_1"]
_NO_WORDS_PATTERN = r"\A[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+\z"

Values = TypeVar("Values", np.ndarray, Column)


def deduplicate_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and the zero-based indices of the ``removed_lines``.

    A line is removed if its word set has a Jaccard similarity of at least ``min_similarity`` with any earlier
    line, removed or not. Lines are ordered by document, then by position. Lines without words are kept.
    Null text has no lines and stays null. Duplicate rows count as one document and are returned once; documents with
    a null id sort last. ``neighbours`` only balances the work between the two steps and never changes the result.
    """
    cleaned = _apply_line_dedup(
        docs.select("doc_id", "text"), min_similarity, neighbours
    )
    return cleaned.select("doc_id", "text", "n_lines", "removed_lines")


def remove_repeated_lines(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Apply :func:`deduplicate_lines`, preserving all columns and dropping documents that lose all their words."""
    cleaned = _apply_line_dedup(
        alias_passthrough_columns(docs), min_similarity, NEIGHBOURS
    )
    return restore_columns(
        cleaned.filter(F.col("kept").isNotNull() | F.col("was_blank")), docs
    )


@dataclass(frozen=True)
class _JaccardThreshold:
    """Filters for a Jaccard similarity of at least ``num / den``, using integer arithmetic on arrays and columns."""

    num: int
    den: int

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        return -(-self.num * size // self.den)

    def n_classes(self, overlap: np.ndarray) -> np.ndarray:
        """Return the number of word hash classes, a power of two, for lines that share ``overlap`` words."""
        target_classes = (
            (self.den - self.num) * overlap // (self.den * _WORDS_PER_CLASS)
        )
        return 1 << np.log2(target_classes.clip(1)).astype(np.int64)

    def longest_match(self, max_overlap: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return the length filter's upper bound, tightened by the ``max_overlap`` possible at a given position."""
        return max_overlap * (self.num + self.den) // self.num - size

    def reached(self, overlap: Values, total_size: Values) -> Values:
        return (self.num + self.den) * overlap >= self.num * total_size

    def tolerates(self, n_unshared: Values, total_size: Values) -> Values:
        return (self.num + self.den) * n_unshared <= (self.den - self.num) * total_size


def _apply_line_dedup(
    docs: DataFrame, min_similarity: float, neighbours: int
) -> DataFrame:
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {min_similarity}"
        )
    threshold = _JaccardThreshold(
        *Fraction(min_similarity).limit_denominator(10**6).as_integer_ratio()
    )
    retained_lines = materialize_steps(
        docs.sparkSession,
        lambda: _find_retained_lines(select_texts(docs), threshold, neighbours),
    )

    lines = coalesce(split("text", "\n"), array())
    annotated = join_documents(docs, retained_lines, "left").withColumn("lines", lines)
    line_numbers = transform("lines", lambda _, line_no: line_no)
    removal_candidates = array_except(line_numbers, coalesce("kept", array()))
    removed_lines = F.filter(
        removal_candidates,
        lambda line_no: ~get("lines", line_no).rlike(_NO_WORDS_PATTERN),
    )
    remaining_lines = transform(
        array_except(line_numbers, "removed_lines"),
        lambda line_no: get("lines", line_no),
    )
    text = when(F.size("removed_lines") == 0, F.col("text")).otherwise(
        array_join(remaining_lines, "\n")
    )
    was_blank = coalesce(F.col("text").rlike(_NO_WORDS_PATTERN), lit(True))
    annotated = annotated.withColumns(
        {"removed_lines": removed_lines, "was_blank": was_blank}
    )
    return annotated.withColumns({"text": text, "n_lines": F.size("lines")})


def _find_retained_lines(
    texts: DataFrame, threshold: _JaccardThreshold, neighbours: int
) -> DataFrame:
    """Return the indices of retained lines that contain words as ``kept``, omitting documents that have none."""
    lines = _deduplicate_exact_lines(texts, threshold)
    entries = _build_prefix_entries(lines)

    # Salt skewed tokens across tasks in proportion to their frequency. Every other token stays in one partition.
    # Estimating frequencies from a sample is enough, since they only affect partitioning.
    sampled_lines = lines.filter(xxhash64(*_LINE_KEY) % _LINES_PER_ESTIMATE == 0)
    skewed_tokens = broadcast(
        materialize(find_skewed_keys(_build_prefix_entries(sampled_lines), ["token"]))
    )
    earlier_key_ddl = ", ".join(
        f"earlier_{name} {dtype}" for name, dtype in entries.select(_LINE_KEY).dtypes
    )
    find_candidates = partial(
        _find_neighbour_candidates, threshold=threshold, neighbours=neighbours
    )

    def probe_index(shard: DataFrame) -> DataFrame:
        index = shard.join(skewed_tokens, "token", "left").repartition(
            "token", pmod(xxhash64("token", *_LINE_KEY), "_salts")
        )
        index = index.select(
            *shard.columns, isnotnull("_salts").alias("is_split")
        ).sortWithinPartitions("token")
        schema = f"{shard.schema.toDDL()}, {earlier_key_ddl}, more boolean, is_candidate boolean"
        return materialize(index.mapInArrow(find_candidates, schema))

    # The index is larger than the input text, so process it in two halves to limit peak disk usage.
    probe_results = probe_index(entries.filter("token < 0")).union(
        probe_index(entries.filter("token >= 0"))
    )

    pairs = (
        probe_results.select(*_LINE_KEY, *_earlier_column_names(_LINE_KEY))
        .dropna()
        .distinct()
    )
    duplicates = materialize_steps(
        texts.sparkSession,
        lambda: _verify_candidate_pairs(materialize(pairs), texts, threshold),
    )
    unresolved = materialize(
        probe_results.filter("more")
        .select(entries.columns)
        .join(duplicates, _LINE_KEY, "left_anti")
    )
    candidates = probe_results.filter("is_candidate").select(entries.columns)
    duplicates = duplicates.unionByName(
        _matched_in_full(unresolved, candidates, texts, threshold)
    )

    retained_lines = lines.select(_LINE_KEY).join(duplicates, _LINE_KEY, "left_anti")
    return retained_lines.groupBy(*DOCUMENT_KEY).agg(
        collect_list("line_no").alias("kept")
    )


def _build_prefix_entries(lines: DataFrame) -> DataFrame:
    """Explode each line into one index entry per prefix ``token`` that has ``followers``."""
    position = F.col("position")
    exploded = lines.select("*", posexplode("prefix").alias("position", "token"))
    n_followers = get("n_followers", position)
    max_overlap = get("rests", position).cast("long").alias("rest")
    followers = substring(
        "tags",
        (position + 1) * _TAG_DTYPE.itemsize + 1,
        n_followers * _TAG_DTYPE.itemsize,
    )
    return exploded.filter(n_followers > 0).select(
        *_LINE_KEY,
        "size",
        *_BITMAP_COLUMNS,
        "token",
        max_overlap,
        followers.alias("followers"),
    )


def _rekey_by_word_pair(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per follower, replacing ``token`` with a hash of the word pair."""
    starts = sequence(lit(1), length("followers"), lit(_TAG_DTYPE.itemsize))
    pair_hash = xxhash64(
        "token", substring("followers", F.col("start"), _TAG_DTYPE.itemsize)
    )
    return (
        entries.withColumn("start", explode(starts))
        .withColumn("token", pair_hash)
        .drop("followers", "start")
    )


def _earlier_column_names(names: list[str]) -> list[str]:
    return [f"earlier_{name}" for name in names]


def _alias_as_earlier(rows: DataFrame) -> DataFrame:
    return rows.toDF(*_earlier_column_names(rows.columns)).withColumnRenamed(
        "earlier_token", "token"
    )


def _deduplicate_exact_lines(
    texts: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the first occurrence of each distinct line, with its distinct word count, bitmap and prefix."""
    # Hash collisions overestimate word frequencies. This is safe: any order works as long as all lines use it.
    counts = count_hash_buckets(
        texts,
        lambda batch: hash_to_bucket(TokenizedTexts(batch).hashes, _COUNT_BITS),
        _COUNT_BITS,
    )
    rarity = (
        np.ceil(2 * np.log2(counts.clip(1)))
        .clip(0, 2**_RARITY_BITS - 1)
        .astype(np.uint8)
    )
    extract_features = partial(
        _extract_line_features,
        rarity=texts.sparkSession.sparkContext.broadcast(rarity),
        threshold=threshold,
    )
    schema = """
        digest_0 long, digest_1 long,
        line struct<
            doc_order: long, doc_hash: long, line_no: int,
            size: long, bitmap_0: long, bitmap_1: long,
            prefix: array<int>, rests: array<int>, n_followers: array<int>, tags: binary>"""
    features = keyed(texts).drop("doc_id").mapInArrow(extract_features, schema)
    return materialize(
        features.groupBy("digest_0", "digest_1")
        .agg(F.min("line").alias("line"))
        .select("line.*")
    )


def _extract_line_features(
    batches: Batches, rarity: Broadcast, threshold: _JaccardThreshold
) -> Batches:
    for batch in split_text_batches(batches):
        lines_by_doc = pc.split_pattern(batch["text"].fill_null(""), "\n")
        doc_idx, line_no = enumerate_runs(lines_by_doc.value_lengths().to_numpy())
        all_lines = lines_by_doc.flatten()
        for chunk in slice_by_text_bytes(all_lines):
            lines = to_utf8_bytes(all_lines[chunk])
            words = TokenizedTexts(lines)
            digests = np.frombuffer(b"".join(map(xxh3_128_digest, lines)), np.int64)
            features = to_struct_array(
                **{name: batch[name].take(doc_idx[chunk]) for name in DOCUMENT_KEY},
                line_no=line_no[chunk].astype(np.int32),
                **_compute_signatures(words, rarity.value, threshold),
            )
            rows = pa.record_batch(
                {"digest_0": digests[0::2], "digest_1": digests[1::2], "line": features}
            )
            yield rows.filter(words.counts > 0)


def _compute_signatures(
    words: TokenizedTexts, rarity: np.ndarray, threshold: _JaccardThreshold
) -> dict[str, object]:
    n_lines = len(words.counts)
    token_mask = 2**_TOKEN_BITS - 1
    line_and_rarity = (
        words.text.view(np.uint64) << _RARITY_BITS
        | rarity[hash_to_bucket(words.hashes, _COUNT_BITS)]
    )
    sorted_keys = np.sort(line_and_rarity << _TOKEN_BITS | words.hashes & token_mask)
    sorted_keys = sorted_keys[run_start_mask(sorted_keys)]
    line = (sorted_keys >> _TOKEN_BITS + _RARITY_BITS).view(np.int64)
    token = (sorted_keys & token_mask).view(np.int64)
    size = np.bincount(line, minlength=n_lines)

    # Each word flips one of 128 bits, so the Hamming distance is a lower bound on the number of unshared words.
    bitmaps = np.zeros(2 * n_lines, np.int64)
    np.bitwise_xor.at(bitmaps, 2 * line + (token >> 6 & 1), 1 << (token & 63))

    # A word that occurs only once in the corpus sorts first in its line and cannot be shared.
    is_shared = (sorted_keys >> _TOKEN_BITS & 2**_RARITY_BITS - 1) > 0
    suffix_size = sizes_to_offsets(size)[line + 1] - np.arange(len(line))
    prefixes = _compute_prefixes(
        line[is_shared], token[is_shared], suffix_size[is_shared], size, threshold
    )
    return {
        "size": size,
        "bitmap_0": bitmaps[0::2],
        "bitmap_1": bitmaps[1::2],
        **prefixes,
    }


def _compute_prefixes(
    line: np.ndarray,
    token: np.ndarray,
    max_overlap: np.ndarray,
    size: np.ndarray,
    threshold: _JaccardThreshold,
) -> dict[str, pa.Array]:
    """Compute each line's prefix, grouped by hash class. A word's followers are the later words in its class.

    With ``n`` classes, two of the first ``n + 1`` shared words must fall in the same class, so the prefix is ``n``
    words longer than a single-word prefix filter needs. ``n`` depends on the overlap, which is not known yet, so
    each line uses the longest prefix and the coarsest classes that any match could require.
    """
    min_overlap = threshold.least_overlap(size)
    max_overlap = max_overlap + threshold.n_classes(size)[line] - 1
    prefix_idx = np.flatnonzero(max_overlap + 1 >= min_overlap[line])
    # If a single shared word can meet the threshold, also pair each word with itself.
    prefix_idx = np.repeat(prefix_idx, 1 + (min_overlap[line[prefix_idx]] == 1))
    line = line[prefix_idx]
    word_class = (
        line << 32 | token[prefix_idx] & threshold.n_classes(min_overlap)[line] - 1
    )
    order = np.argsort(word_class, kind="stable")
    token = token[prefix_idx[order]]
    max_overlap = max_overlap[prefix_idx[order]]

    class_sizes = np.diff(
        np.flatnonzero(run_start_mask(word_class[order])), append=len(line)
    )
    class_idx, position_in_class = enumerate_runs(class_sizes)
    prefix_lengths = np.bincount(line, minlength=len(size))
    tags = (token >> _TOKEN_BITS - 8 * _TAG_DTYPE.itemsize).astype(_TAG_DTYPE)
    tag_offsets = (sizes_to_offsets(prefix_lengths) * _TAG_DTYPE.itemsize).astype(
        np.int32
    )
    return {
        "prefix": to_list_array(prefix_lengths, token.astype(np.int32)),
        "rests": to_list_array(
            prefix_lengths, np.minimum(max_overlap, size[line]).astype(np.int32)
        ),
        "n_followers": to_list_array(
            prefix_lengths,
            (class_sizes[class_idx] - position_in_class - 1).astype(np.int32),
        ),
        "tags": pa.Array.from_buffers(
            pa.binary(),
            len(size),
            [None, pa.py_buffer(tag_offsets), pa.py_buffer(tags)],
        ),
    }


def _rebatch_by_token(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted entries on token boundaries, yielding each batch with the oversized tokens that were split."""
    pending, oversized_tokens = [], []
    for batch in coalesce_batches(batches, _ENTRIES_AT_ONCE):
        batch = pa.concat_batches([*pending, batch])
        tokens = batch["token"].to_numpy()
        end = int(np.searchsorted(tokens, tokens[-1]))
        if len(batch) - end > _MAX_ENTRIES_OF_WORD:
            end = len(batch)
            oversized_tokens = [*oversized_tokens[-1:], tokens[-1]]
        pending = [batch[end:]] if end < len(batch) else []
        if end:
            yield batch[:end], oversized_tokens
    for batch in pending:
        yield batch, oversized_tokens


def _group_by_word_pair(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Group entries by token and follower, dropping singleton groups.

    Returns each member's group id and row index, sorted by line size within each group.
    """
    size_order = np.argsort(batch["size"].to_numpy())
    token_ids = np.cumsum(run_start_mask(batch["token"].to_numpy()))[size_order] - 1
    followers = batch["followers"].take(size_order)
    size_rank = np.repeat(
        np.arange(len(batch)),
        pc.binary_length(followers).to_numpy() // _TAG_DTYPE.itemsize,
    )
    tags = np.frombuffer(followers.buffers()[2], _TAG_DTYPE, len(size_rank))
    sorted_keys = np.sort(
        (token_ids[size_rank] << 8 * _TAG_DTYPE.itemsize | tags) << _ENTRY_BITS
        | size_rank
    )
    is_group_start = run_start_mask(sorted_keys >> _ENTRY_BITS)
    is_non_singleton = ~(is_group_start & np.roll(is_group_start, -1))
    return (
        np.cumsum(is_group_start[is_non_singleton]),
        size_order[sorted_keys[is_non_singleton] & 2**_ENTRY_BITS - 1],
    )


def _find_neighbour_candidates(
    batches: Batches, threshold: _JaccardThreshold, neighbours: int
) -> Batches:
    """Find the best earlier neighbour of each token-sorted entry, and flag whether there may be ``more`` to check.

    ``is_candidate`` marks the entries needed for those further checks: ones that passed the filters as the earlier
    line of a pair, and ones whose group is too large for all of its pairs to be filtered here.
    """
    for batch, oversized_tokens in _rebatch_by_token(batches):
        entries = {
            name: batch[name].to_numpy()
            for name in [*_LINE_KEY, *_BITMAP_COLUMNS, "token", "size", "rest"]
        }
        group_ids, member_rows = _group_by_word_pair(batch)
        sorted_keys = group_ids << 32 | entries["size"][member_rows]
        max_match_size = threshold.longest_match(entries["rest"], entries["size"]).clip(
            0, 2**32 - 1
        )[member_rows]
        n_candidates = (
            np.searchsorted(sorted_keys, group_ids << 32 | max_match_size, "right")
            - np.arange(len(sorted_keys))
            - 1
        ).clip(0)

        best_idx, has_any, has_more, is_candidate = _find_best_earlier_match(
            entries, member_rows, n_candidates.clip(0, neighbours), threshold
        )
        in_oversized_group = batch["is_split"].to_numpy(zero_copy_only=False) | np.isin(
            entries["token"], oversized_tokens
        )
        in_oversized_group[
            member_rows[np.isin(group_ids, group_ids[n_candidates > neighbours])]
        ] = True
        has_more = has_more | in_oversized_group
        is_candidate = is_candidate | in_oversized_group

        earlier_idx = pa.array(best_idx, mask=~has_any)
        for name, earlier_name in zip(_LINE_KEY, _earlier_column_names(_LINE_KEY)):
            batch = batch.append_column(earlier_name, batch[name].take(earlier_idx))
        batch = batch.append_column("more", pa.array(has_more)).append_column(
            "is_candidate", pa.array(is_candidate)
        )
        yield batch.drop_columns("is_split").filter(has_any | has_more | is_candidate)


def _find_best_earlier_match(
    entries: dict[str, np.ndarray],
    member_rows: np.ndarray,
    n_candidates: np.ndarray,
    threshold: _JaccardThreshold,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pair each of ``member_rows`` with the next ``n_candidates``, filter the pairs and aggregate by later line.

    Returns four arrays with one value per entry: the earlier entry with the smallest bitmap Hamming distance, whether
    any candidate passed the filters, whether several did, and whether the entry is itself a candidate for a later line.
    """
    size = entries["size"]
    n_entries = len(entries["size"])
    min_score = np.full(n_entries, np.iinfo(np.int64).max)
    max_score = np.full(n_entries, -1)
    is_candidate = np.zeros(n_entries, bool)
    for chunk in slice_by_size(n_candidates, _PAIRS_PER_BATCH):
        member_idx, offset = enumerate_runs(n_candidates[chunk])
        shorter, longer = (
            member_rows[chunk.start + member_idx],
            member_rows[chunk.start + member_idx + offset + 1],
        )
        total_size = size[shorter] + size[longer]
        hamming_distance = sum(
            np.bitwise_count(
                (entries[col][shorter] ^ entries[col][longer]).view(np.uint64)
            )
            for col in _BITMAP_COLUMNS
        )
        hamming_distance = hamming_distance.astype(np.int64)
        passes_filters = threshold.reached(
            entries["rest"][longer], total_size
        ) & threshold.tolerates(hamming_distance, total_size)
        shorter, longer, hamming_distance = (
            shorter[passes_filters],
            longer[passes_filters],
            hamming_distance[passes_filters],
        )

        # A line can appear in a group twice, so compare keys strictly to exclude self-matches.
        for later, earlier in ((shorter, longer), (longer, shorter)):
            is_later = np.zeros(len(later), bool)
            for name in reversed(_LINE_KEY):
                left = entries[name][later]
                right = entries[name][earlier]
                is_later = (left > right) | ((left == right) & is_later)
            score = (hamming_distance * n_entries + earlier)[is_later]
            np.minimum.at(min_score, later[is_later], score)
            np.maximum.at(max_score, later[is_later], score)
            is_candidate[earlier[is_later]] = True
    return min_score % n_entries, max_score >= 0, max_score > min_score, is_candidate


def _compute_word_sets(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Recompute the hashed ``words`` of the given lines from ``texts``, which is cheaper than storing them all."""
    line_keys = materialize(lines.distinct())
    exploded_lines = posexplode_outer(split("text", "\n")).alias("line_no", "line")
    prefiltered = sieved(
        sieved(keyed(texts), line_keys, DOCUMENT_KEY).select(
            *DOCUMENT_KEY, exploded_lines
        ),
        line_keys,
        _LINE_KEY,
    )
    selected_lines = prefiltered.dropDuplicates(_LINE_KEY).join(
        line_keys.hint("merge"), _LINE_KEY
    )

    def hash_words(batch: pa.Array) -> pa.Array:
        words = TokenizedTexts(to_utf8_bytes(batch))
        return to_list_array(words.counts, words.hashes.view(np.int64))

    return materialize(
        selected_lines.select(
            *_LINE_KEY,
            array_distinct(map_texts("line", hash_words, "array<long>")).alias("words"),
        )
    )


def _is_similar(threshold: _JaccardThreshold) -> Column:
    overlap = F.size(array_intersect("words", "earlier_words")).cast("long")
    return threshold.reached(
        overlap, F.size("words").cast("long") + F.size("earlier_words")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the keys of lines whose exact Jaccard similarity with a paired earlier line meets the threshold."""
    word_sets = _compute_word_sets(
        pairs.select(_LINE_KEY).union(pairs.select(_earlier_column_names(_LINE_KEY))),
        texts,
    )
    pairs_with_words = join_materialized(
        pairs, _alias_as_earlier(word_sets), _earlier_column_names(_LINE_KEY)
    ).join(word_sets.hint("merge"), _LINE_KEY)
    return pairs_with_words.filter(_is_similar(threshold)).select(_LINE_KEY).distinct()


def _matched_in_full(
    unsettled: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    threshold: _JaccardThreshold,
) -> DataFrame:
    """Return the keys of ``unsettled`` lines that match any earlier line in ``candidates``, joining on word pair."""
    total_size = F.col("size") + F.col("earlier_size")
    hamming_distance = sum(
        bit_count(F.col(name).bitwiseXOR(F.col(f"earlier_{name}")))
        for name in _BITMAP_COLUMNS
    )
    passes_filters = (
        threshold.reached(least("rest", "earlier_rest"), total_size)
        & threshold.tolerates(hamming_distance, total_size)
        & (array(_earlier_column_names(_LINE_KEY)) < array(_LINE_KEY))
    )
    if unsettled.isEmpty():
        return unsettled.select(_LINE_KEY)
    unsettled = materialize(_rekey_by_word_pair(unsettled))
    prefiltered = _alias_as_earlier(
        sieved(_rekey_by_word_pair(candidates), unsettled, ["token"])
    )
    earlier_entries = materialize(
        join_materialized(
            prefiltered,
            unsettled,
            ["token"],
            "left_semi",
            costly=True,
            condition=passes_filters,
        )
    )
    if earlier_entries.isEmpty():
        return unsettled.select(_LINE_KEY).limit(0)
    word_sets = _compute_word_sets(
        unsettled.select(_LINE_KEY).union(
            earlier_entries.select(_earlier_column_names(_LINE_KEY))
        ),
        texts,
    ).hint("merge")
    earlier_entries = earlier_entries.join(
        _alias_as_earlier(word_sets), _earlier_column_names(_LINE_KEY)
    )
    unsettled = materialize(unsettled.join(word_sets, _LINE_KEY))
    is_match = when(passes_filters, _is_similar(threshold))
    return (
        join_materialized(
            earlier_entries, unsettled, ["token"], costly=True, condition=is_match
        )
        .select(_LINE_KEY)
        .distinct()
    )
