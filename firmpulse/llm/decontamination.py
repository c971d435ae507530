"""Benchmark decontamination: detect and remove benchmark passages in training documents.

The benchmark's word windows (n-grams) are hashed into an index, which is broadcast. Each task runs a
sliding window over its own documents, probes the index and verifies candidates word by word, so no text is
shuffled. A benchmark too large for one broadcast is sharded, and the corpus is scanned once per shard.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    col,
    collect_list,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from firmpulse.llm.batches import (
    to_utf8_bytes,
    to_list_array,
    to_struct_array,
    enumerate_runs,
    map_texts,
    run_start_mask,
)
from firmpulse.llm.documents import (
    DOCUMENT_KEY,
    keyed,
    restore_columns,
    alias_passthrough_columns,
    select_texts,
)
from firmpulse.llm.words import ODD_MULTIPLIER, TokenizedTexts, hash_to_bucket
from firmpulse.operators.joins import lookup_join
from firmpulse.operators.partitions import evaluate_once, prepare_for_python_udf
from firmpulse.sources.scratch import materialize

WINDOW_WORDS = 10
# A shard's hash index is about seven times the size of its text.
SHARD_BYTES = 16 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Match each document's ``text`` against a ``benchmark`` with columns ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item. A shorter item forms a single window, and an
    item without words has none. A document word is a hit if it falls within any occurrence of a window.

    Returns one row per input row, including duplicates and rows with a null ID: ``doc_id``, ``n_words``,
    ``n_hit``, the sorted distinct ``item_ids`` that matched, and the ``spans`` of consecutive hits as character
    offsets from ``start`` to ``end`` (exclusive). Null text has zero words. Items with a null ID produce hits
    but are omitted from ``item_ids``.
    """
    return _add_contamination_hits(
        select_texts(docs), benchmark, window_words, shard_bytes
    ).select("doc_id", "hits.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no hits, preserving all columns."""
    scanned = _add_contamination_hits(
        prepare_for_python_udf(alias_passthrough_columns(docs)),
        benchmark,
        window_words,
        shard_bytes,
    )
    return restore_columns(scanned.filter(col("hits.n_hit") == 0), docs)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, preserving all rows and columns."""
    scanned = _add_contamination_hits(
        prepare_for_python_udf(alias_passthrough_columns(docs)),
        benchmark,
        window_words,
        shard_bytes,
    )
    text, spans = col("text"), col("hits.spans")
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    clean_text = array_join(
        zip_with(starts, ends, lambda start, end: text.substr(start + 1, end - start)),
        "",
    )
    return restore_columns(
        scanned.withColumn(
            "text", when(col("hits.n_hit") > 0, clean_text).otherwise(text)
        ),
        docs,
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into shards whose measured size exceeds ``shard_bytes`` by at most their largest item."""
    items = (
        benchmark.select("item_id", "text").filter(col("text").isNotNull()).distinct()
    )
    item_bytes, n_shards = octet_length("text") + 8, 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), n_shards)
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("n_bytes")
        )
        max_bytes = shard_sizes.agg(F.max("n_bytes")).first()[0] or 0
        if max_bytes <= shard_bytes:
            return [items.filter(shard_id == i) for i in range(n_shards)]
        n_shards = math.ceil(n_shards * max_bytes / shard_bytes)


def _add_contamination_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    shards = _shard_benchmark(benchmark, shard_bytes)
    if len(shards) == 1:
        return docs.withColumn("hits", _summarize_scan(_scan(shards[0], window_words)))

    shard_results = []
    for items in shards:
        scan = _scan(items, window_words)
        scanned = evaluate_once(keyed(docs), "scan", scan).select(
            *DOCUMENT_KEY, "scan.*"
        )
        # Only the first scan materializes documents without hits, which are needed for their word counts.
        shard_results.append(
            materialize(
                (
                    scanned.filter(size("spans") > 0) if shard_results else scanned
                ).distinct()
            )
        )
    merged_scan = struct(
        F.max("n_words").alias("n_words"),
        array_distinct(flatten(collect_list("item_ids"))).alias("item_ids"),
        _merge_spans(sort_array(flatten(collect_list("spans")))).alias("spans"),
    )
    scans = (
        reduce(DataFrame.unionByName, shard_results)
        .groupBy(*DOCUMENT_KEY)
        .agg(merged_scan.alias("scan"))
    )
    return lookup_join(keyed(docs), scans, DOCUMENT_KEY).withColumn(
        "hits", _summarize_scan(col("scan"))
    )


def _summarize_scan(scan: Column) -> Column:
    n_hit = aggregate(
        scan["spans"],
        lit(0),
        lambda acc, span: acc + span["end_word"] - span["start_word"],
    )
    return struct(
        scan["n_words"].alias("n_words"),
        n_hit.cast("long").alias("n_hit"),
        sort_array(scan["item_ids"]).alias("item_ids"),
        transform(
            scan["spans"], lambda span: span.dropFields("start_word", "end_word")
        ).alias("spans"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge spans whose word ranges overlap or are adjacent. The input must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = element_at(acc, -1)
        ends = (
            greatest(last[name], span[name]).alias(name) for name in ("end_word", "end")
        )
        merged_span = struct(
            last["start_word"].alias("start_word"), last["start"].alias("start"), *ends
        )
        extended = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        return when(span["start_word"] <= last["end_word"], extended).otherwise(
            array_append(acc, span)
        )

    return aggregate(spans, F.slice(spans, 1, 1), merge_span)


def _scan(items: DataFrame, window_words: int) -> Column:
    """Return a column that matches ``text`` against one benchmark shard, which must be small enough to broadcast."""
    shard = items.toArrow()
    index = _WindowHashIndex(
        shard["item_id"].combine_chunks(), to_utf8_bytes(shard["text"]), window_words
    )
    broadcast_index = items.sparkSession.sparkContext.broadcast(index)
    result_type = f"""
        n_words long, item_ids array<{items.schema["item_id"].dataType.simpleString()}>,
        spans array<struct<start_word: int, start: int, end_word: int, end: int>>"""
    return map_texts(
        "text",
        lambda texts: _find_hits(
            TokenizedTexts(to_utf8_bytes(texts)), broadcast_index.value
        ),
        result_type,
    )


def _hash_windows(
    words: TokenizedTexts, widths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the rolling hashes of all windows of that width, including those that cross text boundaries."""
    rolling_hashes = words.hashes
    for width in range(1, max(widths, default=0) + 1):
        if width > 1:
            rolling_hashes = (
                rolling_hashes[:-1] * ODD_MULTIPLIER + words.hashes[width - 1 :]
            )
        if width in widths:
            yield width, rolling_hashes


class _WindowHashIndex:
    """Sorted hashes of the benchmark's windows, with a single-hash Bloom filter to reject most lookups early."""

    def __init__(self, item_ids: pa.Array, texts: list[bytes], window_words: int):
        words = TokenizedTexts(texts)
        item_widths = np.minimum(words.counts, window_words)
        item_idx, offsets = enumerate_runs(
            np.where(words.counts > 0, words.counts - item_widths + 1, 0)
        )
        window_starts = words.bounds[item_idx] + offsets
        widths = item_widths[item_idx]
        self.widths = np.unique(widths).tolist()
        hashes = np.empty(len(window_starts), np.uint64)
        for width, rolling_hashes in _hash_windows(words, self.widths):
            hashes[widths == width] = rolling_hashes[window_starts[widths == width]]

        order = np.argsort(hashes)
        self.item_ids = item_ids
        self._text = words.folded
        self._hashes = hashes[order]
        self._places = np.stack(
            [
                item_idx,
                words.starts[window_starts],
                words.ends[window_starts + widths - 1],
            ],
            1,
        )[order].astype(np.int32)
        self._sieve_bits = max(20, len(hashes).bit_length() + 3)
        self._sieve = np.zeros(2**self._sieve_bits, bool)
        self._sieve[hash_to_bucket(hashes, self._sieve_bits)] = True

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions in ``hashes`` of the values present in the index."""
        candidate_idx = np.flatnonzero(
            self._sieve[hash_to_bucket(hashes, self._sieve_bits)]
        )
        nearest_hashes = self._hashes.take(
            np.searchsorted(self._hashes, hashes[candidate_idx]), mode="clip"
        )
        return candidate_idx[nearest_hashes == hashes[candidate_idx]]

    def items_with(self, window_hash: np.uint64, passage: bytes) -> frozenset[int]:
        """Return the indices of items with a window matching both the hash and, to rule out collisions, ``passage``."""
        postings = self._places[
            self._hashes.searchsorted(window_hash) : self._hashes.searchsorted(
                window_hash, "right"
            )
        ]
        words = passage.split()
        return frozenset(
            item_idx
            for item_idx, start, end in postings.tolist()
            if self._text[start:end].split() == words
        )


def _find_hits(words: TokenizedTexts, index: _WindowHashIndex) -> pa.StructArray:
    is_hit = np.zeros(len(words.starts), bool)
    item_sets_by_text: dict[int, set[frozenset[int]]] = defaultdict(set)
    find_matching_items = cache(index.items_with)
    for width, hashes in _hash_windows(words, index.widths):
        window_starts = index.candidates(hashes)
        for start in window_starts[
            words.text[window_starts] == words.text[window_starts + width - 1]
        ].tolist():
            if items := find_matching_items(
                hashes[start],
                words.folded[words.starts[start] : words.ends[start + width - 1]],
            ):
                is_hit[start : start + width] = True
                item_sets_by_text[words.text[start]].add(items)

    item_ids: list[list] = [[]] * len(words.counts)
    for text_idx, item_sets in item_sets_by_text.items():
        item_ids[text_idx] = (
            index.item_ids.take(list(frozenset().union(*item_sets)))
            .drop_null()
            .unique()
            .to_pylist()
        )
    item_ids_array = pa.array(item_ids, pa.list_(index.item_ids.type))
    return to_struct_array(
        n_words=words.counts,
        item_ids=item_ids_array,
        spans=_find_hit_spans(words, np.flatnonzero(is_hit)),
    )


def _find_hit_spans(words: TokenizedTexts, hits: np.ndarray) -> pa.ListArray:
    """Group each text's consecutive hits into spans with word and character offsets."""
    is_span_start = run_start_mask(hits - np.arange(len(hits))) | run_start_mask(
        words.text[hits]
    )
    first_word = hits[is_span_start]
    last_word = hits[np.roll(is_span_start, -1)]
    text_idx = words.text[first_word]
    continuation_bytes = np.flatnonzero(np.frombuffer(words.raw, np.uint8) >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    text_offsets = to_char_offsets(words.text_starts[text_idx])
    spans = to_struct_array(
        start_word=first_word - words.bounds[text_idx],
        start=to_char_offsets(words.starts[first_word]) - text_offsets,
        end_word=last_word + 1 - words.bounds[text_idx],
        end=to_char_offsets(words.ends[last_word]) - text_offsets,
    )
    return to_list_array(np.bincount(text_idx, minlength=len(words.counts)), spans)
