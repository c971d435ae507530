"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. An n-gram is encoded by binding its letters: their vectors
are rotated by position and multiplied elementwise. A text, or all texts of a language, is encoded by bundling
(summing) its n-gram vectors. The predicted language is the one whose prototype has the highest cosine similarity.

Bundling is linear, so each distinct n-gram is encoded once and weighted by the scaled, rounded square root of
its count. All summed vectors are integer-valued, so the sums do not depend on how the rows are partitioned.
"""

import sys
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from firmpulse.llm.batches import (
    Batches,
    to_utf8_bytes,
    to_struct_array,
    map_texts,
    coalesce_batches,
    run_start_mask,
    split_text_batches,
)
from firmpulse.llm.documents import select_texts
from firmpulse.llm.words import ODD_MULTIPLIER, count_by_group, mix64
from firmpulse.operators.partitions import prepare_for_python_udf

DIMENSIONS = 2048
UNDETERMINED = "und"

_NGRAM_SIZE = 3
_BITS_PER_LETTER = 21
_MAX_PROTOTYPE_CELLS = 2**23
_CELLS_PER_BATCH = 2**21
_TEXT_BYTES_PER_BATCH = 2**18


@dataclass(frozen=True)
class Prototypes:
    """Sorted ``languages`` and one L2-normalized prototype vector per language."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
    """Fit one prototype per ``lang`` from the full ``text`` of its rows, ignoring rows with no language or no letters."""
    labeled_docs = prepare_for_python_udf(docs.select("lang", "text")).dropna()
    n_languages = labeled_docs.select("lang").distinct().count()
    if n_languages * dimensions > _MAX_PROTOTYPE_CELLS:
        raise ValueError(
            f"The prototypes of {n_languages} languages are too large to send to every task"
        )

    ngram_counts = labeled_docs.mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    ngram_counts = ngram_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    partial_sums = ngram_counts.mapInArrow(
        partial(_sum_vectors_by_language, dimensions=dimensions),
        "lang string, vector array<long>",
    )
    cells = (
        partial_sums.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    cells = cells.toArrow().sort_by([("lang", "ascending"), ("pos", "ascending")])
    vectors = cells["value"].to_numpy().reshape(-1, dimensions).astype(float)
    return Prototypes(cells["lang"].unique().to_pylist(), _l2_normalize(vectors))


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its cosine similarity ``score`` per row, including duplicates and null IDs.

    Predictions use only ``text``. The result is ``und`` with a score of zero if the text is null or has no
    letters, or if no languages were fitted. Negative scores are clipped to zero, and ties go to the language
    that sorts first.
    """
    texts = select_texts(docs)
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(prototypes)
    prediction = map_texts(
        "text",
        lambda batch: _predict_nearest_prototype(batch, broadcast_prototypes.value),
        "lang_pred string, score double",
        _TEXT_BYTES_PER_BATCH,
    )
    return texts.select("doc_id", prediction.alias("nearest")).select(
        "doc_id", "nearest.*"
    )


def encode_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each n-gram as a bipolar vector. Signs are stored as bits, so multiplication is an XOR."""
    n_words = -(-dimensions // 64)
    bits = np.zeros((len(ngrams), n_words), np.uint64)
    for position in range(_NGRAM_SIZE):
        letters, inverse = np.unique(
            ngrams >> position * _BITS_PER_LETTER & 2**_BITS_PER_LETTER - 1,
            return_inverse=True,
        )
        seeds = (letters[:, None] * n_words + np.arange(1, n_words + 1)).view(np.uint64)
        bits ^= np.roll(mix64(seeds * ODD_MULTIPLIER), position, axis=1)[inverse]
    return 1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1, count=dimensions).view(
        np.int8
    )


def _accumulate_ngram_vectors(
    group_ids: np.ndarray, ngrams: np.ndarray, counts: np.ndarray, bundles: np.ndarray
) -> np.ndarray:
    """Add each n-gram's vector to its group's row of ``bundles`` in place, weighted by the square root of its count."""
    n_groups, dimensions = bundles.shape
    encoded = pa.array(ngrams).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    ngram_idx = encoded.indices.to_numpy()
    weights = np.rint(3 * np.sqrt(counts))
    batch_size = max(1, _CELLS_PER_BATCH // max(n_groups, dimensions))
    for start in range(0, len(vocabulary), batch_size):
        vectors = encode_ngrams(
            vocabulary[start : start + batch_size], dimensions
        ).astype(bundles.dtype)
        batch_idx = np.flatnonzero(
            (ngram_idx >= start) & (ngram_idx < start + batch_size)
        )
        weight_matrix = np.zeros((n_groups, len(vectors)), bundles.dtype)
        weight_matrix[group_ids[batch_idx], ngram_idx[batch_idx] - start] = weights[
            batch_idx
        ]
        nonzero_rows = np.flatnonzero(weight_matrix.any(axis=1))
        bundles[nonzero_rows] += weight_matrix[nonzero_rows] @ vectors
    return bundles


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase form, or to zero for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.int32
    )


def _count_ngrams(
    texts: pa.Array, text_group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count character n-grams per group of texts. Each run of non-letters is collapsed to a single separator."""
    padded = [f" {text.decode(errors='replace')} " for text in to_utf8_bytes(texts)]
    letters = _build_lowercase_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    text_idx = np.repeat(np.arange(len(padded), dtype=np.int32), list(map(len, padded)))
    keep_mask = (letters != 0) | (np.roll(letters, 1) != 0) | run_start_mask(text_idx)
    encoded = pa.array(letters[keep_mask]).dictionary_encode()
    text_idx = text_idx[keep_mask]

    # Dictionary-encode the letters per batch so that a group ID and an n-gram can be packed into one sort key.
    alphabet = encoded.dictionary.to_numpy().astype(np.int64)
    codes = encoded.indices.to_numpy().astype(np.int64)
    code_bits = len(alphabet).bit_length()
    n_grams = max(0, len(codes) - _NGRAM_SIZE + 1)
    ngrams = sum(
        codes[position : position + n_grams] << position * code_bits
        for position in range(_NGRAM_SIZE)
    )
    within_text = text_idx[:n_grams] == text_idx[_NGRAM_SIZE - 1 :]
    group_ids, ngrams, counts = count_by_group(
        text_group_ids[text_idx[:n_grams][within_text]],
        ngrams[within_text],
        _NGRAM_SIZE * code_bits,
    )
    positions = range(_NGRAM_SIZE)
    return (
        group_ids,
        sum(
            alphabet[ngrams >> position * code_bits & 2**code_bits - 1]
            << position * _BITS_PER_LETTER
            for position in positions
        ),
        counts,
    )


def _count_by_language(batches: Batches) -> Batches:
    def count_batch_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = batch["lang"].dictionary_encode()
        lang_idx, ngrams, counts = _count_ngrams(
            batch["text"], languages.indices.to_numpy().astype(np.int64)
        )
        return pa.record_batch(
            {
                "lang": languages.dictionary.take(lang_idx),
                "gram": ngrams,
                "count": counts,
            }
        )

    for partial_counts in coalesce_batches(
        map(count_batch_ngrams, split_text_batches(batches, _TEXT_BYTES_PER_BATCH)),
        2**19,
    ):
        totals = (
            pa.table(partial_counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns(["lang", "gram", "count"]).to_batches()


def _sum_vectors_by_language(batches: Batches, dimensions: int) -> Batches:
    for batch in coalesce_batches(batches, 2**16):
        languages = batch["lang"].dictionary_encode()
        bundles = np.zeros((len(languages.dictionary), dimensions))
        _accumulate_ngram_vectors(
            languages.indices.to_numpy(),
            batch["gram"].to_numpy(),
            batch["count"].to_numpy(),
            bundles,
        )
        yield pa.record_batch(
            {"lang": languages.dictionary, "vector": list(bundles.astype(np.int64))}
        )


def _predict_nearest_prototype(
    texts: pa.Array, prototypes: Prototypes
) -> pa.StructArray:
    n_texts, (n_languages, dimensions) = len(texts), prototypes.vectors.shape
    text_idx, ngrams, counts = _count_ngrams(texts, np.arange(n_texts))
    lang_idx = np.full(n_texts, n_languages)
    scores = np.zeros(n_texts)
    if n_languages:
        nonempty_idx = text_idx[run_start_mask(text_idx)]
        bundles = _accumulate_ngram_vectors(
            text_idx, ngrams, counts, np.zeros((n_texts, dimensions), np.float32)
        )[nonempty_idx]
        similarities = _l2_normalize(bundles.astype(float)) @ prototypes.vectors.T
        lang_idx[nonempty_idx], scores[nonempty_idx] = similarities.argmax(
            axis=1
        ), similarities.max(axis=1).clip(0, 1)
    return to_struct_array(
        lang_pred=pa.array([*prototypes.languages, UNDETERMINED]).take(lang_idx),
        score=scores,
    )
