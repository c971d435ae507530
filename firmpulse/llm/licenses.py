"""Detect each file's licence from its own notice, falling back to the nearest licence file in its directory tree.

Sentences, paragraphs and whole texts are compared with licence templates by the cosine similarity of their sparse
TF-IDF vectors. So are all spans of consecutive sentences up to the length of the longest template, so a header is
detected regardless of its position or formatting. Document frequencies are computed over all files, on hashed words.
Inheritance is resolved once per directory, by joining its ancestor paths to the licence files.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    max_by,
    min_by,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from firmpulse.llm.batches import (
    to_utf8_bytes,
    to_struct_array,
    sizes_to_offsets,
    enumerate_runs,
    map_texts,
    slice_by_size,
    run_start_mask,
)
from firmpulse.llm.counting import count_hash_buckets
from firmpulse.llm.license_templates import TEMPLATES, Template
from firmpulse.llm.sentence_runs import ROUNDING_TOLERANCE, SentenceSpans
from firmpulse.llm.words import SPACE, TokenizedTexts, count_by_group, hash_to_bucket
from firmpulse.operators.joins import lookup_join
from firmpulse.operators.partitions import prepare_for_python_udf
from firmpulse.sources.scratch import materialize

MIN_SIMILARITY = 0.8
UNRECOGNISED = "NOASSERTION"

_TERM_BITS = 21
_MAX_TEMPLATE_BYTES = 32 * 2**20
_PRODUCTS_PER_BATCH = 2**20
_BLANK_LINE_PATTERN = re.compile(rb"\n[ \t\r]*\n")
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser|lib))?\z"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of every ``doc_id``, ``path``, ``text`` row, including duplicates and rows with a null id.

    Returns ``doc_id``, ``path``, ``license``, the ``similarity`` to its template, whether it is ``inherited``
    and the ``license_path`` that declares it; the last four are null if no licence is found. Each passage is matched
    to its most similar template, and the passage matching the most words determines the file's licence. A licence
    file that matches no template is ``NOASSERTION``, so unknown terms are never mistaken for a parent's licence.
    If a directory has several licence files, the highest similarity wins, with ties broken by path. A row with null
    text has no notice of its own, and a row with a null path cannot inherit a licence.
    """
    files = prepare_for_python_udf(files.select("doc_id", "path", "text"))
    doc_frequencies = count_hash_buckets(files, _extract_distinct_terms, _TERM_BITS)
    index = _TemplateIndex(
        templates, 1 + np.log((1 + files.count()) / (1 + doc_frequencies))
    )
    broadcast_index = files.sparkSession.sparkContext.broadcast(index)
    direct_match = map_texts(
        "text",
        lambda batch: broadcast_index.value.match(batch, min_similarity),
        "license string, similarity double",
    )

    directory_parts = F.filter(
        split(regexp_replace("path", r"(^|/)[^/]*+\z", ""), "/"),
        lambda name: ~name.isin("", "."),
    )
    scanned = files.select(
        "doc_id", "path", directory_parts.alias("directory"), direct_match.alias("own")
    )
    scanned = materialize(scanned.select("doc_id", "path", "directory", "own.*"))
    is_license_file = col("path").rlike(_LICENSE_FILE_PATTERN)
    scanned = scanned.withColumn(
        "license", coalesce("license", when(is_license_file, UNRECOGNISED))
    )

    precedence = struct(-coalesce("similarity", lit(0)), "path", "license")
    license_files_by_dir = scanned.filter(is_license_file).groupBy(
        col("directory").alias("ancestor")
    )
    directory_licenses = _resolve_directory_licenses(
        scanned,
        license_files_by_dir.agg(
            min_by(_build_license_struct(inherited=True), precedence).alias("grant")
        ),
    )
    effective_license = when(
        col("license").isNotNull(), _build_license_struct(inherited=False)
    ).otherwise(col("grant"))
    joined = lookup_join(scanned, directory_licenses, ["directory"], "left")
    return joined.withColumn("grant", effective_license).select(
        "doc_id", "path", "grant.*"
    )


def _build_license_struct(inherited: bool) -> Column:
    return struct(
        "license",
        "similarity",
        lit(inherited).alias("inherited"),
        col("path").alias("license_path"),
    )


def _resolve_directory_licenses(
    scanned: DataFrame, declared_licenses: DataFrame
) -> DataFrame:
    """Return the licence (``grant``) of each ``directory`` from its deepest licensed ``ancestor``, including itself."""
    directories = scanned.select("directory").dropna().distinct()
    ancestors = transform(
        sequence(lit(0), size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    ancestor_licenses = lookup_join(
        directories.withColumn("ancestor", explode(ancestors)),
        declared_licenses,
        ["ancestor"],
        costly=True,
    )
    return ancestor_licenses.groupBy("directory").agg(
        max_by("grant", size("ancestor")).alias("grant")
    )


def _extract_distinct_terms(texts: list[bytes]) -> np.ndarray:
    words = TokenizedTexts(texts)
    return count_by_group(
        words.text, hash_to_bucket(words.hashes, _TERM_BITS), _TERM_BITS
    )[1]


def _iter_passage_start_masks(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield boolean masks marking the first word of each sentence, paragraph and text, in that order."""
    data = np.frombuffer(words.raw, np.uint8)
    is_text_start = run_start_mask(words.text)

    def mark_starts_after(positions: np.ndarray) -> np.ndarray:
        is_start = np.append(is_text_start, False)
        is_start[np.searchsorted(words.starts, positions)] = True
        return is_start[:-1]

    yield mark_starts_after(
        np.flatnonzero(
            (data[:-1] == ord("\n")) | ((data[:-1] == ord(".")) & (data[1:] == SPACE))
        )
    )
    yield mark_starts_after(
        np.fromiter(
            (match.start() for match in _BLANK_LINE_PATTERN.finditer(words.raw)),
            np.int64,
        )
    )
    yield is_text_start


class _TemplateIndex:
    """Inverted index of L2-normalised template vectors, with a posting list of templates and weights per term."""

    def __init__(self, templates: Sequence[Template], idf: np.ndarray):
        texts = [template.text.encode() for template in templates]
        if sum(map(len, texts)) > _MAX_TEMPLATE_BYTES:
            raise ValueError("These templates are too large to send to every task")
        self._idf = idf
        self._licenses = pa.array(
            [template.license for template in templates], pa.string()
        )
        words = TokenizedTexts(texts)
        template_ids, terms, weights = self._vectors(
            hash_to_bucket(words.hashes, _TERM_BITS), words.text
        )
        order = np.argsort(terms, kind="stable")
        self._templates = template_ids[order]
        self._terms = terms[order]
        self._weights = weights[order]
        self._n_terms = np.bincount(template_ids, minlength=len(texts))
        self._by_template = [
            (terms[start:end], weights[start:end])
            for start, end in pairwise(sizes_to_offsets(self._n_terms))
        ]
        self._max_words = words.counts.max(initial=0)
        self._is_known = np.zeros(len(idf), bool)
        self._is_known[terms] = True

    def match(self, texts: pa.Array, min_similarity: float) -> pa.StructArray:
        words = TokenizedTexts(to_utf8_bytes(texts))
        best_by_text = {}
        terms = hash_to_bucket(words.hashes, _TERM_BITS)
        start_masks = list(_iter_passage_start_masks(words))

        def update_best_match(
            text_id: int, template_id: int, similarity: float
        ) -> None:
            score = (similarity * self._n_terms[template_id], similarity, -template_id)
            best_by_text[text_id] = max(score, best_by_text.get(text_id, score))

        for is_start in start_masks:
            passage_text_ids = words.text[is_start]
            for passage_id, *match in self._similar(
                terms, np.cumsum(is_start) - 1, min_similarity
            ):
                update_best_match(passage_text_ids[passage_id], *match)
        for text_id, template_ids in self._contained(terms, words.text, min_similarity):
            text_slice = slice(*words.bounds[text_id : text_id + 2])
            spans = None
            for template_id in template_ids:
                if (
                    text_id in best_by_text
                    and self._n_terms[template_id] < best_by_text[text_id][0]
                ):
                    break
                spans = spans or SentenceSpans(
                    terms[text_slice],
                    start_masks[0][text_slice],
                    self._idf,
                    self._max_words,
                )
                if span := spans.most_similar(
                    self._weights_on(spans.terms, template_id), min_similarity
                ):
                    for _, *match in self._similar(
                        terms[text_slice][span],
                        np.zeros_like(terms[text_slice][span]),
                        min_similarity,
                    ):
                        update_best_match(text_id, *match)
        best_matches = [best_by_text.get(text_id) for text_id in range(len(texts))]
        return to_struct_array(
            license=self._licenses.take(
                pa.array([match and -match[2] for match in best_matches], pa.int64())
            ),
            similarity=pa.array(
                [match and match[1] for match in best_matches], pa.float64()
            ),
        )

    def _vectors(
        self, terms: np.ndarray, passage_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        passage_ids, distinct_terms, counts = count_by_group(
            passage_ids, terms, _TERM_BITS
        )
        weights = (1 + np.log(counts, dtype=np.float32)) * self._idf[distinct_terms]
        return (
            passage_ids,
            distinct_terms,
            weights / np.sqrt(np.bincount(passage_ids, weights * weights))[passage_ids],
        )

    def _weights_on(self, terms: np.ndarray, template_id: int) -> np.ndarray:
        template_terms, weights = self._by_template[template_id]
        positions = np.searchsorted(template_terms, terms).clip(
            max=len(template_terms) - 1
        )
        return np.where(template_terms[positions] == terms, weights[positions], 0)

    def _contained(
        self, terms: np.ndarray, text_ids: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[int, list[int]]]:
        """Yield texts with the templates they share enough terms with for a passage to match, longest first."""
        text_ids, distinct_terms, _ = count_by_group(
            text_ids[self._is_known[terms]], terms[self._is_known[terms]], _TERM_BITS
        )
        longest_first = np.argsort(-self._n_terms, kind="stable")
        for batch_text_ids, squared_norms in self._products(
            text_ids, distinct_terms, np.ones(len(distinct_terms)), self._weights**2
        ):
            is_candidate = np.sqrt(squared_norms[:, longest_first]) >= max(
                min_similarity - ROUNDING_TOLERANCE, ROUNDING_TOLERANCE
            )
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                yield batch_text_ids[row], longest_first[is_candidate[row]].tolist()

    def _similar(
        self, terms: np.ndarray, passage_ids: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(passage id, best template id, cosine similarity)`` for passages that reach ``min_similarity``."""
        passage_ids, distinct_terms, weights = self._vectors(terms, passage_ids)
        known_idx = np.flatnonzero(self._is_known[distinct_terms])
        # The norm of a vector restricted to the template vocabulary is an upper bound on its cosine similarity.
        upper_bounds = np.sqrt(
            np.bincount(passage_ids[known_idx], weights[known_idx] ** 2)
        ).round(6)
        known_idx = known_idx[upper_bounds[passage_ids[known_idx]] >= min_similarity]
        for batch_passage_ids, cosines in self._products(
            passage_ids[known_idx],
            distinct_terms[known_idx],
            weights[known_idx],
            self._weights,
        ):
            cosines = cosines.round(6)
            matches = zip(
                batch_passage_ids.tolist(),
                cosines.argmax(axis=1).tolist(),
                cosines.max(axis=1).tolist(),
            )
            yield from (match for match in matches if match[2] >= min_similarity)

    def _products(
        self,
        passage_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        posting_weights: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of passage ids with the dot product of each passage and every template."""
        unique_passage_ids, sizes = np.unique(passage_ids, return_counts=True)
        n_templates = len(self._n_terms)
        offsets = sizes_to_offsets(sizes)
        for chunk in slice_by_size(sizes * n_templates, _PRODUCTS_PER_BATCH):
            term_slice, (row_idx, _) = slice(
                offsets[chunk.start], offsets[chunk.stop]
            ), enumerate_runs(sizes[chunk])
            posting_starts = np.searchsorted(self._terms, terms[term_slice])
            term_idx, posting_offsets = enumerate_runs(
                np.searchsorted(self._terms, terms[term_slice], "right")
                - posting_starts
            )
            posting_idx = posting_starts[term_idx] + posting_offsets
            products = np.zeros((len(sizes[chunk]), n_templates))
            np.add.at(
                products,
                (row_idx[term_idx], self._templates[posting_idx]),
                weights[term_slice][term_idx] * posting_weights[posting_idx],
            )
            yield unique_passage_ids[chunk], products
