"""Find the span of consecutive sentences whose TF-IDF vector is most similar to a query vector."""

import numpy as np

from firmpulse.llm.batches import sizes_to_offsets, enumerate_runs

# Prevents rounding error from pruning a span whose cosine similarity is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-5


class SentenceSpans:
    """A text's sentence spans of up to ``max_words`` words, built from per-word term ids and sentence-start flags."""

    def __init__(
        self,
        terms: np.ndarray,
        is_sentence_start: np.ndarray,
        idf: np.ndarray,
        max_words: int,
    ):
        self.terms, self._term, counts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        self._opens = is_sentence_start
        self._closes = np.append(is_sentence_start[1:], True)
        self._max_words = max_words
        self._idf = idf[self.terms].astype(np.float64)
        self._tf = np.append(0, 1 + np.log(np.arange(1, counts.max() + 1)))
        self._weights = self._tf[counts] * self._idf
        order = np.argsort(self._term, kind="stable")
        self._n_earlier = np.empty_like(order)
        self._previous = np.empty_like(order)
        self._n_earlier[order], self._previous[order] = enumerate_runs(counts)[
            1
        ], np.roll(order, 1)
        self._previous[self._n_earlier == 0] = -1
        # Prefix sums whose difference over any span is a lower bound on the squared norm of its vector.
        self._least_square = sizes_to_offsets(
            np.floor(np.minimum(self._idf**2, self._weights**2 / counts))[self._term]
        )

    def most_similar(
        self, query_vector: np.ndarray, min_similarity: float
    ) -> slice | None:
        """Return the word slice of the most similar span, or None if no span reaches ``min_similarity``.

        ``query_vector`` holds the components of a unit vector, aligned with ``terms``.
        """
        best_span = None
        threshold = min_similarity - ROUNDING_TOLERANCE
        prefix_counts = np.zeros(len(self.terms), np.int64)
        prev_start = 0
        for start, end in zip(
            *self._reaches(query_vector, max(threshold, ROUNDING_TOLERANCE))
        ):
            np.add.at(prefix_counts, self._term[prev_start:start], 1)
            term_idx = self._term[start:end]
            prev_start = start
            running_counts = self._n_earlier[start:end] - prefix_counts[term_idx]
            idf = self._idf[term_idx]
            old_weights = self._tf[running_counts] * idf
            new_weights = self._tf[running_counts + 1] * idf
            cosines = np.cumsum(
                (new_weights - old_weights) * query_vector[term_idx]
            ) / np.sqrt(
                np.cumsum(new_weights * new_weights - old_weights * old_weights)
            )
            cosines *= self._closes[start:end]
            if cosines[best_idx := cosines.argmax()] > threshold:
                best_span = slice(start, start + best_idx + 1)
                threshold = cosines[best_idx]
        return best_span

    def _reaches(
        self, query_vector: np.ndarray, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate span starts and their latest ends. No span that reaches ``min_cosine`` is pruned."""
        # A span's dot product with the query cannot exceed that of the whole text, which bounds the span's norm.
        max_squared_norm = (self._weights @ query_vector / min_cosine) ** 2
        norm_prefix_sums = self._least_square
        match_positions = np.flatnonzero(query_vector[self._term])
        earliest_starts = np.maximum(
            np.searchsorted(
                norm_prefix_sums,
                norm_prefix_sums[match_positions + 1] - max_squared_norm,
            ),
            match_positions + 1 - self._max_words,
        )
        # The cosine is bounded by the norm of the query restricted to the terms that a span from this start can contain.
        range_starts = np.maximum(earliest_starts, self._previous[match_positions] + 1)
        squared_weights = query_vector[self._term[match_positions]] ** 2
        max_squared_cosines = np.cumsum(
            np.bincount(range_starts, squared_weights, len(norm_prefix_sums))
            - np.bincount(match_positions + 1, squared_weights, len(norm_prefix_sums))
        )
        starts = np.flatnonzero(
            self._opens & (max_squared_cosines[:-1] >= min_cosine**2)
        )
        ends = (
            np.searchsorted(
                norm_prefix_sums, norm_prefix_sums[starts] + max_squared_norm, "right"
            )
            - 1
        )
        return starts, np.minimum(ends, starts + self._max_words)
