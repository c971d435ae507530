"""An M-tree (Ciaccia, Patella and Zezula, VLDB 1997) over one shard of integer vectors.

The inner product is not a metric, so maximum inner product search is reduced to nearest neighbour search by adding
a coordinate that gives all stored vectors the same norm and is zero for queries (Bachrach et al., RecSys 2014).
Distances are used only for pruning, with a margin for rounding error; results are ranked by exact integer scores.
"""

from collections.abc import Iterator

import numpy as np

from firmpulse.llm.batches import run_start_mask

PAGE_ENTRIES = 64
_NULL_INDEX = -1
_NO_SCORE = -np.iinfo(np.int64).max
_ROUNDING_MARGIN = 1e-6


def _downcast_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors.astype(np.min_scalar_type(-1 - int(np.abs(vectors).max(initial=0))))


class MTree:
    """A paged M-tree index.

    Each entry holds a vector, its distance to the page's routing vector, and an optional subtree with its
    covering radius.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES
    ):
        self.n_scored = 0
        self._ids = ids
        self._vectors = _downcast_vectors(vectors)
        self._page_entries = page_entries
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        self._square = squared_norms.max()
        points = np.column_stack([vectors, np.sqrt(self._square - squared_norms)])

        self._pages: list[list[tuple]] = []
        self._add_page(points, np.arange(len(ids)), None)
        padded = [
            page + [(_NULL_INDEX, _NULL_INDEX, 0, 0)] * (page_entries - len(page))
            for page in self._pages
        ]
        objects, children, self._parent_distances, self._radii = np.moveaxis(
            np.array(padded, float), 2, 0
        ).copy()
        self._objects = objects.astype(np.int64)
        self._children = children.astype(np.int64)

    def _add_page(
        self, points: np.ndarray, members: np.ndarray, parent: int | None
    ) -> int:
        """Bulk-load a subtree containing ``members`` and return the index of its root page."""
        page_idx = len(self._pages)
        entries = []
        subtree_size = 1
        self._pages.append(entries)
        while subtree_size * self._page_entries < len(members):
            subtree_size *= self._page_entries
        for group in (
            members[:, None]
            if subtree_size == 1
            else _partition_by_proximity(points, members, subtree_size)
        ):
            routing_idx = group[0]
            child = _NULL_INDEX
            radius = 0.0
            if len(group) > 1:
                routing_idx = group[
                    _euclidean_distances(
                        points[group], points[group].mean(axis=0)
                    ).argmin()
                ]
                child = self._add_page(points, group, routing_idx)
                radius = _euclidean_distances(points[group], points[routing_idx]).max()
            parent_distance = (
                0
                if parent is None
                else _euclidean_distances(points[routing_idx], points[parent])
            )
            entries.append((routing_idx, child, parent_distance, radius))
        return page_idx

    def search(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, vector id and score of the top ``k`` matches for each query.

        Self-matches are excluded and ties go to the smaller id. Each query has its own priority queue; all
        queries advance in lockstep, each visiting the page with the lowest distance bound per iteration.
        """
        squared_norm_sums = np.square(queries, dtype=float).sum(axis=1) + self._square
        n_dims = min(queries.shape[1], self._vectors.shape[1])
        queries = _downcast_vectors(queries[:, :n_dims])
        vectors = self._vectors[:, :n_dims]
        top_k = _TopKResults(len(ids), k)
        page_queue = np.full((len(ids), len(self._pages)), np.inf)
        routing_distances = np.zeros_like(page_queue)
        page_queue[:, 0] = 0

        def score_to_distance(
            query_idx: np.ndarray | slice, scores: np.ndarray
        ) -> np.ndarray:
            return np.sqrt((squared_norm_sums[query_idx] - 2.0 * scores).clip(0))

        while True:
            search_radius = score_to_distance(
                slice(None), top_k.scores[:, -1]
            ) + _ROUNDING_MARGIN * np.sqrt(squared_norm_sums)
            page = page_queue.argmin(axis=1)
            active = np.flatnonzero(
                page_queue[np.arange(len(ids)), page] <= search_radius
            )
            if len(active) == 0:
                query_idx, rank = np.nonzero(top_k.scores != _NO_SCORE)
                return (
                    ids[query_idx],
                    top_k.ids[query_idx, rank],
                    top_k.scores[query_idx, rank],
                )
            page = page[active]
            page_queue[active, page] = np.inf

            # Prune entries with the triangle inequality on stored distances before computing any inner products.
            lower_bounds = (
                np.abs(
                    routing_distances[active, page, None] - self._parent_distances[page]
                )
                - self._radii[page]
            )
            row, slot = np.nonzero(
                (lower_bounds <= search_radius[active, None])
                & (self._objects[page] != _NULL_INDEX)
            )
            query_idx, entry_idx = active[row], page[row] * self._page_entries + slot
            vector_idx = self._objects.take(entry_idx)
            child = self._children.take(entry_idx)
            scores = np.einsum(
                "ij,ij->i",
                queries.take(query_idx, 0),
                vectors.take(vector_idx, 0),
                dtype=np.int64,
            )
            self.n_scored += len(scores)

            internal_idx = np.flatnonzero(child != _NULL_INDEX)
            queue_idx = query_idx[internal_idx], child[internal_idx]
            routing_distances[queue_idx] = score_to_distance(
                query_idx[internal_idx], scores[internal_idx]
            )
            page_queue[queue_idx] = routing_distances[queue_idx] - self._radii.take(
                entry_idx[internal_idx]
            )
            is_candidate = (
                (child == _NULL_INDEX)
                & (scores >= top_k.scores[query_idx, -1])
                & (self._ids[vector_idx] != ids[query_idx])
            )
            top_k.offer(
                query_idx[is_candidate],
                self._ids[vector_idx[is_candidate]],
                scores[is_candidate],
            )


class _TopKResults:
    """The current top-k scores for each query, in descending order, with their vector ids."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_queries = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.concatenate([query_idx, updated_queries.repeat(k)])
        ids = np.append(ids, self.ids[updated_queries])
        scores = np.append(scores, self.scores[updated_queries])
        order = np.lexsort([ids, -scores, query_idx])
        top_k_idx = order[
            np.flatnonzero(run_start_mask(query_idx[order]))[:, None] + np.arange(k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )


def _euclidean_distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - other).sum(axis=-1))


def _partition_by_proximity(
    points: np.ndarray, members: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect along the axis between two distant pivots into groups of at most ``max_size``.

    Duplicate points are also split evenly.
    """
    if len(members) <= max_size:
        yield members
        return
    member_points = points[members]
    left_pivot = member_points[
        _euclidean_distances(member_points, member_points[0]).argmax()
    ]
    right_pivot = member_points[
        _euclidean_distances(member_points, left_pivot).argmax()
    ]
    sorted_members = members[
        np.argsort(member_points @ (right_pivot - left_pivot), kind="stable")
    ]
    for half in np.split(
        sorted_members, [-(-len(members) // max_size) // 2 * max_size]
    ):
        yield from _partition_by_proximity(points, half, max_size)
