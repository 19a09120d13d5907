"""A ball tree over sparse integer vectors, for maximum inner product search within a task.

Every vector in a ball lies within radius ``r`` of its centroid ``c``, so its score for a query ``q`` is at most
``dot(q, c) + |q| r`` (Ram and Gray, "Maximum inner-product search using cone trees", 2012). Sparse vectors allow
a tighter bound: both ``|q|`` and the radius can be restricted to the terms shared by the query and the ball.

Centroids are rounded to integers and squared radii are computed exactly from the rounded values. The only square
root is rounded up, so a bound never underestimates. Inner products and squared distances must fit in 63 bits.
"""

import heapq
import math
from dataclasses import dataclass, field
from itertools import count

import numpy as np

from survey_lake.llm.texts import sizes_to_offsets, offsets_to_group_ids, sum_by_group

# The margin exceeds the relative error of summing ten million squared weights in double precision.
_ROUND_UP_FACTOR = 1 + 2.0**-28


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors in CSR layout. Vector ``i`` has the entries from ``offsets[i]`` up to ``offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def where(self, mask: np.ndarray) -> "Vectors":
        """Return the vectors selected by a boolean mask."""
        sizes = np.diff(self.offsets)
        entry_mask = np.repeat(mask, sizes)
        return Vectors(
            sizes_to_offsets(sizes[mask]),
            self.terms[entry_mask],
            self.values[entry_mask],
        )

    def entries(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and values of one vector."""
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        return self.terms[row_slice], self.values[row_slice]

    def dense(self, row: int, n_terms: int) -> np.ndarray:
        """Return one vector as a dense array."""
        point, (terms, values) = np.zeros(n_terms, np.int64), self.entries(row)
        point[terms] = values
        return point

    def squared_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the squared Euclidean distance from each vector to a dense point."""
        return point @ point + sum_by_group(
            self.values * (self.values - 2 * point[self.terms]), self.offsets
        )


@dataclass
class TopKSearch:
    """The state of one query's top-``k`` search, which can span any number of trees.

    Only documents with a positive score qualify. Ties are broken in favour of the smaller id.
    """

    terms: np.ndarray
    weights: np.ndarray
    k: int
    n_scored: int = 0
    _best: list[tuple[int, int]] = field(default_factory=list)

    def results(self) -> list[tuple[int, int]]:
        """Return the ids and scores of the current top documents, best first."""
        return [
            (-negated_id, score)
            for score, negated_id in sorted(self._best, reverse=True)
        ]

    def visit(self, root: "Ball") -> None:
        """Search a tree best-first by upper bound, stopping once no node can improve the results."""
        tiebreaker = count()
        frontier = [(-root.bound(self), root.least_id, next(tiebreaker), root)]
        while frontier:
            negated_bound, min_id, _, ball = heapq.heappop(frontier)
            if (-negated_bound, -min_id) <= self._to_beat():
                return
            for child in ball.halves:
                heapq.heappush(
                    frontier,
                    (-child.bound(self), child.least_id, next(tiebreaker), child),
                )
            if not ball.halves:
                self._score(ball)

    def _to_beat(self) -> tuple[int, float]:
        return self._best[0] if len(self._best) == self.k else (0, math.inf)

    def _score(self, leaf: "Ball") -> None:
        indices, weights = leaf.shared(self)
        scores = weights @ leaf.values[indices]
        self.n_scored += len(scores)
        for row in np.flatnonzero(scores >= max(self._to_beat()[0], 1)).tolist():
            push = heapq.heappushpop if len(self._best) == self.k else heapq.heappush
            push(self._best, (int(scores[row]), -int(leaf.ids[row])))


@dataclass(frozen=True)
class Ball:
    """A tree node that bounds a set of documents over ``terms``, the sorted union of their terms.

    ``squared_reach`` is the squared radius along each term. An internal node has two children in ``halves``.
    A leaf has the ``ids`` of its documents and their ``values``, one column per document.
    """

    terms: np.ndarray
    centroid: np.ndarray
    squared_radius: int
    squared_reach: np.ndarray
    least_id: int
    halves: tuple["Ball", ...] = ()
    ids: np.ndarray | None = None
    values: np.ndarray | None = None

    def shared(self, query: TopKSearch) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in ``terms`` and the query weights of the terms shared with the query."""
        indices = self.terms.searchsorted(query.terms)
        is_shared = self.terms.take(indices, mode="clip") == query.terms
        return indices[is_shared], query.weights[is_shared]

    def bound(self, query: TopKSearch) -> int:
        """Return an upper bound on the score of any document in the ball."""
        indices, weights = self.shared(query)
        squared_radius = min(
            self.squared_radius, int(self.squared_reach[indices].sum())
        )
        float_weights = weights.astype(np.float64)
        return int(weights @ self.centroid[indices]) + int(
            math.sqrt(float_weights @ float_weights * squared_radius) * _ROUND_UP_FACTOR
        )


def build_ball_tree(
    ids: np.ndarray,
    vectors: Vectors,
    leaf_size: int,
    vocabulary: np.ndarray | None = None,
) -> Ball:
    """Build a ball tree over non-empty documents. Their terms may be indices into a sorted ``vocabulary``.

    Each node is split at the median along the line between two distant pivot documents. Ties are broken by
    id, so even duplicates produce a balanced tree, in which the search prunes all but the first.
    """
    doc_freqs = np.bincount(vectors.terms)
    present_terms = np.flatnonzero(doc_freqs)
    terms = present_terms if vocabulary is None else vocabulary[present_terms]
    vectors = Vectors(
        vectors.offsets, (np.cumsum(doc_freqs > 0) - 1)[vectors.terms], vectors.values
    )

    centroid = np.rint(np.bincount(vectors.terms, vectors.values) / len(ids)).astype(
        np.int64
    )
    distances = vectors.squared_distances(centroid)
    term_radii = np.where(doc_freqs[present_terms] < len(ids), np.abs(centroid), 0)
    np.maximum.at(
        term_radii, vectors.terms, np.abs(vectors.values - centroid[vectors.terms])
    )
    node_fields = (
        terms,
        centroid,
        int(distances.max()),
        term_radii * term_radii,
        int(ids.min()),
    )
    if len(ids) <= leaf_size:
        values = np.zeros((len(terms), len(ids)), np.int32)
        values[vectors.terms, offsets_to_group_ids(vectors.offsets)] = vectors.values
        return Ball(*node_fields, ids=ids, values=values)

    left_distances = vectors.squared_distances(
        vectors.dense(distances.argmax(), len(terms))
    )
    right_distances = vectors.squared_distances(
        vectors.dense(left_distances.argmax(), len(terms))
    )
    left_mask = np.zeros(len(ids), bool)
    left_mask[np.lexsort((ids, left_distances - right_distances))[: len(ids) // 2]] = (
        True
    )
    return Ball(
        *node_fields,
        tuple(
            build_ball_tree(ids[mask], vectors.where(mask), leaf_size, terms)
            for mask in (left_mask, ~left_mask)
        )
    )
