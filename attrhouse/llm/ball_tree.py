"""Exact maximum inner product search by branch and bound on a ball tree (Ram and Gray, KDD 2012).

For a query q, <q, c> + r|q| is an upper bound on the score of any vector within radius r of centre
c. Nodes are visited best-first by that bound, and pruned for queries whose k-th score exceeds it.
"""

from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np

LEAF_SIZE = 128
LOWEST_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

# Relative padding for every bound, much larger than any floating-point rounding error.
_EPSILON = 1e-9


class TopKScores:
    """Running top-k results per query, ordered by descending score, then ascending id.

    A result is accepted only if it beats the query's threshold (its floor). The threshold starts
    at the k-th result already known to the caller and rises with the k-th result found here.
    """

    def __init__(
        self, k: int, threshold_scores: np.ndarray, threshold_ids: np.ndarray
    ) -> None:
        self._scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self._ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self._found = np.zeros(len(threshold_ids), np.int64)

    def floors(self, query_idx: np.ndarray) -> np.ndarray:
        """Return the minimum score needed to enter the top k of each given query."""
        return self._scores[query_idx, -1]

    def offer(
        self,
        query_idx: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Update the top k from the entries of a query-by-id score matrix selected by ``mask``."""
        thresholds = self._scores[query_idx, -1:]
        threshold_ids = self._ids[query_idx, -1:]
        is_better = (scores > thresholds) | (
            (scores == thresholds) & (ids < threshold_ids)
        )
        rows, columns = np.nonzero(is_better & mask)
        updated, new_counts = np.unique(query_idx[rows], return_counts=True)
        k = self._ids.shape[1]
        groups = np.append(updated.repeat(k), query_idx[rows])
        merged_scores = np.append(self._scores[updated], scores[rows, columns])
        merged_ids = np.append(self._ids[updated], ids[columns])
        offsets = np.cumsum(new_counts + k) - new_counts - k
        best = np.lexsort((merged_ids, ~merged_scores, groups))[
            offsets[:, None] + np.arange(k)
        ]
        self._scores[updated], self._ids[updated] = (
            merged_scores[best],
            merged_ids[best],
        )
        self._found[updated] += new_counts

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, ids and scores of the top k, excluding initial thresholds."""
        query_idx, ranks = np.nonzero(
            np.arange(self._ids.shape[1]) < self._found[:, None]
        )
        return query_idx, self._ids[query_idx, ranks], self._scores[query_idx, ranks]


@dataclass(frozen=True)
class _Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["_Ball", ...]


class BallTree:
    """An index over the rows of a non-empty integer matrix."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_SIZE
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._leaf_rows = leaf_rows
        self._root = self._ball(np.arange(len(ids)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, top_k: TopKScores
    ) -> int:
        """Update ``top_k`` with every candidate row for each query, excluding self-matches.

        Returns the number of scores computed.
        """
        points = queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        max_score = norms.max() * (
            np.linalg.norm(self._root.centre) + self._root.radius
        )
        tiebreaker, num_scores = count(), 0
        heap = [(0.0, next(tiebreaker), self._root, np.arange(len(points)), np.inf)]
        while heap:
            _, _, node, active, bounds = heappop(heap)
            active = active[bounds >= top_k.floors(active)]
            if not len(active):
                continue
            q_points, q_norms = points[active], norms[active]
            for child in node.children:
                bounds = np.maximum(
                    q_points @ child.centre + q_norms * child.radius, LOWEST_SCORE
                )
                priority = (bounds / np.maximum(q_norms, 1)).max()
                heappush(heap, (-priority, next(tiebreaker), child, active, bounds))
            if not node.children:
                ids = self._ids[node.rows]
                vectors = self._vectors[node.rows]
                if max_score < 2**53:
                    scores = vectors.astype(np.float64) @ q_points.T
                else:
                    scores = (vectors.astype(object) @ queries[active].T).clip(
                        -NO_ID, NO_ID
                    )
                num_scores += scores.size
                # Once the thresholds have risen, a leaf improves the top k of only a few queries.
                may_improve = scores.max(axis=0).astype(np.int64) >= top_k.floors(
                    active
                )
                active = active[may_improve]
                scores = scores.T[may_improve].astype(np.int64)
                top_k.offer(active, ids, scores, query_ids[active, None] != ids)
        return num_scores

    def _ball(self, rows: np.ndarray) -> _Ball:
        """Build a subtree by splitting at the median along the axis between two distant points."""
        points = self._vectors[rows].astype(np.float64)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _EPSILON * (distances.max() + np.linalg.norm(centre))
        if len(rows) <= self._leaf_rows:
            return _Ball(rows, centre, radius, ())
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(
            rows[np.argsort(points @ (pivot_b - pivot_a), kind="stable")], 2
        )
        return _Ball(rows, centre, radius, tuple(map(self._ball, halves)))
