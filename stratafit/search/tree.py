"""A k-d tree whose bounding boxes give dot product upper bounds for pruning most vectors.

The tree is used at two levels: across the cluster its leaves are the regions that queries are routed
to, and within a task they are the blocks of vectors scored together. Nodes use binary heap indexing:
the root is 1, and node n has children 2n and 2n + 1.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

NO_ID = np.iinfo(np.int64).max
# Only vectors with large norms reach high dot products, so strongly prefer splitting on the norm.
NORM_WEIGHT = 15.0
# Sample size per leaf that gives reasonably balanced splits on the full dataset.
SAMPLES_PER_LEAF = 64
# Relative tolerance for floating-point error in a bound or a matrix product.
BOUND_TOLERANCE = 1e-12


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    return np.sqrt(np.vecdot(vectors, vectors))


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return row-wise dot products. Unlike matmul, equal rows score equally, as tie-breaking requires."""
    return (left * right).sum(axis=1)


@dataclass(frozen=True)
class Cuts:
    """Median splits on a component or the norm. Ids break ties, so duplicates also split evenly."""

    axes: np.ndarray
    values: np.ndarray
    ids: np.ndarray

    @classmethod
    def fit(cls, ids: np.ndarray, vectors: np.ndarray, depth: int) -> "Cuts":
        """Fit splits that partition the vectors evenly into ``2 ** depth`` leaves."""
        points = np.column_stack([vectors, row_norms(vectors)])
        weights = np.append(np.ones(vectors.shape[1]), NORM_WEIGHT)
        cuts = cls(
            np.zeros(2**depth, int), np.zeros(2**depth), np.zeros(2**depth, np.int64)
        )
        rows_by_node = {1: np.arange(len(ids))}
        for node in range(1, 2**depth):
            rows = rows_by_node.pop(node)
            mid = len(rows) // 2
            if len(rows):
                cuts.axes[node] = axis = np.argmax(points[rows].std(axis=0) * weights)
                rows = rows[np.lexsort((ids[rows], points[rows, axis]))]
                cuts.values[node], cuts.ids[node] = (
                    points[rows[mid], axis],
                    ids[rows[mid]],
                )
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = rows[:mid], rows[mid:]
        return cuts

    @property
    def n_leaves(self) -> int:
        """The number of leaves, which is also the node index of the first leaf."""
        return len(self.axes)

    def leaf_of(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each vector."""
        points = np.column_stack([vectors, row_norms(vectors)])
        nodes = np.ones(len(ids), np.int32)
        for _ in range(self.n_leaves.bit_length() - 1):
            value = points[np.arange(len(ids)), self.axes[nodes]]
            threshold = self.values[nodes]
            nodes = 2 * nodes + (
                (value > threshold) | ((value == threshold) & (ids >= self.ids[nodes]))
            )
        return nodes - self.n_leaves


class Tree:
    """A k-d tree with a bounding box over the vector components and norms under each node."""

    def __init__(
        self,
        cuts: Cuts,
        leaves: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        first_ids: np.ndarray,
        reach: float = 1.0,
    ):
        """Build the tree from the non-empty leaves' boxes. A ``reach`` below 1 shrinks the boxes."""
        self.cuts = cuts
        n = cuts.n_leaves
        margin = (high - low) * (1 - reach) / 2
        self._low = np.full((2 * n, low.shape[1]), np.inf)
        self._high = -self._low
        self._first_ids = np.full(2 * n, NO_ID)
        self._low[n + leaves], self._high[n + leaves] = low + margin, high - margin
        self._first_ids[n + leaves] = first_ids
        for node in range(n - 1, 0, -1):
            children = slice(2 * node, 2 * node + 2)
            self._low[node] = self._low[children].min(axis=0)
            self._high[node] = self._high[children].max(axis=0)
            self._first_ids[node] = self._first_ids[children].min()

    def home_leaves(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf to probe first: the one containing the query scaled to the maximum norm."""
        scaled_queries = (
            queries * (self._high[1, -1] / _safe_divisor(row_norms(queries)))[:, None]
        )
        return self.cuts.leaf_of(np.zeros(len(queries), np.int64), scaled_queries)

    def walk(
        self,
        queries: np.ndarray,
        should_visit: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse depth-first, yielding leaves with the indices of the queries that must probe them.

        ``should_visit(rows, scores, id)`` returns a mask of the queries that would accept a match with
        that score and id. It is evaluated lazily, so matches from one leaf can prune later ones.
        """
        norms = row_norms(queries)
        stack = [(1, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            upper_bounds = self._ceilings(node, queries.take(rows, axis=0), norms[rows])
            rows = rows[should_visit(rows, upper_bounds, self._first_ids[node])]
            if len(rows) and node >= self.cuts.n_leaves:
                yield node - self.cuts.n_leaves, rows
            elif len(rows):
                children = [
                    child
                    for child in (2 * node, 2 * node + 1)
                    if self._high[child, -1] >= 0
                ]
                children.sort(
                    key=lambda child: (self._high[child, -1], -self._first_ids[child])
                )
                stack += [(child, rows) for child in children]

    def _ceilings(
        self, node: int, queries: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        """Return the node's score upper bounds: the lesser of the box corner and norm bounds."""
        low = self._low[node, :-1]
        high = self._high[node, :-1]
        radius = self._high[node, -1]
        corner_bound = row_dots(queries, np.where(queries > 0, high, low))
        scaled_queries = queries * (radius / _safe_divisor(norms))[:, None]
        gap = scaled_queries - np.clip(scaled_queries, low, high)
        norm_bound = norms * (
            radius * (1 + BOUND_TOLERANCE)
            - np.vecdot(gap, gap) / _safe_divisor(2 * radius)
        )
        return np.fmin(corner_bound, norm_bound)


def _safe_divisor(divisor: np.ndarray) -> np.ndarray:
    return np.where(divisor > 0, divisor, 1.0)
