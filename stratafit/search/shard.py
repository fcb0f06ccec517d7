"""Task-local top-k search: run a batch of queries against one shard of bounded size."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratafit.functions.arrow import coalesce_batches, to_matrix
from stratafit.search.tree import (
    SAMPLES_PER_LEAF,
    BOUND_TOLERANCE,
    Cuts,
    Tree,
    row_norms,
    row_dots,
)

LEAF_SIZE = 768
QUERIES_PER_MATMUL = 1024
BYTES_PER_CHUNK = 8 * 2**20


@dataclass(frozen=True)
class SearchParams:
    """Parameters of a top-k search.

    Attributes:
        k: Matches per query. Higher scores come first, and ties go to the smaller id.
        decimals: If set, scores are rounded to this many decimal places for comparison.
        reach: 1 for an exact search. Lower is faster but may miss vectors near a leaf boundary.
    """

    k: int
    decimals: int | None = None
    reach: float = 1.0

    def __post_init__(self) -> None:
        if self.k < 1 or not 0 <= self.reach <= 1:
            raise ValueError(f"k must be at least 1 and reach in [0, 1], got {self}")

    def key(self, scores: np.ndarray) -> np.ndarray:
        """Return the sort key for each score, rounded to ``decimals`` if set."""
        return scores if self.decimals is None else np.round(scores, self.decimals)

    def beats(
        self,
        scores: np.ndarray,
        ids: np.ndarray,
        other_scores: np.ndarray,
        other_ids: np.ndarray,
    ) -> np.ndarray:
        """Return whether each match ranks ahead of the corresponding other match."""
        keys = self.key(scores)
        other_keys = self.key(other_scores)
        return (keys > other_keys) | ((keys == other_keys) & (ids < other_ids))


class Shard:
    """In-memory tree index over targets ``(target_id, features)``, stored in leaf order."""

    def __init__(self, targets: pa.Table, rank: int, params: SearchParams):
        targets = targets.sort_by("target_id")
        ids = targets["target_id"].to_numpy()
        vectors = to_matrix(targets["features"], rank)
        depth = max(0, math.ceil(math.log2(len(ids) / LEAF_SIZE)))
        stride = max(1, len(ids) // (SAMPLES_PER_LEAF * 2**depth))
        splits = Cuts.fit(ids[::stride], vectors[::stride], depth)
        leaves = splits.leaf_of(ids, vectors)
        order = np.argsort(leaves, kind="stable")
        self._params = params
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._sorted_ids = ids
        self._slots = np.argsort(order)
        self._starts = np.searchsorted(leaves[order], np.arange(splits.n_leaves + 1))

        nonempty_leaves = np.unique(leaves)
        starts = self._starts[nonempty_leaves]
        points = np.column_stack([self._vectors, row_norms(self._vectors)])
        low = np.minimum.reduceat(points, starts)
        high = np.maximum.reduceat(points, starts)
        self._tree = Tree(
            splits, nonempty_leaves, low, high, self._ids[starts], params.reach
        )
        self._longest = high[:, -1].max()
        self._earlier_copies = _earlier_copies(vectors)[order]

    def search_all(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run ``search`` on a stream of query batches, coalesced to amortize leaf scans."""
        return map(self.search, coalesce_batches(batches, BYTES_PER_CHUNK))

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Find the top-k matches for queries ``(query_id, features, excluded, floor, floor_id)``.

        Returns ``(query_id, place, target_id, score)``, limited to matches that outrank the
        floor, which is the query's k-th best match from other shards.
        """
        queries = to_matrix(batch["features"], self._vectors.shape[1])
        floors = batch["floor"].to_numpy()
        floor_ids = batch["floor_id"].to_numpy()
        top_k = _TopKBuffer(self._params, floors, floor_ids)
        excluded_by_leaf = self._barred_by_leaf(batch["excluded"])
        n_excluded = pc.list_value_length(batch["excluded"]).to_numpy()
        initial_leaves = self._tree.home_leaves(queries)

        def scan_leaf(leaf: int, rows: np.ndarray) -> None:
            for offset in range(0, len(rows), QUERIES_PER_MATMUL):
                chunk_rows = rows[offset : offset + QUERIES_PER_MATMUL]
                chunk_queries = queries.take(chunk_rows, axis=0)
                scores = self._rough_scores(
                    leaf,
                    chunk_rows,
                    chunk_queries,
                    excluded_by_leaf[leaf],
                    n_excluded[chunk_rows],
                )
                query_idx, target_idx = self._shortlist(
                    scores, chunk_queries, top_k.scores[chunk_rows, -1]
                )
                target_idx += self._starts[leaf]
                top_k.offer(
                    chunk_rows[query_idx],
                    row_dots(chunk_queries[query_idx], self._vectors[target_idx]),
                    self._ids[target_idx],
                )

        for leaf in np.unique(initial_leaves):
            scan_leaf(leaf, np.flatnonzero(initial_leaves == leaf))
        for leaf, rows in self._tree.walk(queries, top_k.would_take):
            scan_leaf(leaf, rows[initial_leaves[rows] != leaf])

        is_above_floor = self._params.beats(
            top_k.scores, top_k.ids, floors[:, None], floor_ids[:, None]
        )
        rows, positions = np.nonzero(is_above_floor)
        return pa.record_batch(
            {
                "query_id": batch["query_id"].take(rows),
                "place": (positions + 1).astype(np.int32),
                "target_id": top_k.ids[rows, positions],
                "score": top_k.scores[rows, positions],
            }
        )

    def _barred_by_leaf(self, excluded: pa.ListArray) -> list[np.ndarray]:
        """Return each leaf's excluded pairs as a ``(2, n)`` array of query and target indices."""
        ids = pc.list_flatten(excluded).to_numpy()
        positions = np.searchsorted(self._sorted_ids, ids).clip(max=len(self._ids) - 1)
        pairs = np.stack(
            [pc.list_parent_indices(excluded).to_numpy(), self._slots[positions]]
        )
        pairs = pairs[:, self._sorted_ids[positions] == ids]
        pairs = pairs[:, np.argsort(pairs[1])]
        return np.split(pairs, np.searchsorted(pairs[1], self._starts[1:-1]), axis=1)

    def _rough_scores(
        self,
        leaf: int,
        rows: np.ndarray,
        queries: np.ndarray,
        excluded_pairs: np.ndarray,
        n_excluded: np.ndarray,
    ) -> np.ndarray:
        """Compute approximate scores of queries against a leaf with one matrix multiplication.

        Masks excluded pairs with ``-inf``, as well as duplicate vectors that are guaranteed to be
        outranked by k earlier duplicates.
        """
        start, stop = self._starts[leaf : leaf + 2]
        scores = queries @ self._vectors[start:stop].T
        query_idx = np.minimum(np.searchsorted(rows, excluded_pairs[0]), len(rows) - 1)
        is_in_chunk = rows[query_idx] == excluded_pairs[0]
        scores[query_idx[is_in_chunk], excluded_pairs[1, is_in_chunk] - start] = -np.inf
        excess_duplicates = self._earlier_copies[start:stop] - self._params.k
        if (excess_duplicates >= 0).any():
            scores[excess_duplicates >= n_excluded[:, None]] = -np.inf
        return scores

    def _shortlist(
        self, scores: np.ndarray, queries: np.ndarray, cutoffs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and column indices of scores that may enter the top k on exact rescoring."""
        k = self._params.k
        decimals = self._params.decimals
        tolerance = BOUND_TOLERANCE * self._longest * row_norms(queries)
        if decimals is not None:
            tolerance += 10.0**-decimals
        candidate_rows = np.flatnonzero(
            scores.max(axis=1, initial=-np.inf) >= cutoffs - tolerance
        )
        scores = scores[candidate_rows]
        cutoffs = cutoffs[candidate_rows]
        if scores.shape[1] > k:
            cutoffs = np.maximum(cutoffs, np.partition(scores, -k, axis=1)[:, -k])
        cutoffs = np.maximum(cutoffs - tolerance[candidate_rows], np.finfo(float).min)
        rows, columns = np.divmod(
            np.flatnonzero(scores >= cutoffs[:, None]), scores.shape[1]
        )
        return candidate_rows[rows], columns


class _TopKBuffer:
    """Running top-k matches per query, in rank order. Unfilled positions hold the query's floor."""

    def __init__(self, params: SearchParams, floors: np.ndarray, floor_ids: np.ndarray):
        self._params = params
        self.scores = np.repeat(floors[:, None], params.k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], params.k, axis=1)

    def would_take(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        return self._params.beats(
            scores, ids, self.scores[rows, -1], self.ids[rows, -1]
        )

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        is_accepted = self.would_take(rows, scores, ids)
        updated_rows = np.unique(rows[is_accepted])
        k = self._params.k
        rows = np.concatenate([np.repeat(updated_rows, k), rows[is_accepted]])
        scores = np.concatenate(
            [self.scores[updated_rows].ravel(), scores[is_accepted]]
        )
        ids = np.concatenate([self.ids[updated_rows].ravel(), ids[is_accepted]])
        order = np.lexsort((ids, -self._params.key(scores), rows))
        top_idx = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.scores[updated_rows], self.ids[updated_rows] = (
            scores[top_idx],
            ids[top_idx],
        )


def _earlier_copies(vectors: np.ndarray) -> np.ndarray:
    """Return a lower bound on the number of earlier duplicates of each row."""
    order = np.argsort(row_dots(vectors, vectors), kind="stable")
    positions = np.arange(len(order))
    is_run_start = np.append(True, np.diff(vectors[order], axis=0).any(axis=1))
    counts = np.empty_like(positions)
    counts[order] = positions - np.maximum.accumulate(positions * is_run_start)
    return counts
