"""Task-local loss guard: apply a block's updates until one fails to reduce its loss.

An update changes the error of every cell that shares its user or item. To avoid scanning the block
once per update, cells are processed in bounded windows. Cells with one id in the window are
aggregated into a quadratic form for that id's loss, and only cells with both ids in the window are
retained. This is enough to compute each update's exact change in loss.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from stratafit.params import TrainingParams
from stratafit.training.descent import Cells, update_weights, updated


class Outcome(NamedTuple):
    """A block's cell count, number of accepted updates, and loss before and after training."""

    n_cells: int = 0
    n_accepted: int = 0
    loss_before: float = 0.0
    loss_after: float = 0.0

    @property
    def change(self) -> float:
        """Change in loss caused by the accepted updates."""
        return self.loss_after - self.loss_before if self.n_accepted else 0.0

    def goes_on_after(self, n_attempted: int) -> bool:
        """Return whether all attempted updates were accepted and unprocessed cells remain."""
        return n_attempted == self.n_accepted < self.n_cells

    def extended(self, n_accepted: int, loss_delta: float) -> "Outcome":
        """Return a copy that includes the results of one more window."""
        return self._replace(
            n_accepted=self.n_accepted + n_accepted,
            loss_after=self.loss_after + loss_delta,
        )


class WindowLoss:
    """Computes a block's squared error and how it changes when a window's vectors are updated.

    ``precomputed_forms`` holds quadratic forms, ordered by vector row, for cells that were
    aggregated elsewhere and are excluded from ``block``.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        window: Cells,
        block: Iterator[Cells],
        precomputed_forms: np.ndarray | float,
    ):
        active_rows = np.unique(window.rows)
        form_size = vectors.shape[1] + 1
        self._vectors = vectors
        self._form_of = np.full(len(vectors), -1)
        self._form_of[active_rows] = np.arange(len(active_rows))
        self._forms = (
            np.zeros((len(active_rows), form_size, form_size)) + precomputed_forms
        )
        self.n_cells, self.sse = 0, 0.0

        rows = [window.rows[:0]]
        ratings = [window.ratings[:0]]
        for cells in block:
            self.n_cells += len(cells.ratings)
            self.sse += float(np.sum(_errors(vectors[cells.rows], cells.ratings) ** 2))
            is_active = self._form_of[cells.rows] >= 0
            both_active = is_active.all(axis=1)
            rows.append(cells.rows[both_active])
            ratings.append(cells.ratings[both_active])
            self._fold(cells, *np.nonzero(is_active & ~both_active[:, None]))
        self._rows = np.concatenate(rows)
        self._ratings = np.concatenate(ratings)

    def change(self, pair: np.ndarray, new: np.ndarray) -> float:
        """Return the change in squared error if the pair's vectors were replaced by ``new``."""
        old = self._vectors[pair]
        forms = self._forms[self._form_of[pair]]
        slopes = (
            np.vecdot(forms[:, :-1, :-1], (new + old)[:, None]) - 2 * forms[:, :-1, -1]
        )

        affected = np.flatnonzero(
            (self._rows[:, 0] == pair[0]) | (self._rows[:, 1] == pair[1])
        )
        rows = self._rows[affected]
        ratings = self._ratings[affected]
        old_errors = _errors(self._vectors[rows], ratings)
        new_errors = _errors(
            np.where((rows == pair)[:, :, None], new, self._vectors[rows]), ratings
        )
        return float(
            np.sum((new - old) * slopes)
            + np.sum((new_errors - old_errors) * (new_errors + old_errors))
        )

    def _fold(self, cells: Cells, indices: np.ndarray, sides: np.ndarray) -> None:
        """Add the outer product of (fixed vector, rating) to each active row's quadratic form."""
        form_ids = self._form_of[cells.rows[indices, sides]]
        terms = np.vstack(
            [self._vectors[cells.rows[indices, 1 - sides]].T, cells.ratings[indices]]
        )
        for i, j in itertools.product(range(len(terms)), repeat=2):
            self._forms[:, i, j] += np.bincount(
                form_ids, terms[i] * terms[j], len(self._forms)
            )


def train_block_guarded(
    vectors: np.ndarray,
    chunks: Sequence[Cells],
    first_update: int,
    params: TrainingParams,
    window_size: int,
) -> Outcome:
    """Train a chunked, in-memory block one window at a time until an update is rejected."""
    windows = (
        Cells(*(column[start : start + window_size] for column in chunk))
        for chunk in chunks
        for start in range(0, len(chunk.ratings), window_size)
    )

    def train_window(window: Cells, start: int) -> tuple[Outcome, int]:
        stop = start + len(window.ratings)
        steps = first_update + np.arange(start, stop)
        return guarded_descent(vectors, window, steps, iter(chunks), params), stop

    empty_window = Cells(np.empty((0, 2), int), np.empty((0, 2), int), np.empty(0))
    outcome, n_attempted = train_window(next(windows, empty_window), 0)
    while outcome.goes_on_after(n_attempted):
        window_outcome, n_attempted = train_window(next(windows), n_attempted)
        outcome = outcome.extended(window_outcome.n_accepted, window_outcome.change)
    return outcome


def guarded_descent(
    vectors: np.ndarray,
    window: Cells,
    steps: np.ndarray,
    block: Iterator[Cells],
    params: TrainingParams,
    precomputed_forms: np.ndarray | float = 0.0,
) -> Outcome:
    """Apply the window's updates to ``vectors`` in place, stopping at the first rejected update."""
    window_loss = WindowLoss(vectors, window, block, precomputed_forms)
    reg = 0.0 if params.guard == "sse" else params.reg
    loss_before = loss = window_loss.sse + reg * float(np.sum(vectors**2))
    rates, decays = update_weights(steps, window.degrees, params)
    n_accepted = 0
    for pair, rating, rate, decay in zip(
        window.rows, window.ratings, rates, decays, strict=True
    ):
        old = vectors[pair]
        new = updated(old[None], rating, rate, decay)[0]
        loss_delta = window_loss.change(pair, new) + reg * float(
            np.sum((new - old) * (new + old))
        )
        if not (loss_delta < 0 and np.isfinite(loss + loss_delta)):
            break
        vectors[pair] = new
        loss += loss_delta
        n_accepted += 1
    return Outcome(window_loss.n_cells, n_accepted, loss_before, loss)


def _errors(vector_pairs: np.ndarray, ratings: np.ndarray) -> np.ndarray:
    return ratings - np.vecdot(vector_pairs[:, 0], vector_pairs[:, 1])
