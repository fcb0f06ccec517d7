"""Distributed loss-guarded training for blocks that are too large for a single task.

Only the updates within a window must run sequentially. Their dependence on the rest of the block
is a sum over its cells, so Spark aggregates it across the cluster. Each task receives only the
window's ids, their quadratic forms, and the cells between those ids. Updated vectors are stored in
a separate small table, so the full model is never rewritten.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from stratafit.functions.arrow import to_lists, to_matrix, to_symmetric
from stratafit.functions.vectors import sum_of_outer_products, zero_vector
from stratafit.model import ITEMS, USERS, Model, explode_sides
from stratafit.operators.joins import lookup
from stratafit.operators.matrix import PAIR_KEY
from stratafit.operators.ordering import with_position
from stratafit.operators.scoring import block_loss, with_vectors
from stratafit.params import TrainingParams
from stratafit.sources.scratch import Scratch
from stratafit.training.descent import Cells
from stratafit.training.guard_window import Outcome, guarded_descent
from stratafit.training.layout import CellOrder, TrainingSet
from stratafit.training.slabs import Slab

UPDATED_VECTORS_SCHEMA = "side string, id bigint, features array<double>, block int, n_accepted bigint, change double"


class DistributedGuardedRun:
    """A loss-guarded training run that keeps the workload of each task bounded."""

    def __init__(
        self,
        data: TrainingSet,
        start: Model,
        params: TrainingParams,
        scratch: Scratch,
        window_size: int,
    ):
        self._data = data
        self._start = start
        self._params = params
        self._scratch = scratch
        self._window_size = window_size
        self._moved = Model(start.factors.limit(0), start.rank)

    def model(self) -> Model:
        """Return the current model, which is only valid until the next stratum runs."""
        return self._start.updated_with(self._moved.factors)

    def run_stratum(
        self, stratum: int, order: CellOrder, first_update: int, with_losses: bool
    ) -> list[Outcome]:
        """Train one stratum and return the outcome of each block, ordered by user block.

        If ``with_losses`` is false, initial losses are not computed and are treated as 0.
        """
        stratum_cells = self._data.cells.where(col("stratum") == stratum)
        totals = (
            self._before(stratum_cells, stratum)
            if with_losses
            else self._sizes(stratum_cells)
        )
        with Scratch(stratum_cells.sparkSession) as scratch:
            cells = with_position(
                stratum_cells, "position", order, ["lane"], scratch.save
            )
            offset = 0
            while active := [
                i for i, total in enumerate(totals) if total.goes_on_after(offset)
            ]:
                active_cells = cells.where(col("lane").isin(active))
                updated_vectors = self._try_windows(
                    active_cells, offset, first_update, scratch
                )
                block_stats = updated_vectors.select(
                    "block", "n_accepted", "change"
                ).distinct()
                for block, n_accepted, loss_delta in block_stats.collect():
                    totals[block] = totals[block].extended(n_accepted, loss_delta)
                self._adopt(updated_vectors.select("side", "id", "features"))
                offset += self._window_size
        return totals

    def _sizes(self, cells: DataFrame) -> list[Outcome]:
        sizes = dict(cells.groupBy("lane").count().collect())
        return [
            Outcome(sizes.get(block, 0)) for block in range(self._data.grid.num_blocks)
        ]

    def _before(self, cells: DataFrame, stratum: int) -> list[Outcome]:
        grid = self._data.grid
        loss_column = self._params.guard or "objective"
        losses = block_loss(cells, self.model(), grid, self._params.reg)
        rows = losses.where(grid.stratum() == stratum).select(
            "user_block", "n_cells", loss_column
        )
        return [
            Outcome(n_cells, 0, loss, loss)
            for _, n_cells, loss in sorted(rows.collect())
        ]

    def _try_windows(
        self, cells: DataFrame, offset: int, first_update: int, scratch: Scratch
    ) -> DataFrame:
        """Run each block's next window and return its vectors in ``UPDATED_VECTORS_SCHEMA``."""
        params = self._params
        in_window = col("position").between(offset, offset + self._window_size - 1)
        window = scratch.advance(
            "window", cells.where(in_window).select("lane", *PAIR_KEY)
        )
        window_ids = {
            column: window.selectExpr(column, f"true AS moves_{column}").distinct()
            for column in PAIR_KEY
        }
        flagged_cells = lookup(cells, window_ids, "left", PAIR_KEY)
        internal_cells = flagged_cells.where("moves_user_id AND moves_item_id").select(
            "lane",
            *PAIR_KEY,
            "rating",
            "n_u",
            "n_i",
            "position",
            in_window.alias("in_window"),
        )
        vectors = (
            window.select(col("lane").alias("block"), explode_sides())
            .distinct()
            .join(self.model().factors, ["side", "id"])
            .join(self._forms(flagged_cells), ["side", "id"], "left")
            .withColumn("form", coalesce("form", _zero_form(params.rank)))
        )

        def apply_window(internal_cells: pa.Table, vectors: pa.Table) -> pa.Table:
            return _apply_guarded_window(internal_cells, vectors, params, first_update)

        grouped = internal_cells.groupBy("lane").cogroup(vectors.groupBy("block"))
        return scratch.advance(
            "moved", grouped.applyInArrow(apply_window, UPDATED_VECTORS_SCHEMA)
        )

    def _forms(self, flagged_cells: DataFrame) -> DataFrame:
        """Compute the squared error of each id in the window as a quadratic form.

        Only cells whose other vector stays fixed are included.
        """
        boundary_cells = flagged_cells.where("NOT (moves_user_id <=> moves_item_id)")
        return (
            with_vectors(boundary_cells, self.model())
            .selectExpr(
                f"if(moves_user_id, '{USERS}', '{ITEMS}') AS side",
                "if(moves_user_id, user_id, item_id) AS id",
                "array_append(if(moves_user_id, h, w), rating) AS terms",
            )
            .groupBy("side", "id")
            .agg(sum_of_outer_products("terms", self._params.rank + 1).alias("form"))
        )

    def _adopt(self, updates: DataFrame) -> None:
        factors = self._scratch.advance(
            "vectors", self._moved.updated_with(updates).factors
        )
        self._moved = Model(factors, self._moved.rank)


def _zero_form(rank: int) -> Column:
    return zero_vector((rank + 1) * (rank + 2) // 2)


def _apply_guarded_window(
    internal_cells: pa.Table,
    vectors: pa.Table,
    params: TrainingParams,
    first_update: int,
) -> pa.Table:
    keys = np.where(pc.equal(vectors["side"], USERS), 1, -1) * vectors["id"].to_numpy()
    vectors = vectors.take(np.argsort(keys))
    slab = Slab({}, np.sort(keys), to_matrix(vectors["features"], params.rank).copy())
    window = internal_cells.filter(internal_cells["in_window"]).sort_by("position")
    outcome = guarded_descent(
        slab.vectors,
        Cells.from_batch(window, slab),
        first_update + window["position"].to_numpy(),
        iter([Cells.from_batch(internal_cells, slab)]),
        params,
        to_symmetric(vectors["form"], params.rank + 1),
    )
    return pa.table(
        {
            **{name: vectors[name] for name in ("side", "id", "block")},
            "features": to_lists(slab.vectors),
            "n_accepted": np.full(len(vectors), outcome.n_accepted),
            "change": np.full(len(vectors), outcome.change),
        }
    )
