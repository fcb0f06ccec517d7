"""Training with the loss guard, which ensures that no update increases its block's loss."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame

from stratafit.functions.arrow import coalesce_batches
from stratafit.functions.blocks import BlockGrid
from stratafit.model import Model
from stratafit.params import TrainingParams
from stratafit.session import create_small_df, make_task_function
from stratafit.sources.scratch import Scratch, Store, materialize
from stratafit.training.descent import Cells
from stratafit.training.guard_window import Outcome, train_block_guarded
from stratafit.training.guarded_spread import DistributedGuardedRun
from stratafit.training.layout import PACKED_SCHEMA, CellOrder, TrainingSet
from stratafit.training.ordered import single_stratum
from stratafit.training.slabs import PACKED, Slab
from stratafit.training.strata import STEPS_PER_SAVE

# Updates attempted per block scan. At most WINDOW_SIZE**2 cells have both ids in the window.
WINDOW_SIZE = 2048
# Blocks of up to this many cells (at most 24 bytes each) are loaded into a single task and
# processed in chunks. Larger blocks are distributed across the cluster.
MAX_IN_MEMORY_CELLS = 14_000_000
BYTES_PER_PART = 4 * 2**20
# ``side`` value of the packed rows that pass accepted-update counts to the next stratum's blocks.
TALLY = "tally"

BLOCK_REPORT_SCHEMA = (
    "user_block int, item_block int, stratum int,"
    " n_cells bigint, n_accepted bigint, loss_before double, loss_after double"
)


class GuardedSchedule(NamedTuple):
    """The strata to train in sequence, and the sort keys for each block's cells.

    Each block's step counter starts at ``first_update``. If ``counts_on`` is set, it is offset by
    the number of updates accepted in earlier strata, and block losses need not be computed.
    """

    strata: Sequence[int]
    order: CellOrder
    first_update: int = 0
    counts_on: bool = False
    window_size: int = WINDOW_SIZE


def run_guarded(
    data: TrainingSet,
    initial_model: Model,
    schedule: GuardedSchedule,
    params: TrainingParams,
    store: Store,
) -> tuple[Model, dict[int, list[Outcome]]]:
    """Run a schedule and return the stored model and per-stratum outcomes in user block order."""
    fits_in_task = (
        data.fullest.vectors_fit_one_task
        and data.fullest.n_cells <= MAX_IN_MEMORY_CELLS
    )
    with Scratch(data.cells.sparkSession) as scratch:
        if fits_in_task:
            return _run_in_tasks(data, initial_model, schedule, params, store, scratch)
        run = DistributedGuardedRun(
            data, initial_model, params, scratch, schedule.window_size
        )
        outcomes, step = {}, schedule.first_update
        for stratum in schedule.strata:
            outcomes[stratum] = run.run_stratum(
                stratum, schedule.order, step, not schedule.counts_on
            )
            step += schedule.counts_on * sum(
                outcome.n_accepted for outcome in outcomes[stratum]
            )
        return run.model().stored_by(store), outcomes


def block_reports(outcomes: dict[int, list[Outcome]]) -> list[tuple]:
    """Flatten per-stratum outcomes into rows matching ``BLOCK_REPORT_SCHEMA``."""
    return [
        (block, (block - stratum) % len(block_outcomes), stratum, *outcome)
        for stratum, block_outcomes in outcomes.items()
        for block, outcome in enumerate(block_outcomes)
    ]


def train_stratum_guarded(
    cells_df: DataFrame,
    model: Model,
    grid: BlockGrid,
    stratum: int,
    order: CellOrder,
    params: TrainingParams,
    first_update: int = 0,
    window_size: int = WINDOW_SIZE,
) -> tuple[Model, DataFrame]:
    """Train like ``train_stratum`` with the loss guard, also returning one report row per block.

    The guard checks the full objective, or only the squared error if ``params.guard`` is ``sse``.
    """
    spark = cells_df.sparkSession
    schedule = GuardedSchedule([stratum], order, first_update, window_size=window_size)
    with Scratch(spark) as scratch:
        data = single_stratum(cells_df, model, grid, stratum, params, scratch)
        trained_model, outcomes = run_guarded(
            data, model, schedule, params, materialize
        )
    return trained_model, create_small_df(
        spark, block_reports(outcomes), BLOCK_REPORT_SCHEMA
    )


def _run_in_tasks(
    data: TrainingSet,
    initial_model: Model,
    schedule: GuardedSchedule,
    params: TrainingParams,
    store: Store,
    scratch: Scratch,
) -> tuple[Model, dict[int, list[Outcome]]]:
    """Run one stage per stratum and one task per block, without collecting between strata."""
    accumulator = data.cells.sparkSession.sparkContext.accumulator(
        [], AddingAccumulatorParam([])
    )
    blocks = range(data.grid.num_blocks)
    packed_df = data.pack(initial_model)
    for n_completed, stratum in enumerate(schedule.strata):
        if n_completed and n_completed % STEPS_PER_SAVE == 0:
            packed_df = scratch.checkpoint("vectors", packed_df)
        task_fn = make_task_function(
            _train_block_task,
            params=params,
            stratum=stratum,
            first_update=schedule.first_update,
            window_size=schedule.window_size,
            next_blocks=(
                blocks if schedule.counts_on and stratum != schedule.strata[-1] else ()
            ),
            outcomes=accumulator,
        )
        packed_df = data.gather(packed_df, schedule.order, stratum).mapInArrow(
            task_fn, PACKED_SCHEMA
        )
    model = data.unpack(packed_df, initial_model).stored_by(store)
    # Deduplicate outcomes from retried tasks. Stages with no input run no tasks, so use defaults.
    outcomes = dict(accumulator.value)
    return model, {
        s: [Outcome(*outcomes.get((s, b), ())) for b in blocks] for s in schedule.strata
    }


def _train_block_task(
    batches: Iterator[pa.RecordBatch],
    params: TrainingParams,
    stratum: int,
    first_update: int,
    window_size: int,
    next_blocks: Sequence[int],
    outcomes: Accumulator,
) -> Iterator[pa.RecordBatch]:
    """Train one block and add its outcome to the accumulator.

    Yields the packed vectors, followed by an accepted-update count for each of ``next_blocks``.
    """
    block = TaskContext.get().partitionId()
    prior_counts = []

    def strip_count_rows() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_count_row = pc.equal(batch["side"], TALLY).fill_null(False)
            prior_counts.extend(map(int, batch["ids"].filter(is_count_row).to_pylist()))
            yield batch.filter(pc.invert(is_count_row))

    slab, cell_batches = Slab.read(strip_count_rows(), params.rank)
    chunks = coalesce_batches(cell_batches, BYTES_PER_PART)
    cell_chunks = [_downcast_cells(Cells.from_batch(chunk, slab)) for chunk in chunks]
    with np.errstate(over="ignore", invalid="ignore"):
        outcome = train_block_guarded(
            slab.vectors,
            cell_chunks,
            first_update + sum(prior_counts),
            params,
            window_size,
        )
    outcomes.add([((stratum, block), tuple(outcome))])
    yield from slab.packed()

    # Only block 0 forwards the counts from earlier strata, so they are not double-counted.
    encoded_count = b"%d" % (
        outcome.n_accepted + (sum(prior_counts) if block == 0 else 0)
    )
    rows = [
        {"side": TALLY, "lane": next_block, "ids": encoded_count}
        for next_block in next_blocks
    ]
    yield pa.RecordBatch.from_pylist(rows, PACKED)


def _downcast_cells(cells: Cells) -> Cells:
    """Copy the cells into compact dtypes, so the source Arrow batch can be freed."""
    degrees = cells.degrees.astype(np.min_scalar_type(cells.degrees.max(initial=0)))
    return Cells(cells.rows.astype(np.int32), degrees, cells.ratings.copy())
