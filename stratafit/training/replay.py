"""Precompute and replay blocks whose cells are processed in the same order in every epoch.

A block's *replay script* contains its vector ids and their degrees, followed by its ordered cells,
each with the row indices of its two vectors. Scripts are built once and stored as compressed
chunks. Training a stratum then requires no joins, counts, sorts or lookups of cells, and each
Python worker holds only one copy of its vectors.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when

from stratafit.functions.blocks import BlockGrid
from stratafit.model import USERS
from stratafit.operators.blocking import assign_blocks
from stratafit.operators.matrix import PAIR_KEY
from stratafit.params import TrainingParams
from stratafit.session import make_task_function
from stratafit.training.descent import Cells, descend
from stratafit.training.layout import PACKED_SCHEMA, BlockSize, CellOrder, TrainingSet
from stratafit.training.runs import compressed, expanded
from stratafit.training.slabs import Slab

# Sections of a task's input, in read order.
IDS, VECTORS, CELLS = range(3)
IDS_PER_CHUNK = 1 << 17
# ``BlockSize`` budgets memory for this many copies of the vectors; a replay needs only one.
WORKING_COPIES = 4
LANE_PARTITION_COLUMNS = ["side", "lane"]
# Prevent Spark from running a union of single-partition DataFrames as a single task.
NO_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": False}
_CHUNKS_SCHEMA = "block bigint, section bigint, position bigint, piece binary"


def can_replay(max_size: BlockSize) -> bool:
    """Return whether one copy of the largest block's vectors fits in a single task."""
    return max_size._replace(
        n_values=max_size.n_values // WORKING_COPIES
    ).vectors_fit_one_task


def build_replay_scripts(
    cells: DataFrame, packed: DataFrame, grid: BlockGrid, order: CellOrder
) -> DataFrame:
    """Build each block's replay script as ``(lane, section, position, piece, stratum)`` rows.

    Cells with a missing user or item vector are dropped.
    """
    d = grid.num_blocks
    block_expr = (
        f"if(side = '{USERS}', lane * {d} + other, other * {d} + lane) AS block"
    )
    ids = packed.selectExpr(
        "side", "lane", "ids", f"explode(sequence(0, {d - 1})) AS other"
    )
    cells_with_block = assign_blocks(cells, grid).select(
        *cells.columns, expr(f"user_block * {d} + item_block AS block")
    )
    return (
        ids.selectExpr("side", "ids", block_expr)
        .unionByName(cells_with_block, allowMissingColumns=True)
        .repartitionById(d * d, "block")
        .sortWithinPartitions(when(isnull("side"), order[0]), *order[1:])
        .select("block", "side", "ids", *PAIR_KEY, "rating")
        .mapInArrow(make_task_function(_encode_replay_script), _CHUNKS_SCHEMA)
        .withColumn("lane", expr(f"int(block div {d})"))
        .withColumn("stratum", expr(f"int(pmod(lane - block, {d}))"))
        .select("lane", "section", "position", "piece", "stratum")
    )


def replay_stratum(
    data: TrainingSet,
    packed: DataFrame,
    stratum: int,
    first_update: int,
    params: TrainingParams,
) -> DataFrame:
    """Replay one stratum and return the updated packed vectors.

    ``data.cells`` must come from ``build_replay_scripts``. If ``packed`` is stored partitioned by
    ``LANE_PARTITION_COLUMNS``, each task reads only its own files and no shuffle is needed.
    Evaluate the result with ``NO_UNION_PARTITIONING_CONF`` applied.
    """
    kernel = make_task_function(_replay_block, params=params, first_update=first_update)
    rows = packed.withColumn("section", lit(VECTORS)).unionByName(
        data.cells.where(col("stratum") == stratum), allowMissingColumns=True
    )
    lane_results = (
        rows.where(data.task_of(stratum, 0) == lane)
        .coalesce(1)
        .sortWithinPartitions("section", "position")
        .select("section", "piece", *PACKED_SCHEMA.names)
        .mapInArrow(kernel, PACKED_SCHEMA)
        for lane in range(data.grid.num_blocks)
    )
    return reduce(DataFrame.union, lane_results)


def _encode_replay_script(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode one block's packed ids, followed by its ordered cells, as compressed chunks."""
    block, keys, batches = None, [], filter(len, batches)
    for batch in batches:
        block, n_packed = (
            batch["block"][0].as_py(),
            len(batch) - batch["side"].null_count,
        )
        keys += map(
            _signed_ids, batch.select(["side", "ids"]).slice(0, n_packed).to_pylist()
        )
        if n_packed < len(batch):
            batches = itertools.chain([batch.slice(n_packed)], batches)
            break
    if not keys:
        return
    keys = np.sort(np.concatenate(keys))
    positions = itertools.count()
    degrees = np.zeros_like(keys)

    def encode_chunk(section: int, *columns: np.ndarray) -> pa.RecordBatch:
        values = [block, section, next(positions), compressed(np.stack(columns))]
        return pa.record_batch(
            [[x] for x in values], ["block", "section", "position", "piece"]
        )

    for batch in batches:
        cell_keys = np.stack(
            [batch["user_id"].to_numpy(), -batch["item_id"].to_numpy()]
        )
        rows = np.searchsorted(keys, cell_keys).clip(max=len(keys) - 1)
        has_vectors = (keys[rows] == cell_keys).all(axis=0)
        if has_vectors.any():
            rows = rows[:, has_vectors]
            ratings = batch["rating"].to_numpy().astype(np.float64)
            np.add.at(degrees, rows.ravel(), 1)
            yield encode_chunk(CELLS, *rows, ratings[has_vectors].view(np.int64))
    for offset in range(0, len(keys), IDS_PER_CHUNK):
        chunk_slice = slice(offset, offset + IDS_PER_CHUNK)
        yield encode_chunk(IDS, keys[chunk_slice], degrees[chunk_slice])


def _replay_block(
    batches: Iterator[pa.RecordBatch], params: TrainingParams, first_update: int
) -> Iterator[pa.RecordBatch]:
    """Apply each cell's update and yield all of the block's vectors, including unchanged ones."""
    records = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    slab, degrees, t = None, None, first_update
    for section, group in itertools.groupby(
        records, key=lambda record: record["section"]
    ):
        if section == IDS:
            keys, degrees = np.hstack(
                [expanded(record["piece"], 2) for record in group]
            )
            slab = Slab({}, keys, np.empty((len(keys), params.rank)))
        elif section == VECTORS:
            for record in group:
                slab.lanes[record["side"]] = record["lane"]
                rows = np.searchsorted(slab.keys, _signed_ids(record))
                slab.vectors[rows] = np.frombuffer(record["vectors"]).reshape(
                    -1, params.rank
                )
        else:
            for chunk in (expanded(record["piece"], 3) for record in group):
                rows = np.ascontiguousarray(chunk[:2].T)
                cells = Cells(rows, degrees[rows], chunk[2].view(np.float64))
                with np.errstate(over="ignore", invalid="ignore"):
                    descend(slab.vectors, cells, t + np.arange(len(rows)), params)
                t += len(rows)
    if slab:
        yield from slab.packed()


def _signed_ids(packed: dict) -> np.ndarray:
    ids = np.frombuffer(packed["ids"], np.int64)
    return ids if packed["side"] == USERS else -ids
