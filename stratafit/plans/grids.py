"""Inspect and tune how the rating history is partitioned into blocks and strata."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stratafit.operators import blocking
from stratafit.operators.blocking import BLOCK_KEYS
from stratafit.operators.matrix import PAIR_KEY
from stratafit.plans.inputs import (
    NEW_MODEL_PARAMS,
    WITH_INPUTS_SQL,
    Inputs,
    resolve_output_dir,
)
from stratafit.sources.tables import write_table

BLOCK_COUNTS = (2, 4, 7, 16, 32, 64)
N_BALANCED_BLOCKS = 16


def assign_blocks_and_strata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each cell to its block and stratum. Writes ``cells``, partitioned by stratum."""
    inputs = Inputs(spark, data_dir)
    grid = inputs.grid()
    blocked = blocking.assign_blocks(inputs.cells().drop("n_ratings"), grid)
    stratified = blocking.assign_strata(blocked, grid).hint("rebalance", "stratum")
    return write_table(
        stratified, f"{resolve_output_dir(spark, output_dir)}/cells", ["stratum"]
    )


STRATIFIED_CELLS_SQL = f"""{WITH_INPUTS_SQL}
SELECT user_id, item_id, rating, user_block, item_block, user_offset, item_offset,
       (user_block - item_block + 7) % 7 AS stratum
FROM blocked
"""


def block_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every block with its shape and cell count, including empty blocks."""
    inputs = Inputs(spark, data_dir)
    grid = inputs.grid()
    return blocking.summarize_blocks(blocking.assign_blocks(inputs.pairs(), grid), grid)


BLOCK_GRID_SQL = f"""{WITH_INPUTS_SQL}
SELECT user_block, item_block,
       (SELECT count(*) FROM user_axis a WHERE a.user_block = b.user_block) AS n_rows,
       (SELECT count(*) FROM item_axis a WHERE a.item_block = b.item_block) AS n_cols,
       (SELECT count(*) FROM blocked c
        WHERE c.user_block = b.user_block AND c.item_block = b.item_block) AS n_cells
FROM all_blocks b
"""


def cell_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-block and global user and item degrees that divide each cell's L2 weight."""
    inputs = Inputs(spark, data_dir)
    blocked = blocking.assign_blocks(inputs.pairs(), inputs.grid())
    with_degrees = blocking.with_block_and_global_degrees(blocked)
    return with_degrees.select(*PAIR_KEY, "n_u", "n_i", "n_u_global", "n_i_global")


CELL_DEGREES_SQL = f"""{WITH_INPUTS_SQL}
SELECT user_id, item_id,
       count(*) OVER (PARTITION BY user_id, item_block) AS n_u,
       count(*) OVER (PARTITION BY item_id, user_block) AS n_i,
       count(*) OVER (PARTITION BY user_id) AS n_u_global,
       count(*) OVER (PARTITION BY item_id) AS n_i_global
FROM blocked
"""


def visit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeded order in which training processes the strata and each block's cells."""
    inputs = Inputs(spark, data_dir)
    grid = inputs.grid()
    stratified = blocking.assign_strata(
        blocking.assign_blocks(inputs.pairs(), grid), grid
    )
    key_cols = [*PAIR_KEY, *BLOCK_KEYS, "stratum"]
    schedule = blocking.build_training_schedule(
        stratified.select(*key_cols),
        grid,
        NEW_MODEL_PARAMS.epochs,
        NEW_MODEL_PARAMS.seed,
    )
    return schedule.select("epoch", *key_cols, "stratum_pos", "cell_pos")


def block_count_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate block counts by maximum block size and achievable parallel speedup."""
    inputs = Inputs(spark, data_dir)
    grid = inputs.grid()
    grids = [replace(grid, num_blocks=count) for count in BLOCK_COUNTS]
    return blocking.compare_grids(inputs.pairs(), grids)


GRID_COMPARISON_SQL = f"""{WITH_INPUTS_SQL},
counts AS (SELECT unnest({list(BLOCK_COUNTS)}) AS d),
axes AS (
    SELECT d, side, id, ntile(d) OVER (PARTITION BY d, side ORDER BY id) AS block
    FROM (SELECT side, id, unnest({list(BLOCK_COUNTS)}) AS d FROM positions)
),
by_user AS MATERIALIZED (
    SELECT d, block AS user_block, item_id AS id FROM cells JOIN axes ON side = 'W' AND id = user_id
),
blocks AS (
    SELECT d, user_block, (user_block - block + d) % d AS stratum, count(*) AS n
    FROM by_user JOIN axes USING (d, id) WHERE side = 'H' GROUP BY ALL
),
strata AS (
    SELECT d, stratum, count(*) AS used, max(n) AS most, sum(n) AS n FROM blocks GROUP BY ALL
)
SELECT d AS num_blocks, (d * d - coalesce(sum(used), 0))::BIGINT AS n_empty_blocks,
       coalesce(max(most), 0) AS max_block_cells, coalesce(sum(most), 0)::BIGINT AS critical_cells,
       sum(n) / sum(most) AS speedup
FROM counts LEFT JOIN strata USING (d) GROUP BY d
"""


def balanced_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute block boundaries that balance cell counts to reduce stragglers from popular items."""
    return blocking.compute_balanced_blocks(
        Inputs(spark, data_dir).pairs(), N_BALANCED_BLOCKS
    )


BALANCED_BLOCKS_SQL = f"""{WITH_INPUTS_SQL},
placed AS (
    SELECT side, id,
           {N_BALANCED_BLOCKS} * (rank() OVER (PARTITION BY side ORDER BY id) - 1)
               // count(*) OVER (PARTITION BY side) AS block
    FROM cell_ends
)
SELECT side, block::INT AS block, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT id) AS n_ids, count(*) AS n_cells
FROM placed GROUP BY ALL
"""
