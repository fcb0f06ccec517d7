"""Partition the rating matrix into blocks and strata, and measure the training load balance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from stratafit.functions.blocks import BlockGrid
from stratafit.functions.randomness import cell_sort_key, stratum_order
from stratafit.model import ITEMS, USERS
from stratafit.operators.joins import lookup
from stratafit.operators.matrix import PAIR_KEY, id_counts, matrix_shape
from stratafit.operators.ordering import with_position, with_running_total
from stratafit.sources.scratch import Store

BLOCK_KEYS = ["user_block", "item_block"]

# Grouping keys for the user degree and the item degree, by scope.
DEGREE_KEYS = {
    "block": (("user_id", "item_block"), ("item_id", "user_block")),
    "global": (("user_id",), ("item_id",)),
}


def infer_grid(ratings: DataFrame, num_blocks: int) -> BlockGrid:
    """Return the smallest grid that covers all user and item ids in the ratings."""
    shape = matrix_shape(ratings).first()
    return BlockGrid(shape.max_user_id or 0, shape.max_item_id or 0, num_blocks)


def assign_blocks(cells: DataFrame, grid: BlockGrid) -> DataFrame:
    """Add each cell's user and item block, and its offsets from the blocks' first ids."""
    blocks = {
        "user_block": grid.users.block_of("user_id"),
        "item_block": grid.items.block_of("item_id"),
    }
    offsets = {
        "user_offset": col("user_id") - grid.users.first_id("user_block"),
        "item_offset": col("item_id") - grid.items.first_id("item_block"),
    }
    return cells.withColumns(blocks).withColumns(offsets)


def assign_strata(blocked_cells: DataFrame, grid: BlockGrid) -> DataFrame:
    """Add the ``stratum`` column. Blocks in the same stratum have disjoint users and items."""
    return blocked_cells.withColumn("stratum", grid.stratum())


def vector_block(grid: BlockGrid) -> Column:
    """Return the user or item block of a ``(side, id)`` row, or null if the id exceeds the grid."""
    is_user = expr(f"side = '{USERS}' AND id <= {grid.max_user_id}")
    is_item = expr(f"side = '{ITEMS}' AND id <= {grid.max_item_id}")
    return when(is_user, grid.users.block_of("id")).when(
        is_item, grid.items.block_of("id")
    )


def all_blocks(spark: SparkSession, grid: BlockGrid) -> DataFrame:
    """Return one ``(user_block, item_block)`` row per block, including empty blocks."""
    d = grid.num_blocks
    return spark.range(d * d).selectExpr(
        f"int(id div {d}) AS user_block", f"int(id % {d}) AS item_block"
    )


def summarize_blocks(blocked_cells: DataFrame, grid: BlockGrid) -> DataFrame:
    """Return each block's shape (``n_rows``, ``n_cols``) and cell count (``n_cells``)."""
    counts = blocked_cells.groupBy(*BLOCK_KEYS).count()
    return (
        all_blocks(blocked_cells.sparkSession, grid)
        .join(counts, BLOCK_KEYS, "left")
        .select(
            *BLOCK_KEYS,
            grid.users.length("user_block").alias("n_rows"),
            grid.items.length("item_block").alias("n_cols"),
            zeroifnull("count").alias("n_cells"),
        )
    )


def degree_tables(
    blocked_cells: DataFrame, scope: str
) -> dict[tuple[str, ...], DataFrame]:
    """Return per-user and per-item cell counts, keyed by their join keys for ``lookup``."""
    return {
        keys: blocked_cells.groupBy(*keys).agg(count("*").alias(degree_col))
        for keys, degree_col in zip(DEGREE_KEYS[scope], ("n_u", "n_i"), strict=True)
    }


def with_degrees(
    blocked_cells: DataFrame, scope: str = "block", store: Store | None = None
) -> DataFrame:
    """Add ``n_u`` and ``n_i``, the user and item degrees used to split the L2 penalty across cells.

    Degrees are counted within the cell's block, or over the matrix if ``scope`` is ``global``.
    Pass a ``store`` to materialize them and avoid recomputation when the result is probed or read.
    """
    tables = degree_tables(blocked_cells, scope)
    if store:
        tables = {
            keys: store(table.sortWithinPartitions(*keys))
            for keys, table in tables.items()
        }
    return lookup(blocked_cells, tables, unique_on=PAIR_KEY, widths={("item_id",): 1})


def with_block_and_global_degrees(blocked_cells: DataFrame) -> DataFrame:
    """Add block degrees as in ``with_degrees``, plus ``n_u_global`` and ``n_i_global``.

    An id's global degree is the sum of at most one row per block, so each side needs only one join.
    """
    tables = {}
    for keys, table in degree_tables(blocked_cells, "block").items():
        degree_col = table.columns[-1]
        global_degree = F.sum(degree_col).over(Window.partitionBy(keys[0]))
        tables[keys] = table.withColumn(f"{degree_col}_global", global_degree)
    return lookup(blocked_cells, tables, unique_on=PAIR_KEY)


def build_training_schedule(
    stratified_cells: DataFrame, grid: BlockGrid, epochs: int, seed: int
) -> DataFrame:
    """Build the training schedule, with one row per ``epoch`` and cell.

    ``stratum_pos`` orders strata within an epoch and ``cell_pos`` orders cells within a block.
    """
    epoch_structs = []
    for epoch in range(epochs):
        order = stratum_order(grid.num_blocks, seed, epoch)
        positions = sorted(range(grid.num_blocks), key=order.__getitem__)
        epoch_structs.append(
            struct(
                lit(epoch).alias("epoch"),
                get(lit(positions), "stratum").alias("stratum_pos"),
                cell_sort_key(seed, epoch).alias("turn"),
            )
        )
    epoch_cells = stratified_cells.select("*", inline(array(*epoch_structs)))
    return with_position(
        epoch_cells, "cell_pos", ["turn", *PAIR_KEY], ["epoch", *BLOCK_KEYS]
    ).drop("turn")


def compare_grids(cells: DataFrame, grids: Sequence[BlockGrid]) -> DataFrame:
    """Return one row per grid with its theoretical parallel speedup.

    A stratum's runtime is determined by its largest block, and an epoch's by the sum of those block
    sizes, ``critical_cells``. All grids are evaluated in a single pass over the cells.
    """
    block_assignments = [
        struct(
            lit(grid.num_blocks).alias("num_blocks"),
            grid.users.block_of("user_id").alias("user_block"),
            grid.items.block_of("item_id").alias("item_block"),
        )
        for grid in grids
    ]
    stratum_stats = (
        cells.select(inline(array(*block_assignments)))
        .groupBy("num_blocks", *BLOCK_KEYS)
        .count()
        .groupBy("num_blocks", expr("pmod(user_block - item_block, num_blocks)"))
        .agg(
            count("*").alias("used"),
            F.max("count").alias("most"),
            F.sum("count").alias("n"),
        )
    )
    grid_sizes = cells.sparkSession.range(1).select(
        explode(lit([grid.num_blocks for grid in grids])).alias("num_blocks")
    )
    return (
        grid_sizes.join(stratum_stats, "num_blocks", "left")
        .fillna(0)
        .groupBy("num_blocks")
        .agg(
            expr("bigint(num_blocks) * num_blocks - sum(used)").alias("n_empty_blocks"),
            F.max("most").alias("max_block_cells"),
            F.sum("most").alias("critical_cells"),
            try_divide(F.sum("n"), F.sum("most")).alias("speedup"),
        )
    )


def compute_balanced_blocks(cells: DataFrame, num_blocks: int) -> DataFrame:
    """Partition each side into id ranges balanced by cell count rather than id count.

    An id is never split across blocks, so a heavily skewed id leaves some block numbers unused.
    """
    degrees = with_running_total(
        id_counts(cells, "n_cells"), "before", "n_cells", ["id"], ["side"]
    )
    total_cells = degrees.where(col("side") == USERS).agg(F.sum("n_cells")).scalar()
    return (
        degrees.withColumn("total", total_cells)
        .groupBy("side", expr(f"int({num_blocks} * before div total)").alias("block"))
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("n_ids"),
            F.sum("n_cells").alias("n_cells"),
        )
    )
