"""Exact least-squares fits of one side of a model while the other stays fixed.

An id's optimal vector depends only on sums over its cells. Spark partially aggregates those before
the shuffle, so an item with a third of all ratings costs no more than any other, and only the small
linear systems are solved in Python.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from stratafit.functions.arrow import to_lists, to_matrix, to_symmetric
from stratafit.functions.vectors import (
    squared_norm,
    sum_of_outer_products,
    build_vector,
    zero_vector,
)
from stratafit.model import ID_COLUMN, ITEMS, USERS, Model, union_sides
from stratafit.operators.joins import lookup
from stratafit.operators.matrix import PAIR_KEY, rebalance_by_user, materialize_by_user
from stratafit.operators.scoring import filter_scorable, squared_error, with_vectors
from stratafit.session import create_small_df
from stratafit.sources.scratch import Scratch, materialize

OTHER_SIDE = {USERS: ITEMS, ITEMS: USERS}
COORDINATE_SWEEPS = 30


def solve_vectors(
    observations: DataFrame,
    keys: list[str],
    rank: int,
    reg: float,
    *,
    prior: float = 0.0,
    shared_gram: np.ndarray | float = 0.0,
    nonnegative: bool = False,
) -> DataFrame:
    """Fit a ridge regression per key: ``features`` x minimizes squared error plus ``reg * |x|^2``.

    Each observation's ``rating`` is predicted by the dot product of x and its ``fixed`` vector.
    The result also includes ``sse``, the residual sum of squares.

    Args:
        prior: Shrink the entries of x toward this value instead of 0.
        shared_gram: A matrix G that adds the penalty ``x' G x`` for every key.
        nonnegative: Whether to constrain x to be nonnegative.
    """
    if not reg > 0:
        raise ValueError(
            f"reg must be above 0 for the solution to be unique, got {reg}"
        )
    sums = observations.groupBy(*keys).agg(
        sum_of_outer_products("fixed", rank).alias("products"),
        build_vector("sum(rating * fixed[{f}])", rank).alias("moments"),
        expr("sum(rating * rating)").alias("energy"),
    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = to_symmetric(batch["products"], rank)
            moments = to_matrix(batch["moments"], rank)
            systems = grams + shared_gram + reg * np.eye(rank)
            targets = moments + reg * prior
            x = np.linalg.solve(systems, targets[:, :, None])[:, :, 0]
            if nonnegative:
                x = _solve_nonnegative(systems, targets, x)
            sse_reduction = np.vecdot(x, 2 * moments - np.vecdot(grams, x[:, None]))
            sse = np.maximum(batch["energy"].to_numpy() - sse_reduction, 0.0)
            solved = batch.select(keys).append_column("features", to_lists(x))
            yield solved.append_column("sse", pa.array(sse))

    key_schema = sums.select(*keys).schema.toNullable()
    return sums.mapInArrow(
        solve, f"{key_schema.toDDL()}, features array<double>, sse double"
    )


def gram_matrix(vectors: DataFrame, column: str, rank: int) -> np.ndarray:
    """Compute the Gram matrix (sum of outer products) of a vector column."""
    (sums,) = vectors.agg(sum_of_outer_products(column, rank)).first()
    return to_symmetric(pa.array([[value or 0.0 for value in sums]]), rank)[0]


def fold_in(cells: DataFrame, model: Model, reg: float) -> Model:
    """Fit vectors for new users and items that share a cell with an id already in the model."""
    is_new_user = isnull("w")
    observations = (
        with_vectors(cells, model, "left")
        .where(is_new_user != isnull("h"))
        .select(
            when(is_new_user, USERS).otherwise(ITEMS).alias("side"),
            when(is_new_user, col("user_id")).otherwise(col("item_id")).alias("id"),
            coalesce("h", "w").alias("fixed"),
            "rating",
        )
    )
    solved = solve_vectors(observations, ["side", "id"], model.rank, reg)
    return Model(solved.drop("sse"), model.rank)


def alternating_refit(
    cells: DataFrame, model: Model, reg: float, half_steps: int
) -> tuple[Model, DataFrame]:
    """Refit the model with exact alternating least squares (ALS), starting with the users.

    Cells missing a vector are excluded, and vectors with no cells are set to zero. The loss history
    is ``(half_step, sse, penalty, objective)``, with the input model at step 0.
    """
    spark, rank = cells.sparkSession, model.rank
    norm_sum = zeroifnull(F.sum(squared_norm("features", rank)))
    with Scratch(spark) as scratch:
        scorable = scratch.save(
            filter_scorable(cells.select(*PAIR_KEY, "rating"), model)
        )
        scorable = materialize_by_user(scorable, scratch)
        vectors = {side: model.side(side) for side in ID_COLUMN}
        norms = dict(model.factors.groupBy("side").agg(norm_sum).collect())
        losses = [(squared_error(scorable, model), reg * sum(norms.values()))]
        for half_step in range(half_steps):
            side = ITEMS if half_step % 2 else USERS
            fixed = vectors[OTHER_SIDE[side]].toDF(ID_COLUMN[OTHER_SIDE[side]], "fixed")
            observations = lookup(
                scorable, {fixed.columns[0]: fixed}, widths={"item_id": rank}
            )
            solved = solve_vectors(observations, [ID_COLUMN[side]], rank, reg)
            solved = scratch.advance(side, solved)
            sse, norms[side] = solved.agg(zeroifnull(F.sum("sse")), norm_sum).first()
            vectors[side] = solved.drop("sse")
            losses.append((sse, reg * sum(norms.values())))
        refit = model.factors.select("side", "id").join(
            union_sides(vectors[USERS], vectors[ITEMS]), ["side", "id"], "left"
        )
        refit = materialize(
            refit.withColumn("features", coalesce("features", zero_vector(rank)))
        )
    history = create_small_df(
        spark,
        [
            (step, sse, penalty, sse + penalty)
            for step, (sse, penalty) in enumerate(losses)
        ],
        "half_step int, sse double, penalty double, objective double",
    )
    return Model(refit, rank), history


def bias_baseline(cells: DataFrame, sweeps: int, damping: float) -> DataFrame:
    """Fit a bias-only baseline to compare factor models against.

    Returns ``(side, id, n_cells, bias, global_mean)``. Each sweep fits the item biases and then the
    user biases. ``damping`` acts as that many extra cells at the mean, which shrinks the biases of
    ids with few ratings toward 0.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, got {sweeps}")
    with Scratch(cells.sparkSession) as scratch:
        stored_cells = scratch.save(rebalance_by_user(cells))
        global_mean = lit(stored_cells.agg(avg("rating")).first()[0]).cast("double")

        def fit_biases(side: str, fixed_biases: DataFrame | None) -> DataFrame:
            df = stored_cells
            residual = col("rating") - global_mean
            if fixed_biases is not None:
                df = lookup(
                    stored_cells,
                    {fixed_biases.columns[0]: fixed_biases.drop("n_cells")},
                )
                residual -= col("bias")
            biases = df.groupBy(ID_COLUMN[side]).agg(
                count("*").alias("n_cells"),
                (F.sum(residual) / (count("*") + damping)).alias("bias"),
            )
            return scratch.advance(side, biases)

        users = None
        for _ in range(sweeps):
            items = fit_biases(ITEMS, users)
            users = fit_biases(USERS, items)
        return materialize(union_sides(users, items)).withColumn(
            "global_mean", global_mean
        )


def _solve_nonnegative(
    systems: np.ndarray, targets: np.ndarray, x0: np.ndarray
) -> np.ndarray:
    """Run batched coordinate descent from the unconstrained solutions ``x0``, clipped at zero."""
    x = np.maximum(x0, 0.0)
    for f in list(range(x.shape[1])) * COORDINATE_SWEEPS:
        step = (targets[:, f] - (systems[:, f] * x).sum(axis=1)) / systems[:, f, f]
        x[:, f] = np.maximum(x[:, f] + step, 0.0)
    return x
