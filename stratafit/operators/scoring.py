"""Predictions, loss and gradients of a fixed model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    row_number,
    sqrt,
    when,
    zeroifnull,
)

from stratafit.functions.blocks import BlockGrid
from stratafit.functions.randomness import uniform
from stratafit.functions.vectors import dot, squared_norm, build_vector
from stratafit.model import ITEMS, USERS, Model
from stratafit.operators.blocking import (
    BLOCK_KEYS,
    all_blocks,
    assign_blocks,
    vector_block,
)
from stratafit.operators.joins import lookup
from stratafit.operators.matrix import PAIR_KEY
from stratafit.operators.ordering import with_position
from stratafit.params import TrainingParams
from stratafit.session import dropping_shuffles


def with_vectors(
    pairs: DataFrame,
    model: Model,
    how: str = "inner",
    unique_on: Sequence[str] = PAIR_KEY,
) -> DataFrame:
    """Join the user vector ``w`` and the item vector ``h``. See ``lookup`` for the options."""
    tables = {"user_id": model.users, "item_id": model.items}
    return lookup(pairs, tables, how, unique_on, widths={"item_id": model.rank})


def filter_scorable(cells: DataFrame, model: Model) -> DataFrame:
    """Return the cells whose user and item both have a factor vector."""
    id_tables = {"user_id": model.users.drop("w"), "item_id": model.items.drop("h")}
    return lookup(cells, id_tables, "semi", PAIR_KEY, widths={"item_id": 0})


def predict(
    pairs: DataFrame, model: Model, how: str = "left", unique_on: Sequence[str] = ()
) -> DataFrame:
    """Add a ``prediction`` column with the dot product of the user and item vectors.

    Rows with a missing vector get a null prediction, or are dropped if ``how`` is ``inner``.
    """
    prediction = dot("w", "h", model.rank).alias("prediction")
    return with_vectors(pairs, model, how, unique_on).select(*pairs.columns, prediction)


def with_errors(
    cells: DataFrame,
    model: Model,
    how: str = "inner",
    unique_on: Sequence[str] = PAIR_KEY,
) -> DataFrame:
    """Add ``prediction`` and ``error`` (rating minus prediction) columns."""
    return predict(cells, model, how, unique_on).withColumn(
        "error", F.expr("rating - prediction")
    )


def sum_of_squares(expr: str) -> Column:
    """Aggregate a SQL expression into its sum of squares, or 0 for empty input."""
    return F.expr(f"zeroifnull(sum(({expr}) * ({expr})))")


def root_mean_square(expr: str) -> Column:
    """Aggregate a SQL expression into its root mean square, ignoring nulls."""
    return F.expr(f"sqrt(avg(({expr}) * ({expr})))")


def squared_error(cells: DataFrame, model: Model) -> float:
    """Return the sum of squared errors over the cells that the model can score."""
    with dropping_shuffles(cells.sparkSession):
        return with_errors(cells, model).agg(sum_of_squares("error")).first()[0]


def loss(cells: DataFrame, model: Model, reg: float) -> DataFrame:
    """Compute the loss as a single row ``(n_cells, n_unscored, sse, penalty, objective)``.

    The L2 penalty is ``reg`` times the summed squared norms of all vectors, including those
    without ratings.
    """
    norms = model.factors.agg(zeroifnull(F.sum(squared_norm("features", model.rank))))
    return (
        with_errors(cells, model, "left")
        .agg(
            count("error").alias("n_cells"),
            count_if(isnull("error")).alias("n_unscored"),
            sum_of_squares("error").alias("sse"),
        )
        .withColumn("penalty", reg * norms.scalar())
        .withColumn("objective", F.expr("sse + penalty"))
    )


def block_loss(
    cells: DataFrame, model: Model, grid: BlockGrid, reg: float
) -> DataFrame:
    """Compute ``n_cells``, ``sse``, ``penalty`` and ``objective`` for each block.

    A block's penalty covers all vectors in its user range and its item range. Block errors sum to
    the matrix total, but the penalties count each vector once per block in its grid row or column.
    """
    errors = (
        assign_blocks(with_errors(cells, model), grid)
        .groupBy(*BLOCK_KEYS)
        .agg(count("*").alias("n_cells"), sum_of_squares("error").alias("sse"))
    )
    norms = model.factors.groupBy("side", vector_block(grid)).agg(
        F.sum(squared_norm("features", model.rank))
    )
    user_norms = (
        norms.where(col("side") == USERS).drop("side").toDF("user_block", "user_norms")
    )
    item_norms = (
        norms.where(col("side") == ITEMS).drop("side").toDF("item_block", "item_norms")
    )
    return (
        all_blocks(cells.sparkSession, grid)
        .join(errors, BLOCK_KEYS, "left")
        .join(user_norms, "user_block", "left")
        .join(item_norms, "item_block", "left")
        .select(
            *BLOCK_KEYS,
            zeroifnull("n_cells").alias("n_cells"),
            zeroifnull("sse").alias("sse"),
            (reg * (zeroifnull("user_norms") + zeroifnull("item_norms"))).alias(
                "penalty"
            ),
        )
        .withColumn("objective", F.expr("sse + penalty"))
    )


def sampled_loss(
    cells: DataFrame, model: Model, fraction: float, seed: int
) -> DataFrame:
    """Estimate the SSE from a random sample of cells, as one row ``(n_sampled, sse_estimate)``.

    The sampling filter reads only the user-item key, so Spark applies it at the scan, before any
    shuffle.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    sample = cells.where(uniform(seed, "loss sample", *PAIR_KEY) < fraction)
    return with_errors(sample, model).agg(
        count("*").alias("n_sampled"),
        (sum_of_squares("error") / fraction).alias("sse_estimate"),
    )


def sgd_step(cells: DataFrame, model: Model, params: TrainingParams) -> DataFrame:
    """Compute one SGD update per cell: ``(user_id, item_id, step, error, w_new, h_new)``.

    ``cells`` must include the degrees ``n_u`` and ``n_i``, and the update count ``t`` that sets
    the step size. Updates are computed independently from fixed vectors; applying them
    sequentially is left to the trainers.
    """

    def update_vector(vector_col: str, other_col: str, degree_col: str) -> Column:
        direction = f"error * {other_col}[{{f}}] - {params.reg}D * {vector_col}[{{f}}] / {degree_col}"
        return build_vector(
            f"{vector_col}[{{f}}] + 2 * step * ({direction})", model.rank
        )

    error = col("rating") - dot("w", "h", model.rank)
    return (
        with_vectors(cells, model)
        .withColumns({"step": params.step_at(col("t")), "error": error})
        .withColumns(
            {
                "w_new": update_vector("w", "h", "n_u"),
                "h_new": update_vector("h", "w", "n_i"),
            }
        )
        .select(*PAIR_KEY, "step", "error", "w_new", "h_new")
    )


def objective_gradient(cells: DataFrame, model: Model, reg: float) -> DataFrame:
    """Compute the norm of the objective's gradient with respect to each factor vector.

    Returns ``(side, id, n_cells, gradient_norm, vector_norm)``. At a minimum every gradient is 0.
    """
    rank = model.rank
    error_terms = (
        with_vectors(cells, model)
        .withColumn("error", col("rating") - dot("w", "h", rank))
        .selectExpr(
            "error",
            f"stack(2, '{USERS}', user_id, h, '{ITEMS}', item_id, w) AS (side, id, other)",
        )
        .groupBy("side", "id")
        .agg(
            count("*").alias("n"),
            build_vector("sum(error * other[{f}])", rank).alias("pull"),
        )
    )
    gradient = build_vector(
        f"2 * ({reg}D * features[{{f}}] - zeroifnull(pull[{{f}}]))", rank
    )
    return (
        model.factors.join(error_terms, ["side", "id"], "left")
        .withColumn("gradient", gradient)
        .select(
            "side",
            "id",
            zeroifnull("n").alias("n_cells"),
            sqrt(squared_norm("gradient", rank)).alias("gradient_norm"),
            sqrt(squared_norm("features", rank)).alias("vector_norm"),
        )
    )


def predict_with_means(
    pairs: DataFrame, model: Model, ratings: DataFrame, unique_on: Sequence[str] = ()
) -> DataFrame:
    """Add ``prediction`` and the fallbacks ``item_mean`` (null if unrated) and ``global_mean``."""
    item_means = ratings.groupBy("item_id").agg(avg("rating").alias("item_mean"))
    global_mean = ratings.agg(avg("rating")).scalar()
    with_means = lookup(pairs, {"item_id": item_means}, "left", unique_on)
    return predict(with_means, model, "left", unique_on).withColumn(
        "global_mean", global_mean
    )


def rerank(
    requests: DataFrame,
    model: Model,
    ratings: DataFrame,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Rank the distinct candidates for each request and user by descending score.

    If a vector is missing, the score falls back to the item's mean rating, then to the global
    mean; ``basis`` records which was used. Ties are broken by ascending item id. Ranking uses a
    window function, or a distributed sort if any group has more than ``rows_per_task`` rows.
    """
    candidates = (
        requests.where("item_id > 0").select("request_id", *PAIR_KEY).distinct()
    )
    score_source = (
        when(isnotnull("prediction"), "model")
        .when(isnotnull("item_mean"), "item_mean")
        .otherwise("global_mean")
    )
    scored = predict_with_means(candidates, model, ratings, candidates.columns).select(
        "request_id",
        *PAIR_KEY,
        coalesce("prediction", "item_mean", "global_mean").alias("score"),
        score_source.alias("basis"),
    )
    group_cols = ["request_id", "user_id"]
    order_cols = [desc("score"), "item_id"]
    if (
        requests.groupBy(*group_cols)
        .count()
        .where(col("count") > rows_per_task)
        .isEmpty()
    ):
        request_window = Window.partitionBy(*group_cols).orderBy(*order_cols)
        return scored.withColumn("place", row_number().over(request_window))
    ranked = with_position(scored, "place", order_cols, group_cols)
    return ranked.withColumn("place", F.expr("int(place + 1)"))
