"""Alternating least squares (ALS) trainers that tolerate arbitrary key skew.

Gradient descent must apply each id's updates sequentially. ALS solves an id's vector from sums over
its cells, which are partially aggregated in each task, so a hot item adds no extra cost.

Ratings and vectors are quantized to binary fixed point. Their products then sum without rounding
error, so a given seed produces the same model regardless of aggregation order. Only sums of many
millions of terms exceed the available precision, and even then only the last digits can vary.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    concat,
    count_if,
    expr,
    lit,
    rint,
    stddev_pop,
)

from stratafit.errors import DivergenceError, InvalidInputError
from stratafit.functions.randomness import uniform_vector
from stratafit.functions.vectors import dot, build_vector
from stratafit.model import ID_COLUMN, ITEMS, USERS, Model, union_sides
from stratafit.operators.least_squares import OTHER_SIDE, gram_matrix, solve_vectors
from stratafit.operators.matrix import PAIR_KEY, is_valid_rating
from stratafit.operators.scoring import with_vectors
from stratafit.operators.user_parts import UserPartitions
from stratafit.sources.scratch import Scratch, materialize

# Quantization steps per unit. Implicit feedback needs finer steps, as its factors are much smaller.
GRID_STEPS, FINE_STEPS = 2**12, 2**18

# Takes a side, its grouping columns, the cells joined to their ``fixed`` vectors, and the full set
# of fixed vectors. Returns the solved vectors for that side.
Solver = Callable[[str, list[str], DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class AlternatingParams:
    """ALS hyperparameters, validated on construction.

    ``sweeps`` is the number of iterations, each solving for all users and then all items. ``reg``
    is the L2 regularization weight, for ratings scaled to a standard deviation of about 1.
    """

    rank: int = 4
    sweeps: int = 3
    reg: float = 2.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.sweeps < 1 or not self.reg > 0:
            raise ValueError(
                f"rank and sweeps must be at least 1 and reg above 0, got {self}"
            )


@dataclass(frozen=True)
class BiasedModel:
    """Predicts the sum of the global mean, user bias, item bias and factor dot product.

    In ``extended``, user vectors end in ``(bias, 1)`` and item vectors end in ``(1, bias)``.
    """

    extended: Model
    global_mean: float

    @property
    def rank(self) -> int:
        """Number of latent factors, excluding the two bias entries."""
        return self.extended.rank - 2

    def table(self) -> DataFrame:
        """Return the model as ``(side, id, features, bias, global_mean)`` rows."""
        return self.extended.factors.selectExpr(
            "side",
            "id",
            f"slice(features, 1, {self.rank}) AS features",
            f"features[if(side = '{USERS}', {self.rank}, {self.rank + 1})] AS bias",
        ).withColumn("global_mean", lit(self.global_mean))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Score the pairs that have vectors, adding ``prediction`` and its four component terms."""
        terms = {
            "global_mean": lit(self.global_mean),
            "user_bias": col("w")[self.rank],
            "item_bias": col("h")[self.rank + 1],
            "interaction": dot("w", "h", self.rank),
        }
        terms_df = with_vectors(pairs, self.extended).withColumns(terms).drop("w", "h")
        return terms_df.withColumn("prediction", expr(" + ".join(terms)))


def fit_least_squares(
    cells_df: DataFrame, params: AlternatingParams, nonnegative: bool = False
) -> Model:
    """Fit factors for all ids that have ratings, optionally with a nonnegativity constraint.

    Regularization shrinks each vector toward the constant vector that predicts the mean rating.
    Shrinking toward 0 would underpredict for the many users with few ratings.
    """
    rank = params.rank
    with Scratch(cells_df.sparkSession) as scratch:
        partitions, scale, mean = _prepare_cells_with_scale(cells_df, scratch)
        prior_magnitude = math.sqrt(abs(mean) / rank)
        priors = {USERS: math.copysign(prior_magnitude, mean), ITEMS: prior_magnitude}

        def solve(
            side: str, keys: list[str], joined_df: DataFrame, _: DataFrame
        ) -> DataFrame:
            joined_df = joined_df.withColumn("rating", _quantize(col("rating") / scale))
            options = {"prior": priors[side], "nonnegative": nonnegative}
            return solve_vectors(joined_df, keys, rank, params.reg, **options)

        item_init = build_vector(f"{prior_magnitude}D + draws[{{f}}] - 0.5D", rank)
        factors_df = _run_als(partitions, item_init, rank, solve, params, scratch)
        return _materialize_model(
            factors_df,
            build_vector(f"features[{{f}}] * {math.sqrt(scale)}D", rank),
            rank,
        )


def fit_with_biases(cells_df: DataFrame, params: AlternatingParams) -> BiasedModel:
    """Fit user and item biases along with the factors. Helps most for ids with few ratings."""
    rank = params.rank
    with Scratch(cells_df.sparkSession) as scratch:
        partitions, scale, mean = _prepare_cells_with_scale(cells_df, scratch)

        def solve(
            side: str, keys: list[str], joined_df: DataFrame, _: DataFrame
        ) -> DataFrame:
            """Solve one side. During training, the last entry of every vector is its bias."""
            residual = _quantize(col("rating") / scale - mean) - col("fixed")[rank]
            fixed = array_append(F.slice("fixed", 1, rank), 1.0)
            joined_df = joined_df.withColumns({"rating": residual, "fixed": fixed})
            return solve_vectors(joined_df, keys, rank + 1, params.reg)

        item_init = array_append(build_vector("(draws[{f}] - 0.5D) / 2", rank), 0.0)
        factors_df = _run_als(partitions, item_init, rank + 1, solve, params, scratch)
        bias = f"features[{rank}] * {scale}D"
        bias_entries = expr(
            f"if(side = '{USERS}', array({bias}, 1D), array(1D, {bias}))"
        )
        extended = concat(
            build_vector(f"features[{{f}}] * {math.sqrt(scale)}D", rank), bias_entries
        )
        return BiasedModel(
            _materialize_model(factors_df, extended, rank + 2), mean * scale
        )


def fit_implicit(
    pairs: DataFrame, params: AlternatingParams, weight: float = 10.0
) -> Model:
    """Fit an implicit-feedback model on distinct user-item pairs.

    Observed pairs have preference 1 and confidence ``weight``; all others have preference 0. One
    shared Gram matrix of the fixed side accounts for all possible pairs, so the cost is linear in
    the number of observed pairs (Hu, Koren and Volinsky, "Collaborative filtering for implicit
    feedback datasets", ICDM 2008).
    """
    if not weight > 1:
        raise ValueError(f"weight must be above 1, got {weight}")
    rank, alpha = params.rank, weight - 1

    def solve(
        side: str, keys: list[str], joined_df: DataFrame, fixed_df: DataFrame
    ) -> DataFrame:
        gram = gram_matrix(fixed_df, "fixed", rank) / alpha
        solved_df = solve_vectors(
            joined_df, keys, rank, params.reg / alpha, shared_gram=gram
        )
        scaled_features = build_vector(f"features[{{f}}] * {weight / alpha}D", rank)
        return solved_df.withColumn("features", scaled_features)

    with Scratch(pairs.sparkSession) as scratch:
        partitions, _, _ = _prepare_cells(pairs.withColumn("rating", lit(1.0)), scratch)
        factors_df = _run_als(
            partitions, col("draws"), rank, solve, params, scratch, FINE_STEPS
        )
        return _materialize_model(factors_df, col("features"), rank)


def _prepare_cells(
    cells_df: DataFrame, scratch: Scratch
) -> tuple[UserPartitions, float, float]:
    """Partition and validate the cells; return them with the rating mean and standard deviation."""
    partitions = UserPartitions(cells_df.select(*PAIR_KEY, "rating"), scratch)
    mean, stddev, n_invalid = partitions.rows.agg(
        avg("rating"), stddev_pop("rating"), count_if(~is_valid_rating())
    ).first()
    if n_invalid:
        raise InvalidInputError(
            f"{n_invalid} cells have a bad id or value; see valid_ratings"
        )
    if mean is None:
        raise InvalidInputError("there are no valid ratings to train on")
    if not math.isfinite(stddev):
        raise DivergenceError("the ratings are too large to square")
    # The last digits of a parallel sum are nondeterministic; round to keep the model reproducible.
    return partitions, float(f"{mean:.12g}"), float(f"{stddev:.6g}")


def _prepare_cells_with_scale(
    cells_df: DataFrame, scratch: Scratch
) -> tuple[UserPartitions, float, float]:
    """Return the partitioned cells, a power-of-4 scale factor and the scaled mean rating."""
    partitions, mean, stddev = _prepare_cells(cells_df, scratch)
    scale = 4.0 ** round(math.log(max(stddev, abs(mean) / 100) or 1, 4))
    return partitions, scale, mean / scale


def _run_als(
    partitions: UserPartitions,
    item_init: Column,
    vector_size: int,
    solve: Solver,
    params: AlternatingParams,
    scratch: Scratch,
    grid_steps: int = GRID_STEPS,
) -> DataFrame:
    """Run the ALS iterations and return ``(side, id, features)``.

    ``item_init`` computes the initial item vectors from the uniform random ``draws`` column.
    """
    quantized = build_vector(
        f"rint(features[{{f}}] * {grid_steps}) / {grid_steps}", vector_size
    )
    draws = uniform_vector(params.rank, params.seed, "start", "item_id")
    items_df = partitions.rows.select("item_id").distinct().withColumn("draws", draws)
    items_df = items_df.select("item_id", item_init.alias("features")).withColumn(
        "features", quantized
    )
    vectors = {ITEMS: scratch.advance(ITEMS, items_df)}
    for iteration, side in itertools.product(
        range(1, params.sweeps + 1), [USERS, ITEMS]
    ):
        join_key = ID_COLUMN[OTHER_SIDE[side]]
        fixed_df = vectors[OTHER_SIDE[side]].select(join_key, quantized.alias("fixed"))
        solved_df = solve(
            side,
            partitions.group(ID_COLUMN[side]),
            partitions.joined(join_key, fixed_df, vector_size),
            fixed_df,
        )
        if iteration < params.sweeps:
            # Intermediate vectors are always quantized on read, so quantize before writing too:
            # Parquet compresses low-cardinality values much better.
            solved_df = solved_df.withColumn("features", quantized)
        vectors[side] = scratch.advance(
            side, solved_df.select(ID_COLUMN[side], "features")
        )
    return union_sides(vectors[USERS], vectors[ITEMS])


def _quantize(value: Column) -> Column:
    return rint(value * GRID_STEPS) / GRID_STEPS


def _materialize_model(factors_df: DataFrame, features: Column, rank: int) -> Model:
    return Model(
        materialize(factors_df.withColumn("features", features)), rank
    ).require_finite()
