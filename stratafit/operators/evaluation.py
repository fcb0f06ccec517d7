"""Model evaluation: vector validation, error analysis and metrics on held-out ratings."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    element_at,
    expr,
    isnull,
    lit,
    percentile_approx,
    size,
    try_divide,
    when,
    zeroifnull,
)

from stratafit.functions.vectors import is_finite_vector
from stratafit.model import Model
from stratafit.operators.joins import lookup
from stratafit.operators.matrix import PAIR_KEY, id_counts, rated_pairs, user_counts
from stratafit.operators.ordering import top_per_group
from stratafit.operators.scoring import (
    predict,
    predict_with_means,
    root_mean_square,
    sum_of_squares,
    with_errors,
)
from stratafit.sources.scratch import Scratch, materialize

# Accuracy for percentile_approx. The rank error is at most 1 / accuracy of an item's cell count.
QUANTILE_ACCURACY = 1000


def audit_vectors(factors: DataFrame, ratings: DataFrame, rank: int) -> DataFrame:
    """Count ids and their ratings, grouped by ``side`` and vector ``status``.

    ``factors`` contains the raw, unfiltered rows. Each id is assigned the first matching status.
    """
    status = (
        when(isnull("is_stored"), "missing")
        .when(isnull("features"), "null_vector")
        .when(size("features") != rank, "wrong_length")
        .when(~is_finite_vector("features", rank), "not_finite")
        .when(expr("array_min(features) = 0 AND array_max(features) = 0"), "all_zero")
        .when(isnull("n_ratings"), "unrated")
        .otherwise("ok")
    )
    return (
        factors.withColumn("is_stored", lit(True))
        .join(id_counts(ratings, "n_ratings"), ["side", "id"], "full")
        .groupBy("side", status.alias("status"))
        .agg(
            count("*").alias("n_ids"), zeroifnull(F.sum("n_ratings")).alias("n_ratings")
        )
    )


def worst_fit_cells(cells: DataFrame, model: Model, k: int) -> DataFrame:
    """Return each item's top ``k`` cells by absolute error, with their share of the item's SSE."""
    with Scratch(cells.sparkSession) as scratch:
        scored = scratch.save(with_errors(cells, model).drop("prediction"))
        item_sse = scored.groupBy("item_id").agg(sum_of_squares("error").alias("sse"))
        top_errors = top_per_group(
            scored, k, [F.abs("error").desc(), "user_id"], ["item_id"]
        )
        result = materialize(top_errors.join(item_sse, "item_id"))
    return result.selectExpr(
        "item_id",
        "place",
        "user_id",
        "rating",
        "n_ratings",
        "error",
        "try_divide(error * error, sse) AS sse_share",
    )


def error_quantiles(
    cells: DataFrame, model: Model, percents: Sequence[int]
) -> DataFrame:
    """Compute ``n_cells`` and approximate absolute error percentiles ``p<percent>`` per item."""
    fractions = [percent / 100 for percent in percents]
    quantiles = percentile_approx(F.abs("error"), fractions, QUANTILE_ACCURACY)
    columns = [
        quantiles[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]
    return (
        with_errors(cells, model)
        .groupBy("item_id")
        .agg(count("*").alias("n_cells"), *columns)
    )


def compare_models(cells: DataFrame, **models: Model) -> DataFrame:
    """Compare two named models per item, using only the cells that both can score.

    Returns ``sse_<name>`` for each model and ``mean_gap``, the mean absolute prediction difference.
    """
    first, second = models
    for name, model in models.items():
        cells = predict(cells, model, "inner", PAIR_KEY).withColumnRenamed(
            "prediction", name
        )
    return cells.groupBy("item_id").agg(
        count("*").alias("n_cells"),
        *(sum_of_squares(f"rating - {name}").alias(f"sse_{name}") for name in models),
        expr(f"avg(abs({first} - {second}))").alias("mean_gap"),
    )


def calibration(
    events: DataFrame, model: Model, bin_width: float, last_bin: int
) -> DataFrame:
    """Compare the mean prediction with the mean rating in each prediction ``bin``.

    Out-of-range predictions are assigned to bin 0 or ``last_bin``; their values are not clipped.
    """
    bin_index = expr(
        f"int(floor(greatest(0, least({last_bin}, prediction / {bin_width}D))))"
    )
    return (
        with_errors(events, model, unique_on=["event_id"])
        .groupBy(bin_index.alias("bin"))
        .agg(
            count("*").alias("n_events"),
            avg("prediction").alias("mean_prediction"),
            avg("rating").alias("mean_rating"),
            root_mean_square("error").alias("rmse"),
        )
    )


def error_by_user_activity(
    events: DataFrame, history: DataFrame, model: Model, thresholds: Sequence[int]
) -> DataFrame:
    """Compare the model's holdout error with an item-mean baseline, grouped by user ``activity``.

    Activity is the highest threshold met by the user's rating count in ``history``, or 0 if none.
    """
    when_clauses = " ".join(
        f"WHEN n_ratings >= {level} THEN {level}" for level in sorted(thresholds)[::-1]
    )
    events_with_counts = lookup(
        events, {"user_id": user_counts(history)}, "left", ["event_id"]
    )
    baseline_error = (
        "if(error IS NULL, NULL, rating - coalesce(item_mean, global_mean))"
    )
    return (
        predict_with_means(events_with_counts, model, history, ["event_id"])
        .withColumn("error", expr("rating - prediction"))
        .groupBy(expr(f"CASE {when_clauses} ELSE 0 END").alias("activity"))
        .agg(
            count("*").alias("n_events"),
            count("error").alias("n_scored"),
            root_mean_square("error").alias("rmse"),
            avg(F.abs("error")).alias("mae"),
            root_mean_square(baseline_error).alias("baseline_rmse"),
        )
    )


def item_exposure(
    recommendations: DataFrame, ratings: DataFrame, model: Model
) -> DataFrame:
    """Count the raters and recommendation list appearances of each item in the model.

    ``recommendations`` is read only once, so it does not need to be materialized.
    """
    rater_counts = (
        rated_pairs(ratings).groupBy("item_id").agg(count("*").alias("n_raters"))
    )
    exposure = recommendations.groupBy("item_id").agg(
        count("*").alias("n_lists"), count_if(col("place") == 1).alias("n_first")
    )
    exposure = materialize(exposure)
    return (
        model.items.select("item_id")
        .join(rater_counts, "item_id", "left")
        .join(exposure, "item_id", "left")
        .fillna(0)
        .withColumn(
            "share", try_divide("n_lists", exposure.agg(F.sum("n_lists")).scalar())
        )
    )


def get_new_positive_pairs(
    events: DataFrame, history: DataFrame, min_rating: float
) -> DataFrame:
    """Return the pairs rated at least ``min_rating`` in ``events`` that are not in ``history``."""
    positive_pairs = rated_pairs(events.where(col("rating") >= min_rating))
    return positive_pairs.join(rated_pairs(history), PAIR_KEY, "anti")


def ranking_metrics(
    recommendations: DataFrame, relevant_pairs: DataFrame, k: int
) -> DataFrame:
    """Compute ``n_relevant``, ``n_hits``, ``recall`` and ``ndcg`` at k per user.

    Only users with at least one relevant pair are included.
    """
    ideal_dcgs = list(
        accumulate(1 / math.log2(position + 1) for position in range(1, k + 1))
    )
    ideal_dcg = element_at(lit(ideal_dcgs), expr(f"int(least(n_relevant, {k}))"))
    return (
        relevant_pairs.join(recommendations, PAIR_KEY, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_relevant"),
            count("place").alias("n_hits"),
            expr("zeroifnull(sum(1 / log2(place + 1)))").alias("gain"),
        )
        .withColumns(
            {"recall": expr("n_hits / n_relevant"), "ndcg": col("gain") / ideal_dcg}
        )
        .drop("gain")
    )
