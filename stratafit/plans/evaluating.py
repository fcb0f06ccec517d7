"""Validate the stored model and evaluate it on historical and subsequent ratings."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.operators import evaluation
from stratafit.plans.inputs import (
    EXPORTED_RANK,
    STORED_MODEL_PARAMS,
    WITH_INPUTS_SQL,
    Inputs,
)
from stratafit.plans.models import EXPORTED_ENTRIES_SQL
from stratafit.sources.factor_csv import gather_vectors, parse_entries, sound_vectors
from stratafit.sources.scratch import materialize
from stratafit.sources.tables import read_factor_tables

ACTIVITY_LEVELS = (1, 5, 20, 100)


def model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diverged, malformed and missing vectors, and the ratings that they affect."""
    ratings = Inputs(spark, data_dir).ratings()
    return evaluation.audit_vectors(
        read_factor_tables(spark, data_dir), ratings, STORED_MODEL_PARAMS.rank
    )


AUDIT_SQL = f"""{WITH_INPUTS_SQL},
rated AS (SELECT side, id, sum(n_ratings) AS n FROM cell_ends GROUP BY ALL)
SELECT side,
       CASE WHEN stored.id IS NULL THEN 'missing'
            WHEN features IS NULL THEN 'null_vector'
            WHEN len(features) <> 8 THEN 'wrong_length'
            WHEN len(list_filter(features, lambda x: isfinite(x))) < 8 THEN 'not_finite'
            WHEN len(list_filter(features, lambda x: x = 0)) = 8 THEN 'all_zero'
            WHEN n IS NULL THEN 'unrated' ELSE 'ok' END AS status,
       count(*) AS n_ids, coalesce(sum(n), 0)::BIGINT AS n_ratings
FROM stored FULL JOIN rated USING (side, id) GROUP BY ALL
"""


def worst_fit_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each item's top three cells by absolute error, often inflated or incorrect ratings."""
    inputs = Inputs(spark, data_dir)
    return evaluation.worst_fit_cells(inputs.cells(), inputs.model(), k=3)


WORST_FIT_SQL = f"""{WITH_INPUTS_SQL}
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY abs(error) DESC, user_id)::INT AS place,
       user_id, rating, n_ratings, error,
       error * error / nullif(sum(error * error) OVER (PARTITION BY item_id), 0) AS sse_share
FROM scored QUALIFY place <= 3
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of the absolute error for each item."""
    inputs = Inputs(spark, data_dir)
    return evaluation.error_quantiles(
        inputs.cells(), inputs.model(), percents=(50, 90, 99)
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model in ``factor_csv`` with the stored model, per item."""
    inputs = Inputs(spark, data_dir)
    vectors = gather_vectors(parse_entries(inputs.table("factor_csv")), EXPORTED_RANK)
    exported = sound_vectors(materialize(vectors), EXPORTED_RANK)
    return evaluation.compare_models(
        inputs.cells(), stored=inputs.model(), exported=exported
    )


MODEL_COMPARISON_SQL = f"""{WITH_INPUTS_SQL},
exported AS MATERIALIZED (
    SELECT side, id, list(value ORDER BY factor) AS features FROM ({EXPORTED_ENTRIES_SQL})
    GROUP BY ALL HAVING list(factor ORDER BY factor) = [0, 1, 2, 3] AND count(value) = 4
),
errors AS (
    SELECT item_id, error, rating - list_dot_product(u.features, i.features) AS other
    FROM scored
    JOIN exported u ON u.side = 'W' AND u.id = user_id
    JOIN exported i ON i.side = 'H' AND i.id = item_id
)
SELECT item_id, count(*) AS n_cells, sum(error * error) AS sse_stored,
       sum(other * other) AS sse_exported, avg(abs(error - other)) AS mean_gap
FROM errors GROUP BY 1
"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predictions with mean feed ratings in half-star prediction bins."""
    inputs = Inputs(spark, data_dir)
    return evaluation.calibration(
        inputs.events(), inputs.model(), bin_width=0.5, last_bin=12
    )


CALIBRATION_SQL = f"""{WITH_INPUTS_SQL},
predicted AS (
    SELECT rating, list_dot_product(w, h) AS p
    FROM valid_events JOIN users USING (user_id) JOIN items USING (item_id)
)
SELECT least(greatest(floor(2 * p), 0), 12)::INT AS bin, count(*) AS n_events,
       avg(p) AS mean_prediction, avg(rating) AS mean_rating, sqrt(avg(pow(rating - p, 2))) AS rmse
FROM predicted GROUP BY 1
"""


def feed_error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the item-mean baseline on feed ratings, by user activity level."""
    inputs = Inputs(spark, data_dir)
    return evaluation.error_by_user_activity(
        inputs.events(), inputs.ratings(), inputs.model(), ACTIVITY_LEVELS
    )


ERROR_BY_ACTIVITY_SQL = f"""{WITH_INPUTS_SQL},
judged AS (
    SELECT list_max([level FOR level IN {[0, *ACTIVITY_LEVELS]} IF level <= coalesce(n, 0)])
               AS activity,
           rating - list_dot_product(w, h) AS error,
           rating - coalesce(mean, (SELECT avg(rating) FROM valid)) AS baseline_error
    FROM valid_events
    LEFT JOIN users USING (user_id)
    LEFT JOIN items USING (item_id)
    LEFT JOIN (SELECT user_id, count(*) AS n FROM valid GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT item_id, avg(rating) AS mean FROM valid GROUP BY 1) USING (item_id)
)
SELECT activity, count(*) AS n_events, count(error) AS n_scored,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       sqrt(avg(pow(baseline_error, 2)) FILTER (error IS NOT NULL)) AS baseline_rmse
FROM judged GROUP BY 1
"""
