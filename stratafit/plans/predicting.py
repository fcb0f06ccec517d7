"""Predictions, loss and gradients of the stored model."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.operators import scoring
from stratafit.operators.blocking import with_degrees
from stratafit.operators.matrix import PAIR_KEY, build_cells, colocate_by_user
from stratafit.operators.ordering import with_position
from stratafit.plans.inputs import STORED_MODEL_PARAMS, WITH_INPUTS_SQL, Inputs
from stratafit.sources.scratch import materialize_sorted

SAMPLE_FRACTION = 0.1


def predict_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of every requested pair, or null where the model lacks a vector."""
    inputs = Inputs(spark, data_dir)
    return scoring.predict(
        inputs.table("score_requests").drop("requested_at"), inputs.model()
    )


PREDICTIONS_SQL = f"""{WITH_INPUTS_SQL}
SELECT request_id, user_id, item_id, list_dot_product(w, h) AS prediction
FROM score_requests LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
"""


def rerank_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each request's candidates by predicted rating, falling back to mean ratings."""
    inputs = Inputs(spark, data_dir)
    return scoring.rerank(
        inputs.table("score_requests"), inputs.model(), inputs.ratings()
    )


RERANKED_REQUESTS_SQL = f"""{WITH_INPUTS_SQL},
judged AS (
    SELECT request_id, user_id, item_id,
           coalesce(list_dot_product(w, h), mean, (SELECT avg(rating) FROM valid)) AS score,
           CASE WHEN w IS NOT NULL AND h IS NOT NULL THEN 'model'
                WHEN mean IS NOT NULL THEN 'item_mean' ELSE 'global_mean' END AS basis
    FROM (SELECT DISTINCT request_id, user_id, item_id FROM score_requests WHERE item_id > 0)
    LEFT JOIN users USING (user_id)
    LEFT JOIN items USING (item_id)
    LEFT JOIN (SELECT item_id, avg(rating) AS mean FROM valid GROUP BY 1) USING (item_id)
)
SELECT *, row_number() OVER (PARTITION BY request_id, user_id ORDER BY score DESC, item_id)::INT
          AS place
FROM judged
"""


def model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's squared error, L2 penalty and objective on the full matrix."""
    inputs = Inputs(spark, data_dir)
    return scoring.loss(inputs.cells(), inputs.model(), STORED_MODEL_PARAMS.reg)


LOSS_SQL = f"""{WITH_INPUTS_SQL},
terms AS (
    SELECT count(*) AS n_cells, (SELECT count(*) FROM cells) - count(*) AS n_unscored,
           coalesce(sum(error * error), 0) AS sse,
           0.1 * (SELECT coalesce(sum(list_dot_product(features, features)), 0) FROM usable) penalty
    FROM scored
)
SELECT *, sse + penalty AS objective FROM terms
"""


def block_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's per-block objective, as evaluated by the loss guard."""
    inputs = Inputs(spark, data_dir)
    return scoring.block_loss(
        inputs.cells(), inputs.model(), inputs.grid(), STORED_MODEL_PARAMS.reg
    )


BLOCK_LOSS_SQL = f"""{WITH_INPUTS_SQL},
errors AS (SELECT * FROM scored JOIN user_axis USING (user_id) JOIN item_axis USING (item_id)),
norms AS (
    SELECT side, block, sum(list_dot_product(features, features)) AS norm
    FROM usable JOIN positions USING (side, id) GROUP BY ALL
),
terms AS (
    SELECT user_block, item_block, count(error) AS n_cells, coalesce(sum(error * error), 0) AS sse,
           0.1 * (coalesce(any_value(u.norm), 0) + coalesce(any_value(i.norm), 0)) AS penalty
    FROM all_blocks
    LEFT JOIN errors USING (user_block, item_block)
    LEFT JOIN norms u ON u.side = 'W' AND u.block = user_block
    LEFT JOIN norms i ON i.side = 'H' AND i.block = item_block
    GROUP BY ALL
)
SELECT *, sse + penalty AS objective FROM terms
"""


def sampled_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the squared error from a 10% sample of cells, as a cheap check between epochs."""
    inputs = Inputs(spark, data_dir)
    return scoring.sampled_loss(
        inputs.cells(), inputs.model(), SAMPLE_FRACTION, STORED_MODEL_PARAMS.seed
    )


def sgd_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's SGD update from the stored vectors. Step size decays in id order."""
    inputs = Inputs(spark, data_dir)
    model = inputs.model()
    cells = build_cells(colocate_by_user(inputs.ratings())).drop("n_ratings")
    indexed_cells = with_position(
        scoring.filter_scorable(cells, model), "t", PAIR_KEY, store=materialize_sorted
    )
    # Join the degrees last so they reuse the vectors' shuffle without widening it or the sort.
    return scoring.sgd_step(
        with_degrees(indexed_cells, "global", materialize_sorted),
        model,
        STORED_MODEL_PARAMS,
    )


SGD_STEP_SQL = f"""{WITH_INPUTS_SQL},
counted AS (
    SELECT *, pow(99 + row_number() OVER (ORDER BY user_id, item_id), -0.8) AS step,
           count(*) OVER (PARTITION BY user_id) AS n_u, count(*) OVER (PARTITION BY item_id) AS n_i
    FROM scored
)
SELECT user_id, item_id, step, error,
       [w[f] + 2 * step * (error * h[f] - 0.1 * w[f] / n_u) FOR f IN range(1, 9)] AS w_new,
       [h[f] + 2 * step * (error * w[f] - 0.1 * h[f] / n_i) FOR f IN range(1, 9)] AS h_new
FROM counted
"""


def objective_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored vector's gradient norm, to tell convergence from stalled training."""
    inputs = Inputs(spark, data_dir)
    return scoring.objective_gradient(
        inputs.cells(), inputs.model(), STORED_MODEL_PARAMS.reg
    )


GRADIENT_SQL = f"""{WITH_INPUTS_SQL},
pulls AS (
    SELECT side, id, f, count(*) AS n, sum(error * other) AS pull
    FROM (
        SELECT 'W' AS side, user_id AS id, error, unnest(h) AS other, unnest(range(8)) AS f
        FROM scored
        UNION ALL SELECT 'H', item_id, error, unnest(w), unnest(range(8)) FROM scored
    )
    GROUP BY ALL
)
SELECT side, id, coalesce(max(n), 0) AS n_cells,
       sqrt(sum(pow(0.2 * x - 2 * coalesce(pull, 0), 2))) AS gradient_norm,
       sqrt(sum(x * x)) AS vector_norm
FROM (SELECT side, id, unnest(features) AS x, unnest(range(8)) AS f FROM usable)
LEFT JOIN pulls USING (side, id, f)
GROUP BY ALL
"""
