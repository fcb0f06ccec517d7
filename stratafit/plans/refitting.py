"""Exact least-squares fits: bias baseline, ALS refit of the stored model and fold-in of new ids."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.operators import least_squares
from stratafit.operators.matrix import build_cells
from stratafit.plans.inputs import (
    STORED_MODEL_PARAMS,
    WITH_INPUTS_SQL,
    Inputs,
    resolve_output_dir,
)
from stratafit.sources.scratch import materialize
from stratafit.sources.tables import (
    read_factor_tables,
    write_factor_tables,
    write_model,
)

BIAS_SWEEPS = 5
BIAS_DAMPING = 5
REFIT_HALF_STEPS = 6


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the global mean plus user and item biases, as a baseline for factor models."""
    cells = Inputs(spark, data_dir).mean_cells()
    return least_squares.bias_baseline(cells, BIAS_SWEEPS, BIAS_DAMPING)


_BIAS_SWEEPS_SQL = ",".join(f"""
items_{sweep} AS MATERIALIZED (
    SELECT item_id, count(*) AS n_cells, sum(rest - bias) / (count(*) + {BIAS_DAMPING}) AS bias
    FROM centered JOIN users_{sweep - 1} USING (user_id) GROUP BY 1
),
users_{sweep} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_cells, sum(rest - bias) / (count(*) + {BIAS_DAMPING}) AS bias
    FROM centered JOIN items_{sweep} USING (item_id) GROUP BY 1
)""" for sweep in range(1, BIAS_SWEEPS + 1))
BIASES_SQL = f"""{WITH_INPUTS_SQL},
centered AS (SELECT user_id, item_id, rating - avg(rating) OVER () AS rest FROM mean_cells),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM centered),
{_BIAS_SWEEPS_SQL}
SELECT *, (SELECT avg(rating) FROM mean_cells) AS global_mean
FROM (
    SELECT 'W' AS side, user_id AS id, n_cells, bias FROM users_{BIAS_SWEEPS}
    UNION ALL SELECT 'H', * FROM items_{BIAS_SWEEPS}
)
"""


def alternating_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the stored model with ALS to show how far the loss can still drop. Writes ``model``."""
    inputs = Inputs(spark, data_dir)
    model, history = least_squares.alternating_refit(
        inputs.cells(), inputs.model(), STORED_MODEL_PARAMS.reg, REFIT_HALF_STEPS
    )
    write_model(model, f"{resolve_output_dir(spark, output_dir)}/model")
    return history


def fold_in_new_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fold in the feed's new users and items without retraining, and return their factor entries.

    Writes ``model``: a copy of the stored tables with the new vectors upserted, replacing any
    invalid vectors for the same ids.
    """
    inputs = Inputs(spark, data_dir)
    folded_in = least_squares.fold_in(
        build_cells(inputs.events()), inputs.model(), STORED_MODEL_PARAMS.reg
    )
    new_vectors = folded_in.stored_by(materialize)
    unchanged_factors = read_factor_tables(spark, data_dir).join(
        new_vectors.factors, ["side", "id"], "anti"
    )
    output_path = resolve_output_dir(spark, output_dir)
    write_factor_tables(
        unchanged_factors.unionByName(new_vectors.factors), f"{output_path}/model"
    )
    return new_vectors.entries()
