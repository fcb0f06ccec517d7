"""Read ratings, train a model and write it. Existing output is preserved if training fails."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stratafit.model import Model
from stratafit.operators.matrix import invalid_ratings, valid_ratings
from stratafit.params import TrainingParams
from stratafit.session import run_jobs_concurrently
from stratafit.sources.factor_csv import write_item_factors, write_user_factors
from stratafit.sources.filesystem import check_outputs, replacing
from stratafit.sources.rating_text import read_ratings
from stratafit.sources.scratch import Scratch
from stratafit.sources.tables import (
    factor_paths,
    read_ratings_table,
    write_model,
    write_table,
)
from stratafit.training.fit import ConvergedFit, fit, fit_guarded, fit_until_converged

log = logging.getLogger(__name__)


def factorize(
    spark: SparkSession,
    input_path: str,
    w_path: str,
    h_path: str,
    params: TrainingParams,
    *,
    layout: str = "auto",
    quarantine: str | None = None,
) -> Model:
    """Train on text ratings for a fixed number of epochs, and write W and H as positional CSV.

    Invalid lines are written to ``quarantine`` if it is set; otherwise they fail the job.
    """
    check_outputs(spark, [input_path], [w_path, h_path, quarantine])
    with Scratch(spark) as scratch:
        ratings = read_ratings(
            spark, input_path, layout, quarantine=quarantine, store=scratch.save
        )
        model = fit(ratings, params)
    export_model(model, w_path, h_path)
    return model


def factorize_until_converged(
    spark: SparkSession,
    input_path: str,
    w_path: str,
    h_path: str,
    params: TrainingParams,
    *,
    layout: str = "auto",
    quarantine: str | None = None,
) -> ConvergedFit:
    """Train on text ratings until the squared error stops decreasing, and write the best W and H.

    The loss guard uses the squared error, each id is regularized once per pass, and
    ``params.epochs`` is the maximum number of passes.
    """
    check_outputs(spark, [input_path], [w_path, h_path, quarantine])
    with Scratch(spark) as scratch:
        ratings = read_ratings(
            spark, input_path, layout, quarantine=quarantine, store=scratch.save
        )
        result = fit_until_converged(
            ratings, replace(params, guard="sse", degree_scope="global")
        )
    log.info("passes before the last: %d", result.passes_before_last)
    export_model(result.model, w_path, h_path)
    return result


def factorize_guarded(
    spark: SparkSession,
    ratings_path: str,
    w_path: str,
    h_path: str,
    params: TrainingParams,
) -> DataFrame:
    """Train on a ratings table with the loss guard, write W and H, and return per-block results."""
    check_outputs(spark, [ratings_path], [w_path, h_path])
    model, report = fit_guarded(
        valid_ratings(read_ratings_table(spark, ratings_path)), params
    )
    export_model(model, w_path, h_path)
    return report


def factorize_table(
    spark: SparkSession,
    ratings_path: str,
    model_dir: str,
    quarantine: str,
    params: TrainingParams,
) -> Model:
    """Train on a ratings table and write the model as tables. Invalid rows go to ``quarantine``."""
    check_outputs(
        spark, [ratings_path], [*factor_paths(model_dir).values(), quarantine]
    )
    ratings = read_ratings_table(spark, ratings_path)
    write_table(invalid_ratings(ratings), quarantine)
    return write_model(fit(valid_ratings(ratings), params), model_dir)


def export_model(model: Model, w_path: str, h_path: str) -> None:
    """Write W and H as positional CSV. If either write fails, both existing outputs are kept."""
    spark = model.factors.sparkSession
    with replacing(spark, w_path, h_path) as (w_staging_path, h_staging_path):
        run_jobs_concurrently(
            spark,
            lambda: write_user_factors(model, w_staging_path),
            lambda: write_item_factors(model, h_staging_path),
        )
