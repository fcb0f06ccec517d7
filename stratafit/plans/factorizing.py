"""Plans for stratified training on the rating history and for model publishing."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from stratafit.jobs import factorize
from stratafit.jobs.refresh import refresh_model
from stratafit.operators.blocking import BLOCK_KEYS
from stratafit.plans.inputs import (
    NEW_MODEL_PARAMS,
    STORED_MODEL_PARAMS,
    Inputs,
    resolve_output_dir,
)
from stratafit.sources.model_registry import ModelRegistry
from stratafit.sources.tables import table_path, write_model
from stratafit.training import guarded, ordered


def train_stratum(spark: SparkSession, data_dir: str, stratum: int = 3) -> DataFrame:
    """Train the stored model on one stratum, processing each block's cells chronologically."""
    inputs = Inputs(spark, data_dir)
    cells = ordered.dated_cells(inputs.ratings())
    order = ordered.chronological()
    model = ordered.train_stratum(
        cells, inputs.model(), inputs.grid(), stratum, order, STORED_MODEL_PARAMS
    )
    return model.entries()


def train_stratum_guarded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stratum: int = 3,
    guard: str = "objective",
) -> DataFrame:
    """Like ``train_stratum``, but stop a block at the first update that fails to reduce its loss.

    Writes the full ``model`` and returns per-block metrics. ``guard`` is ``objective`` or ``sse``.
    """
    inputs = Inputs(spark, data_dir)
    cells = ordered.dated_cells(inputs.ratings())
    order = ordered.chronological()
    model, report = guarded.train_stratum_guarded(
        cells,
        inputs.model(),
        inputs.grid(),
        stratum,
        order,
        replace(STORED_MODEL_PARAMS, guard=guard),
    )
    write_model(model, f"{resolve_output_dir(spark, output_dir)}/model")
    return report.selectExpr(*BLOCK_KEYS, "n_cells", "n_accepted", "loss_after AS loss")


def factorize_ratings_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a new model with each id regularized once per epoch, and return its entries.

    Writes the model to ``model`` and invalid rows to ``quarantine``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    params = replace(NEW_MODEL_PARAMS, degree_scope="global")
    return factorize.factorize_table(
        spark,
        table_path(data_dir, "ratings"),
        f"{base_dir}/model",
        f"{base_dir}/quarantine",
        params,
    ).entries()


def factorize_guarded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a new model with the loss guard, write ``W`` and ``H``, and return block metrics."""
    base_dir = resolve_output_dir(spark, output_dir)
    params = replace(NEW_MODEL_PARAMS, guard="objective")
    return factorize.factorize_guarded(
        spark, table_path(data_dir, "ratings"), f"{base_dir}/W", f"{base_dir}/H", params
    )


def refresh_and_publish_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain for one epoch on the history and the feed, then return the serving model's entries.

    Versions are saved in ``registry``, which initially serves the stored model.
    """
    inputs = Inputs(spark, data_dir)
    registry = ModelRegistry(spark, f"{resolve_output_dir(spark, output_dir)}/registry")
    if registry.in_service() is None:
        registry.publish(registry.add(inputs.model()))
    ratings = (
        inputs.ratings().drop("rated_on").unionByName(inputs.events().drop("event_id"))
    )
    refresh_model(registry, ratings, replace(STORED_MODEL_PARAMS, epochs=1))
    return registry.load(registry.in_service()).entries()
