"""Maintenance of the stored model: data retention, compression and recommendation explanations."""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stratafit.jobs.retention import expire_ratings
from stratafit.operators.compression import reduce_rank
from stratafit.operators.explanations import explain
from stratafit.plans.inputs import STORED_MODEL_PARAMS, Inputs, resolve_output_dir
from stratafit.plans.recommending import N_RECOMMENDATIONS
from stratafit.search.recommend import recommend_items
from stratafit.sources.filesystem import SharedPath
from stratafit.sources.tables import write_model

RETENTION_CUTOFF = date(2022, 1, 1)


def expire_old_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = RETENTION_CUTOFF,
) -> DataFrame:
    """Delete expired ratings and refit the affected vectors. Writes the three updated tables."""
    inputs = Inputs(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    return expire_ratings(
        inputs.table("ratings"),
        inputs.model(),
        cutoff,
        STORED_MODEL_PARAMS.reg,
        base_dir,
    )


def reduce_model_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Halve the stored model's rank while minimizing the change in its predictions.

    Writes the ``model``, and a ``report.json`` with the retained fraction of the sum of squared
    predictions.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    model, retained_fraction = reduce_rank(
        Inputs(spark, data_dir).model(), STORED_MODEL_PARAMS.rank // 2
    )
    saved_model = write_model(model, f"{base_dir}/model")
    SharedPath(spark, f"{base_dir}/report.json").write_text(
        json.dumps({"kept_share": retained_fraction})
    )
    return saved_model.entries()


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recommendation, return the user's own rating that contributes most to it."""
    inputs = Inputs(spark, data_dir)
    recommendations = recommend_items(
        inputs.model(), inputs.ratings(), N_RECOMMENDATIONS
    )
    return explain(
        recommendations, inputs.cells(), inputs.model(), STORED_MODEL_PARAMS.reg
    )
