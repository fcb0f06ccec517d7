"""Enforce data retention by deleting expired ratings and refitting the affected model factors."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from stratafit.model import ID_COLUMN, Model
from stratafit.operators.joins import lookup
from stratafit.operators.least_squares import OTHER_SIDE, solve_vectors
from stratafit.operators.matrix import build_cells, id_counts, valid_ratings
from stratafit.sources.scratch import Scratch, materialize
from stratafit.sources.tables import table_path, write_model, write_table


def expire_ratings(
    ratings: DataFrame, model: Model, cutoff: date, reg: float, output_dir: str
) -> DataFrame:
    """Write ratings dated on or after ``cutoff`` and the refitted model to ``output_dir``.

    Rows with a null date are retained. Users and then items with expired valid ratings are refitted
    to their remaining cells, or dropped from the model if they have none. Other vectors are
    unchanged. ``output_dir`` may be the input directory, and the job is idempotent.

    Returns ``(side, id, factor, value, n_expired)``, with each id's count of expired valid ratings.
    """
    is_expired = coalesce(col("rated_on") < cutoff, lit(False))
    expired_counts = materialize(
        id_counts(valid_ratings(ratings.where(is_expired)), "n_expired")
    )
    with Scratch(ratings.sparkSession) as scratch:
        retained = scratch.save(ratings.where(~is_expired))
        for side, key in ID_COLUMN.items():
            affected = expired_counts.where(col("side") == side)
            affected_factors = model.side(side).join(affected, "id", "semi")
            refit_ids = scratch.save(affected_factors.select(col("id").alias(key)))
            fixed = model.side(OTHER_SIDE[side]).toDF(
                ID_COLUMN[OTHER_SIDE[side]], "fixed"
            )
            cells = build_cells(
                lookup(valid_ratings(retained), {key: refit_ids}, "semi")
            )
            solved = solve_vectors(
                lookup(cells, {fixed.columns[0]: fixed}), [key], model.rank, reg
            )
            refitted = solved.select(lit(side), key, "features")
            factors = model.factors.join(affected, ["side", "id"], "anti").union(
                refitted
            )
            model = Model(scratch.save(factors), model.rank)
        # Write the model first, so a retry can still use the expired rows to find the ids to refit.
        saved = write_model(model, output_dir)
        write_table(retained, table_path(output_dir, "ratings"))
    return (
        saved.entries()
        .join(expired_counts, ["side", "id"], "left")
        .fillna({"n_expired": 0})
    )
