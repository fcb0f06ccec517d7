"""Initialize, export, import and cluster factor models."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from stratafit.jobs.exported_model import import_model
from stratafit.model import USERS
from stratafit.operators import factors
from stratafit.operators.clustering import cluster_vectors
from stratafit.plans.inputs import (
    EXPORTED_RANK,
    NEW_MODEL_PARAMS,
    WITH_INPUTS_SQL,
    Inputs,
    resolve_output_dir,
)
from stratafit.sources import factor_csv
from stratafit.sources.filesystem import SharedPath
from stratafit.sources.tables import write_table

N_SEGMENTS = 16


def init_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a seeded random vector for every user and item id up to the maximum rated id."""
    grid = Inputs(spark, data_dir).grid()
    initial_model = factors.init_factors(
        spark,
        grid.max_user_id,
        grid.max_item_id,
        NEW_MODEL_PARAMS.rank,
        NEW_MODEL_PARAMS.seed,
    )
    return initial_model.entries()


def assemble_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored model to the dense matrices W and H, one row per matrix entry."""
    chunks = factors.assemble_factors(Inputs(spark, data_dir).model())
    return chunks.select("*", posexplode("values").alias("offset", "value")).selectExpr(
        "side", "line_no", "first_col + offset AS col_no", "value"
    )


_WITH_MATRICES_SQL = f"""{WITH_INPUTS_SQL},
dense AS (
    SELECT side, id, features, unnest(generate_series(1, 8)) AS f
    FROM (SELECT side, unnest(generate_series(1, max(id))) AS id FROM usable GROUP BY side)
    LEFT JOIN usable USING (side, id)
),
matrices AS (
    SELECT side, if(side = 'W', id, f) AS line_no, if(side = 'W', f, id) AS col_no,
           coalesce(features[f], 0) AS value
    FROM dense
)
"""
MATRICES_SQL = f"{_WITH_MATRICES_SQL} SELECT * FROM matrices"


def write_user_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored user vectors to ``W`` and a report to ``W.json``, then read ``W`` back."""
    path = f"{resolve_output_dir(spark, output_dir)}/W"
    report = factor_csv.write_user_factors(Inputs(spark, data_dir).model(), path)
    SharedPath(spark, f"{path}.json").write_text(json.dumps(asdict(report)))
    return factor_csv.parse_fields(factor_csv.read_user_pieces(spark, path)).drop(
        "side"
    )


USER_MATRIX_SQL = (
    f"{_WITH_MATRICES_SQL} SELECT * EXCLUDE side FROM matrices WHERE side = 'W'"
)


def write_item_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored item vectors to ``H`` and a report to ``H.json``, then read ``H`` back."""
    path = f"{resolve_output_dir(spark, output_dir)}/H"
    report = factor_csv.write_item_factors(Inputs(spark, data_dir).model(), path)
    SharedPath(spark, f"{path}.json").write_text(json.dumps(asdict(report)))
    return factor_csv.parse_fields(factor_csv.read_item_pieces(spark, path)).drop(
        "side"
    )


ITEM_MATRIX_SQL = (
    f"{_WITH_MATRICES_SQL} SELECT * EXCLUDE side FROM matrices WHERE side = 'H'"
)


def import_factor_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the model in ``factor_csv`` into keyed entries, with null for unparseable values.

    Writes valid vectors to ``factors`` and invalid ones to ``quarantine``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    entries = factor_csv.parse_entries(Inputs(spark, data_dir).table("factor_csv"))
    import_model(
        entries, EXPORTED_RANK, f"{output_path}/factors", f"{output_path}/quarantine"
    )
    return entries


EXPORTED_ENTRIES_SQL = r"""
SELECT side, if(side = 'W', line_no, col_no) AS id,
       (if(side = 'W', col_no, line_no) - 1)::INT AS factor,
       if(isfinite(number), number, NULL) AS value
FROM (
    SELECT *, try_cast(regexp_extract(
        field, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
    ) AS DOUBLE) AS number
    FROM (
        SELECT side, line_no, unnest(fields) AS field,
               first_col + generate_subscripts(fields, 1) - 1 AS col_no
        FROM (SELECT *, string_split(line, ',') AS fields FROM factor_csv WHERE side IN ('W', 'H'))
    )
)
"""


def cluster_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users by factor vector. Writes each cluster's centroid and size to ``segments``."""
    model = Inputs(spark, data_dir).model()
    assignments, segments = cluster_vectors(model.side(USERS), model.rank, N_SEGMENTS)
    write_table(segments, f"{resolve_output_dir(spark, output_dir)}/segments")
    return assignments.withColumnRenamed("id", "user_id")
