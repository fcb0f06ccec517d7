"""Tests for the least-squares trainers: determinism, skew handling and convergence."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from stratafit.errors import InvalidInputError
from stratafit.training import alternating
from stratafit.training.alternating import (
    AlternatingParams,
    fit_least_squares,
    fit_with_biases,
)
from tests.by_hand import assert_same_vectors, entries_to_vectors

PARAMS = AlternatingParams(rank=2, sweeps=1)
N_CELLS = 6000
TRAINERS = {
    "plain": lambda cells: fit_least_squares(cells, PARAMS),
    "nonnegative": lambda cells: fit_least_squares(cells, PARAMS, nonnegative=True),
    "biases": lambda cells: fit_with_biases(cells, PARAMS).extended,
}


@pytest.fixture
def cells(spark):
    """Return skewed ratings in which item 17 accounts for a third of the cells."""
    item_expr = "if(id % 3 = 0, 17, 20 + id % 3 * 100 + id % 47) AS item_id"
    rating_expr = "1 + pmod(xxhash64(id), 13) / 3D AS rating"
    return spark.range(0, N_CELLS, numPartitions=4).selectExpr(
        "id div 3 + 1 user_id", item_expr, rating_expr
    )


@pytest.mark.parametrize("name", TRAINERS)
def test_skewed_item_is_split_across_partitions_with_identical_results(
    cells, name, configure, monkeypatch
):
    def spy_solve_vectors(df, *args, original=alternating.solve_vectors, **kwargs):
        counts_df = df.withColumn("task", spark_partition_id()).groupBy("task").count()
        partition_sizes.extend(row["count"] for row in counts_df.collect())
        return original(df, *args, **kwargs)

    baseline = entries_to_vectors(TRAINERS[name](cells).entries())
    partition_sizes = []
    monkeypatch.setattr(alternating, "solve_vectors", spy_solve_vectors)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    model = TRAINERS[name](cells.orderBy("rating"))
    assert max(partition_sizes) < N_CELLS / 4
    assert_same_vectors(entries_to_vectors(model.entries()), baseline, tolerance=0)


def test_factors_scale_with_square_root_of_rating_scale(cells):
    scaled_df = cells.withColumn("rating", col("rating") / 4**10)
    baseline, scaled = (
        entries_to_vectors(TRAINERS["plain"](df).entries()) for df in (cells, scaled_df)
    )
    assert_same_vectors(
        {key: vector * 2**10 for key, vector in scaled.items()}, baseline
    )


def test_rejects_invalid_input_and_params(cells):
    with pytest.raises(InvalidInputError, match="no valid ratings"):
        fit_least_squares(cells.limit(0), PARAMS)
    with pytest.raises(InvalidInputError, match="bad id"):
        fit_least_squares(cells.withColumn("user_id", col("user_id") - 1), PARAMS)
    with pytest.raises(ValueError, match="reg above 0"):
        replace(PARAMS, reg=0)
