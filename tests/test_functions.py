"""Tests for column expressions and parameter validation."""

import math

import numpy as np
import pytest

from stratafit.functions.blocks import BlockAxis, BlockGrid
from stratafit.functions.randomness import stratum_order, uniform
from stratafit.functions.vectors import dot, is_finite_vector
from stratafit.params import TrainingParams
from tests.comparing import sorted_rows


@pytest.mark.parametrize(
    ("size", "num_blocks"), [(6, 3), (10, 3), (10, 4), (2, 4), (3, 1), (40, 7)]
)
def test_block_axis_splits_ids_evenly_with_larger_blocks_first(spark, size, num_blocks):
    axis = BlockAxis(size, num_blocks)
    assigned_df = spark.range(1, size + 1).withColumn("block", axis.block_of("id"))
    expected = [
        (n, block, ids[0], len(ids))
        for block, ids in enumerate(np.array_split(range(1, size + 1), num_blocks))
        for n in ids
    ]
    assert (
        sorted_rows(
            assigned_df.select("*", axis.first_id("block"), axis.length("block"))
        )
        == expected
    )


@pytest.mark.parametrize("num_blocks", [1, 2])
def test_block_assignment_is_exact_up_to_int64_max(spark, num_blocks):
    size = 2**63 - 1
    ids_df = spark.createDataFrame([(1,), (2**62,), (2**62 + 1,), (size,)], "id long")
    blocks = [
        block
        for (block,) in sorted_rows(
            ids_df.select(BlockAxis(size, num_blocks).block_of("id"))
        )
    ]
    assert blocks == [0, 0, num_blocks - 1, num_blocks - 1]


def test_block_grid_rejects_zero_blocks():
    with pytest.raises(ValueError, match="num_blocks"):
        BlockGrid(5, 5, 0)


def test_is_finite_vector_requires_expected_length_and_finite_values(spark):
    invalid = [None, [], [1.0], [1.0, 2.0, 3.0], [1.0, None], [None, None]]
    invalid += [[1.0, value] for value in (math.nan, math.inf, -math.inf)]
    cases = [(vector, False) for vector in invalid] + [
        ([0.0, -0.0], True),
        ([-1e308, 2.0], True),
    ]
    df = spark.createDataFrame(cases, "v array<double>, expected boolean")
    results = df.select(is_finite_vector("v", 2), "expected").collect()
    assert all(actual is expected for actual, expected in results)


def test_high_dimensional_dot_product_matches_numpy(spark):
    vector = np.arange(300.0)
    df = spark.createDataFrame([(vector.tolist(),)], "v array<double>")
    assert df.select(dot("v", "v", 300)).first()[0] == vector @ vector


def test_uniform_depends_on_seed_and_purpose_but_not_partitioning(spark):
    def sample_uniform(seed, purpose, n_partitions):
        ids_df = spark.range(0, 2000, numPartitions=n_partitions)
        return [
            value
            for _, value in sorted_rows(
                ids_df.select("id", uniform(seed, purpose, "id"))
            )
        ]

    baseline = sample_uniform(1, "a", 1)
    assert baseline == sample_uniform(1, "a", 5)
    assert 0 <= min(baseline) and max(baseline) < 1
    for other in (sample_uniform(2, "a", 1), sample_uniform(1, "b", 1)):
        assert abs(np.corrcoef(baseline, other)[0, 1]) < 0.1


def test_stratum_order_is_deterministic_permutation_that_varies_by_epoch():
    orders = [stratum_order(7, 42, epoch) for epoch in range(3)]
    assert all(sorted(order) == list(range(7)) for order in orders)
    assert orders[0] == stratum_order(7, 42, 0) != orders[1]


@pytest.mark.parametrize(
    ("name", "value"),
    [
        *[("rank", value) for value in (0, None, 2.5)],
        *[("beta", value) for value in (-0.1, math.nan, None)],
        ("num_blocks", 0),
        ("epochs", -1),
        ("reg", math.inf),
        ("tau", 0),
        ("guard", "loss"),
        ("degree_scope", "row"),
    ],
)
def test_validation_error_names_invalid_parameter(name, value):
    with pytest.raises(ValueError, match=name):
        TrainingParams(**{name: value})


def test_step_size_schedules():
    params = TrainingParams(beta=0.5)
    assert params.step_at(0) == pytest.approx(0.1)
    assert params.step_at(300) == pytest.approx(0.05)
    assert params.with_constant_step(0.02).step_at(10**9) == 0.02
    decay_params = params.with_halving_step(0.04, half_life=5000)
    assert decay_params.step_at(np.array([0, 5000])) == pytest.approx([0.04, 0.02])
