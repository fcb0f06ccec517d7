"""Tests for the shuffle and disk usage of algorithms that iterate over the rating cells."""

import tracemalloc
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr
from stratafit.operators import explanations, graph, joins, least_squares, spectrum
from stratafit.operators.evaluation import item_exposure
from stratafit.operators.factors import init_factors
from stratafit.operators.matrix import materialize_by_user
from stratafit.operators.scoring import with_errors
from stratafit.params import TrainingParams
from stratafit.plans import predicting
from stratafit.session import SHUFFLE_CLEANUP_KEY, get_task_slots
from stratafit.sources.rating_text import read_item_files
from stratafit.sources.scratch import Scratch, materialize
from stratafit.sources.tables import write_model, write_table
from stratafit.training import alternating
from tests.comparing import sorted_rows

N_USERS, N_ITEMS = 300, 200
N_CELLS = N_USERS * N_ITEMS
ONE_EPOCH_PARAMS = TrainingParams(rank=2, num_blocks=1, epochs=1)
ONE_SWEEP_PARAMS = alternating.AlternatingParams(rank=2, sweeps=1)


@pytest.fixture(scope="module")
def cells(spark):
    """Return a dense rating matrix, so that cells far outnumber factor vectors."""
    return materialize(
        spark.range(0, N_CELLS, numPartitions=2).selectExpr(
            f"id div {N_ITEMS} + 1 AS user_id",
            f"id % {N_ITEMS} + 1 AS item_id",
            f"1 + id div {N_ITEMS} % 3 * (id % 2) + pmod(xxhash64(id), 5) / 8D AS rating",
            "1L AS n_ratings",
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    return init_factors(spark, N_USERS, N_ITEMS, 2, 0).stored_by(materialize)


@pytest.fixture(autouse=True)
def over_the_threshold(configure):
    """Keep broadcast joins enabled, but put every table over the auto-broadcast threshold."""
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    configure("spark.sql.shuffle.partitions", 3)


def list_shuffle_files(spark):
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        path
        for local_dir in manager.localDirsString()
        for path in Path(local_dir).glob("*/shuffle_*")
    }


def test_write_cleans_up_shuffle_files_and_restores_session_conf(spark, cells):
    files_before = list_shuffle_files(spark)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    assert (
        materialize(cells.repartition(2)).select("user_id").toArrow().num_rows
        == N_CELLS
    )
    assert list_shuffle_files(spark) <= files_before
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting


def get_shuffled_columns(df):
    """Return the names of all columns shuffled in the DataFrame's physical plan."""
    columns = set()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.initialPlan())
        if node.nodeName() == "Exchange":
            columns.update(node.schema().fieldNames())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return columns


def test_cached_cells_are_scored_without_shuffle(spark, cells, model, monkeypatch):
    with Scratch(spark) as scratch:
        cached_df = materialize_by_user(cells, scratch)
        broadcast_join_df = with_errors(cached_df, model)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        shuffle_join_df = with_errors(cached_df, model)
        assert "rating" in get_shuffled_columns(shuffle_join_df) - get_shuffled_columns(
            broadcast_join_df
        )
        np.testing.assert_array_equal(
            sorted_rows(broadcast_join_df), sorted_rows(shuffle_join_df)
        )
    assert not cached_df.storageLevel.useMemory


def test_skewed_user_is_not_materialized_in_single_partition(spark, cells):
    skewed_df = cells.withColumn("user_id", expr("if(user_id % 3 = 0, 3, user_id)"))
    with Scratch(spark) as scratch:
        assert "user_id" in get_shuffled_columns(
            materialize_by_user(skewed_df, scratch).groupBy("user_id").sum()
        )


def test_explanations_match_with_and_without_skew_handling(
    cells, model, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    history_df = cells.where("user_id < 9 AND item_id < 3 * user_id")
    recs_df = cells.where(f"user_id < 11 AND item_id > {N_ITEMS} - 2 - user_id % 3")
    recs_df = recs_df.withColumn("item_id", col("item_id") + 1)
    baseline = sorted_rows(explanations.explain(recs_df, history_df, model, 0.1))
    monkeypatch.setattr(explanations, "MAX_HELD_SHARES", 10)
    actual = sorted_rows(explanations.explain(recs_df, history_df, model, 0.1))
    assert [row[:2] for row in baseline] == sorted_rows(
        recs_df.select("user_id", "item_id")
    )
    assert all(
        (score is None) == (user > 8 or item > N_ITEMS)
        for user, item, score, *_ in baseline
    )
    np.testing.assert_allclose(
        np.array(baseline, float), np.array(actual, float), atol=1e-10
    )


@pytest.fixture
def shuffled_by(monkeypatch):
    """Return a helper that spies on a function and records the shuffled columns of each result."""

    def install_spy(target, name):
        def spy(*args, original=getattr(target, name), **kwargs):
            df = original(*args, **kwargs)
            calls.append(get_shuffled_columns(df))
            return df

        calls = []
        monkeypatch.setattr(target, name, spy)
        return calls

    return install_spy


def assert_cells_not_shuffled(half_steps):
    """Assert that the user aggregation has no shuffle and the item one shuffles no cells."""
    user_step_columns, item_step_columns = half_steps
    assert not user_step_columns
    assert "rating" not in item_step_columns


def test_fit_implicit_does_not_shuffle_cells(cells, shuffled_by):
    calls = shuffled_by(alternating, "solve_vectors")
    alternating.fit_implicit(cells.select("user_id", "item_id"), ONE_SWEEP_PARAMS)
    assert_cells_not_shuffled(calls)


def test_refit_half_steps_do_not_shuffle_cells(cells, model, shuffled_by):
    calls = shuffled_by(least_squares, "solve_vectors")
    least_squares.alternating_refit(cells, model, 0.1, 2)
    assert_cells_not_shuffled(calls)


def test_matrix_products_shuffle_only_item_aggregates(cells, shuffled_by):
    calls = shuffled_by(spectrum._KrylovBasis, "_product")
    spectrum.leading_singular_values(cells, 1)
    assert calls and not set().union(*calls) & {"user_id", "rating"}


def test_fit_with_biases_does_not_shuffle_cells(cells, shuffled_by):
    calls = shuffled_by(alternating, "solve_vectors")
    alternating.fit_with_biases(cells, ONE_SWEEP_PARAMS)
    assert_cells_not_shuffled(calls)


def test_k_core_prunes_few_ids_without_shuffling_cells_or_remaining_ids(
    cells, shuffled_by
):
    calls = shuffled_by(graph, "lookup")
    core_df = graph.k_core(cells.where("user_id > 1 OR item_id < 3"), 5)
    assert core_df.count() == N_USERS + N_ITEMS - 1
    assert calls == [set(), set()]


def test_nonnegative_fit_does_not_shuffle_cells(cells, shuffled_by):
    calls = shuffled_by(alternating, "solve_vectors")
    alternating.fit_least_squares(cells, ONE_SWEEP_PARAMS, nonnegative=True)
    assert_cells_not_shuffled(calls)


def test_small_files_are_coalesced_into_few_partitions(spark, configure, tmp_path):
    configure("spark.sql.files.openCostInBytes", "128m")
    items = range(1, 4 * get_task_slots(spark))
    for item in items:
        (tmp_path / f"{item}.txt").write_text(f"{item}:\n{item + 1},4,2024-01-01\n")
    ratings_df = read_item_files(spark, str(tmp_path))
    assert ratings_df.rdd.getNumPartitions() <= 2 * get_task_slots(spark)
    assert sorted_rows(ratings_df) == [(item + 1, item, 4.0) for item in items]


def test_cells_are_not_shuffled_when_items_exceed_broadcast_limit(
    cells, shuffled_by, monkeypatch
):
    broadcast_model = alternating.fit_with_biases(cells, ONE_SWEEP_PARAMS)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    calls = shuffled_by(alternating, "solve_vectors")
    shuffle_model = alternating.fit_with_biases(cells, ONE_SWEEP_PARAMS)
    user_step_columns, item_step_columns = calls
    assert user_step_columns == {"item_id", "part", "fixed"}
    assert "rating" not in item_step_columns
    assert sorted_rows(shuffle_model.extended.entries()) == sorted_rows(
        broadcast_model.extended.entries()
    )


def test_only_last_sweep_stores_full_precision_vectors(cells, monkeypatch):
    def spy_advance(scratch, name, table, original=Scratch.advance):
        stored_df = original(scratch, name, table)
        scaled = (
            np.array([row.features for row in stored_df.collect()])
            * alternating.GRID_STEPS
        )
        is_quantized.append((scaled == np.rint(scaled)).all())
        return stored_df

    is_quantized = []
    monkeypatch.setattr(Scratch, "advance", spy_advance)
    alternating.fit_least_squares(
        cells, alternating.AlternatingParams(2, 2), nonnegative=True
    )
    assert is_quantized == [True, True, True, False, False]


def test_skewed_user_is_not_trained_in_single_task(cells, shuffled_by):
    calls = shuffled_by(alternating, "solve_vectors")
    skewed_df = cells.selectExpr(
        "1000L", f"user_id * {N_ITEMS} + item_id", "rating", "n_ratings"
    )
    alternating.fit_least_squares(cells.union(skewed_df), ONE_SWEEP_PARAMS)
    assert "user_id" in calls[0]


def test_item_exposure_scans_recommendations_once(spark, cells, model):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    recs_df = cells.where("item_id < 3").selectExpr("item_id", "int(item_id) AS place")
    exposure = sorted_rows(
        item_exposure(recs_df.mapInArrow(count_rows, recs_df.schema), cells, model)
    )
    recommended = [(1, N_USERS, N_USERS, N_USERS, 0.5), (2, N_USERS, N_USERS, 0, 0.5)]
    assert exposure == recommended + [
        (item, N_USERS, 0, 0, 0.0) for item in range(3, N_ITEMS + 1)
    ]
    assert rows_read.value == 2 * N_USERS


def test_sgd_step_materializes_cells_once_without_degree_columns(
    spark, cells, monkeypatch, tmp_path
):
    def spy_write_table(df, *args, **kwargs):
        if "rating" in df.columns:
            written_columns.append(set(df.columns))
        return write_table(df, *args, **kwargs)

    written_columns = []
    write_table(cells, str(tmp_path / "ratings.parquet"))
    write_model(init_factors(spark, N_USERS, N_ITEMS, 8, 0), str(tmp_path))
    monkeypatch.setattr("stratafit.sources.scratch.write_table", spy_write_table)
    steps = (
        predicting.sgd_step(spark, str(tmp_path))
        .orderBy("user_id", "item_id")
        .toArrow()
    )
    np.testing.assert_allclose(
        steps["step"], (100.0 + np.arange(N_CELLS)) ** -0.8, rtol=1e-12
    )
    assert len(written_columns) == 1 and not written_columns[0] & {"n_u", "n_i"}
