"""Tests for plan side outputs, predicate pushdown and column pruning."""

import json

import pytest

from stratafit.operators.scoring import rerank
from stratafit.plans import grids, models, predicting, profiling, recommending
from stratafit.plans.inputs import Inputs
from tests import by_hand
from tests.comparing import sorted_rows


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.usefixtures("as_if_large")
def test_reindexed_ratings_map_back_to_valid_rows(spark, odd_dir, tmp_path):
    mapping_df = profiling.compact_ids(spark, odd_dir, str(tmp_path))
    original_ids = {
        (side, dense_id): original_id
        for side, original_id, dense_id in mapping_df.collect()
    }
    restored_rows = [
        (original_ids["W", row.user_id], original_ids["H", row.item_id], row.rating)
        for row in spark.read.parquet(str(tmp_path / "ratings")).collect()
    ]
    valid_rows = by_hand.select(odd_dir, "SELECT user_id, item_id, rating FROM valid")
    assert sorted(restored_rows) == sorted(valid_rows)


def test_stratum_partition_can_be_read_independently(spark, odd_dir, tmp_path):
    cells_df = grids.assign_blocks_and_strata(spark, odd_dir, str(tmp_path))
    partition_df = spark.read.parquet(str(tmp_path / "cells" / "stratum=2"))
    assert (
        sorted_rows(partition_df)
        == sorted_rows(cells_df.where("stratum = 2").drop("stratum"))
        != []
    )


def test_export_reports_zero_filled_positions(spark, odd_dir, tmp_path):
    models.write_item_factors(spark, odd_dir, str(tmp_path))
    item_ids = [
        vector_id
        for side, vector_id in by_hand.load_stored_vectors(odd_dir)
        if side == "H"
    ]
    expected = {
        "n_positions": max(item_ids),
        "n_zero_filled": max(item_ids) - len(item_ids),
    }
    assert json.loads((tmp_path / "H.json").read_text()) == expected


def test_recommendations_overwrite_existing_output(spark, odd_dir, empty_dir, tmp_path):
    assert not recommending.recommend_top_items(spark, odd_dir, str(tmp_path)).isEmpty()
    recommending.recommend_top_items(spark, empty_dir, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "recommendations")).isEmpty()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, capsys):
    plan = get_explain_output(profiling.user_counts(spark, odd_dir), capsys)
    assert "GreaterThan(user_id,0)" in plan and "rated_on" not in plan


def test_cell_degrees_has_bounded_join_and_shuffle_counts(spark, odd_dir, capsys):
    grids.cell_degrees(spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == 2 and plan.count("Exchange hashpartitioning") <= 7


def test_rerank_result_is_unchanged_when_request_exceeds_rows_per_task(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    args = inputs.table("score_requests"), inputs.model(), inputs.ratings()
    assert sorted_rows(rerank(*args, rows_per_task=1)) == sorted_rows(rerank(*args))


def test_sampled_loss_samples_cells_before_shuffle(spark, odd_dir, capsys):
    plan = get_explain_output(predicting.sampled_loss(spark, odd_dir), capsys)
    assert plan.index("loss sample") < plan.index("partial_sum(rating")
