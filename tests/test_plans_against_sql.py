"""Compare every plan expressible in SQL against its reference query in DuckDB."""

import pytest

from stratafit.plans import (
    deliveries,
    evaluating,
    grids,
    models,
    predicting,
    profiling,
    recommending,
    refitting,
)
from stratafit.session import configured
from tests.background import computed_ahead
from tests.comparing import assert_same_table, run_sql
from tests.conftest import LARGE_DATA_CONF

SQL_BY_PLAN = {
    deliveries.input_reject_report: deliveries.REJECT_REPORT_SQL,
    profiling.user_counts: profiling.USER_COUNTS_SQL,
    profiling.item_counts: profiling.ITEM_COUNTS_SQL,
    profiling.matrix_shape: profiling.MATRIX_SHAPE_SQL,
    profiling.build_cells: profiling.CELLS_SQL,
    profiling.ratings_health_by_month: profiling.DATA_QUALITY_BY_MONTH_SQL,
    profiling.degree_histogram: profiling.DEGREE_HISTOGRAM_SQL,
    profiling.compact_ids: profiling.DENSE_IDS_SQL,
    grids.assign_blocks_and_strata: grids.STRATIFIED_CELLS_SQL,
    grids.block_grid: grids.BLOCK_GRID_SQL,
    grids.cell_degrees: grids.CELL_DEGREES_SQL,
    grids.block_count_plan: grids.GRID_COMPARISON_SQL,
    grids.balanced_blocks: grids.BALANCED_BLOCKS_SQL,
    models.assemble_factors: models.MATRICES_SQL,
    models.write_user_factors: models.USER_MATRIX_SQL,
    models.write_item_factors: models.ITEM_MATRIX_SQL,
    models.import_factor_csv: models.EXPORTED_ENTRIES_SQL,
    predicting.predict_pairs: predicting.PREDICTIONS_SQL,
    predicting.rerank_requests: predicting.RERANKED_REQUESTS_SQL,
    predicting.model_loss: predicting.LOSS_SQL,
    predicting.block_loss: predicting.BLOCK_LOSS_SQL,
    predicting.sgd_step: predicting.SGD_STEP_SQL,
    predicting.objective_gradient: predicting.GRADIENT_SQL,
    evaluating.model_audit: evaluating.AUDIT_SQL,
    evaluating.worst_fit_cells: evaluating.WORST_FIT_SQL,
    evaluating.compare_models: evaluating.MODEL_COMPARISON_SQL,
    evaluating.prediction_calibration: evaluating.CALIBRATION_SQL,
    evaluating.feed_error_by_activity: evaluating.ERROR_BY_ACTIVITY_SQL,
    recommending.recommend_top_items: recommending.TOP_ITEMS_SQL,
    recommending.audience_top_users: recommending.AUDIENCE_SQL,
    recommending.similar_items: recommending.SIMILAR_ITEMS_SQL,
    recommending.item_exposure: recommending.EXPOSURE_SQL,
    recommending.ranking_quality: recommending.RANKING_QUALITY_SQL,
    refitting.bias_baseline: refitting.BIASES_SQL,
}


@pytest.fixture(scope="module", params=["data_dir", "odd_dir", "empty_dir"])
def tables(request, spark):
    with configured(spark, LARGE_DATA_CONF if request.param == "odd_dir" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, tables):
    with computed_ahead(
        lambda plan: plan(spark, tables).toArrow(), SQL_BY_PLAN
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(tables, result_of, plan):
    assert_same_table(result_of(plan), run_sql(tables, SQL_BY_PLAN[plan]))
