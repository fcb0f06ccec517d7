"""Check randomized and approximate plans against their error bounds on the sample tables."""

import math
from collections import defaultdict

import numpy as np
import pytest

from stratafit.plans import (
    evaluating,
    grids,
    models,
    predicting,
    profiling,
    recommending,
)
from tests import by_hand
from tests.comparing import sorted_rows


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def get_factor_matrix(vectors, side):
    ids = sorted(node_id for node_side, node_id in vectors if node_side == side)
    return ids, np.array([vectors[side, node_id] for node_id in ids])


def collect_matches_by_query(df):
    """Return (target, score) matches per query, validating ranks, score order and uniqueness."""
    matches = defaultdict(list)
    for query, rank, target, score in sorted_rows(df):
        assert rank == len(matches[query]) + 1
        assert all(
            target != prev_target and score <= prev_score
            for prev_target, prev_score in matches[query]
        )
        matches[query].append((target, score))
    return matches


def test_initial_factors_are_uniform_and_independent(spark, tables):
    vectors = by_hand.entries_to_vectors(models.init_factors(spark, tables))
    for side, size in by_hand.select(
        tables, "SELECT side, max(id) FROM cell_ends GROUP BY 1"
    ):
        ids, matrix = get_factor_matrix(vectors, side)
        assert ids == list(range(1, size + 1))
        assert 0 <= matrix.min() and matrix.max() < 1
        uniform_quantiles = np.array(ids)[:, None] / size
        assert np.abs(
            np.sort(matrix, axis=0) - uniform_quantiles
        ).max() < 3 / math.sqrt(size)
        assert np.abs(np.corrcoef([ids, *matrix.T]) - np.eye(5)).max() < 5 / math.sqrt(
            size
        )


def test_training_schedule_is_reshuffled_each_epoch(spark, tables):
    schedule = grids.visit_order(spark, tables).toArrow().to_pandas()
    pairs = by_hand.select(tables, "SELECT user_id, item_id FROM cells ORDER BY ALL")
    expected = by_hand.group_by_block(pairs, by_hand.block_map(pairs, 7))
    for _, epoch_rows in schedule.groupby("epoch"):
        strata = epoch_rows[["stratum", "stratum_pos"]].drop_duplicates()
        assert sorted(strata.stratum) == sorted(strata.stratum_pos) == list(range(7))
    for block, rows in schedule.groupby(["user_block", "item_block"]):
        positions = rows.pivot(
            index=["user_id", "item_id"], columns="epoch", values="cell_pos"
        )
        n = len(positions)
        assert list(positions.index) == expected.pop(block)
        assert set(rows.stratum) == {(block[0] - block[1]) % 7}
        assert sorted(positions[0]) == sorted(positions[1]) == list(range(n))
        if n >= 100:
            correlations = positions.reset_index().rank().corr().to_numpy() - np.eye(4)
            assert np.abs(correlations[2:]).max() < 5 / math.sqrt(n)
    assert not expected


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact = by_hand.select(
        tables,
        """SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT item_id),
                  count(DISTINCT (user_id, item_id))
           FROM (SELECT *, unnest(['all', coalesce(strftime(rated_on, '%Y-%m'), 'unknown')]) period
                 FROM valid)
           GROUP BY 1 ORDER BY 1""",
    )
    estimated = sorted_rows(profiling.approx_matrix_profile(spark, tables))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_error_quantiles_are_within_half_a_percent_of_their_rank(spark, tables):
    exact = by_hand.select(
        tables,
        "SELECT item_id, list_sort(list(abs(error))) FROM scored GROUP BY 1 ORDER BY 1",
    )
    estimated = sorted_rows(evaluating.approx_error_quantiles(spark, tables))
    for (item, n, *estimates), (expected_item, errors) in zip(
        estimated, exact, strict=True
    ):
        assert (item, n) == (expected_item, len(errors))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = math.floor((quantile - 0.005) * n)
            high = math.ceil((quantile + 0.005) * n)
            assert errors[max(low, 1) - 1] <= estimate <= errors[min(high, n) - 1]


def test_sampled_loss_approximates_exact_loss(spark, tables):
    [(n, sse, sum_fourth_powers)] = by_hand.select(
        tables, "SELECT count(*), sum(pow(error, 2)), sum(pow(error, 4)) FROM scored"
    )
    [(n_sampled, estimate)] = sorted_rows(predicting.sampled_loss(spark, tables))
    assert abs(n_sampled - n / 10) <= 1.5 * math.sqrt(n)
    assert abs(estimate - sse) <= 15 * math.sqrt(sum_fourth_powers)


def test_singular_value_errors_are_within_two_percent_of_largest_value(spark, tables):
    users, items, values = map(
        np.array, zip(*by_hand.select(tables, "FROM mean_cells"))
    )
    dense = np.zeros((users.max() + 1, items.max() + 1))
    dense[users, items] = values - values.mean()
    exact = np.sqrt(np.linalg.eigvalsh(dense.T @ dense)[::-1][:8])
    ranks, estimates, energies = zip(
        *sorted_rows(profiling.matrix_spectrum(spark, tables))
    )
    assert ranks == tuple(range(1, 9)) and list(estimates) == sorted(
        estimates, reverse=True
    )
    np.testing.assert_allclose(estimates, exact, atol=0.02 * exact[0])
    np.testing.assert_allclose(energies, np.sum(dense**2), rtol=1e-10)


def test_approximate_recommendations_meet_recall_threshold(spark, tables):
    factors = by_hand.load_stored_vectors(tables)
    ids, matrix = get_factor_matrix(factors, "H")
    items = np.array(ids)
    rated = dict(
        by_hand.select(tables, "SELECT user_id, list(item_id) FROM cells GROUP BY 1")
    )
    matches = collect_matches_by_query(recommending.approx_top_items(spark, tables))
    hits = []
    for user, vector in zip(*get_factor_matrix(factors, "W"), strict=True):
        scores = matrix @ vector
        is_unrated = ~np.isin(items, rated.get(user, []))
        top_scores = np.sort(scores[is_unrated])[-10:]
        assert len(matches[user]) == len(top_scores)
        for item, score in matches.pop(user):
            index = items.searchsorted(item)
            assert items[index] == item and is_unrated[index]
            assert math.isclose(score, scores[index], abs_tol=1e-9)
            hits.append(score >= top_scores[0] - 1e-9)
    assert not matches and np.mean(hits) >= 0.9


def test_approximate_neighbors_meet_recall_threshold(spark, tables):
    factors = {
        node: x for node, x in by_hand.load_stored_vectors(tables).items() if x.any()
    }
    users, matrix = get_factor_matrix(factors, "W")
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    index_by_user = {user: index for index, user in enumerate(users)}
    matches = collect_matches_by_query(recommending.approx_similar_users(spark, tables))
    hits = []
    for user, vector in zip(users, matrix, strict=True):
        similarities = matrix @ vector
        similarities[index_by_user[user]] = -2
        fifth_highest = np.partition(similarities, -5)[-5]
        assert len(matches[user]) == 5
        for neighbor, similarity in matches.pop(user):
            assert math.isclose(
                similarity, similarities[index_by_user[neighbor]], abs_tol=1e-9
            )
            hits.append(similarity >= fifth_highest - 1e-9)
    assert not matches and np.mean(hits) >= 0.8


def test_user_clusters_are_compact_and_converged(spark, tables, tmp_path):
    users, matrix = get_factor_matrix(by_hand.load_stored_vectors(tables), "W")
    assignments = sorted_rows(models.cluster_users(spark, tables, str(tmp_path)))
    ids, labels, distances = map(np.array, zip(*assignments))
    centroids = np.array([matrix[labels == label].mean(axis=0) for label in range(16)])
    centroid_distances = ((matrix[:, None] - centroids) ** 2).sum(axis=2)
    assert list(ids) == users and set(labels) == set(range(16))
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(ids)), labels], atol=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.95
    assert distances.sum() <= ((matrix - matrix.mean(axis=0)) ** 2).sum() / 2
    _, saved_centroids, sizes = zip(
        *sorted_rows(spark.read.parquet(str(tmp_path / "segments")))
    )
    np.testing.assert_allclose(saved_centroids, centroids, atol=1e-9)
    assert list(sizes) == np.bincount(labels).tolist()
