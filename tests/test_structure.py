"""Edge case tests for k-cores, connected components, singular values and clustering."""

import random

import numpy as np
import pytest

from stratafit.operators import components, graph
from stratafit.operators.clustering import cluster_vectors
from stratafit.operators.spectrum import leading_singular_values
from stratafit.session import create_small_df
from tests import by_hand
from tests.comparing import sorted_rows

PAIRS_SCHEMA = "user_id long, item_id long"


def make_path_graph(ids):
    """Return the edges of a path graph in which user n rates item n and the next item."""
    return [(n, n) for n in ids] + list(zip(ids, ids[1:]))


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_merge_long_paths_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 20)
    star_pairs = [(user, 999) for user in range(500, 600)]
    swapped_id_pairs = [(700, 701), (701, 700), (701, 700)]
    pairs = (
        make_path_graph(range(1, 150))
        + star_pairs
        + swapped_id_pairs
        + [(2**63 - 1, 2**63 - 1)]
    )
    random.Random(1).shuffle(pairs)
    components_df = graph.connected_components(
        create_small_df(spark, pairs, PAIRS_SCHEMA)
    )
    assert sorted_rows(components_df) == by_hand.components(pairs)


@pytest.mark.usefixtures("as_if_large")
def test_k_core_prunes_until_convergence(spark):
    pairs = (
        [(user, item) for user in (1, 2) for item in (1, 2)]
        + [(1, 3)]
        + make_path_graph(range(3, 6))
    )
    core_df = graph.k_core(create_small_df(spark, pairs, PAIRS_SCHEMA), 2)
    assert sorted_rows(core_df) == [
        ("H", 1, 2, 2),
        ("H", 2, 2, 2),
        ("W", 1, 2, 3),
        ("W", 2, 2, 2),
    ]


def test_k_core_can_be_empty(spark):
    assert graph.k_core(
        create_small_df(spark, [(1, 1), (1, 2), (2, 1)], PAIRS_SCHEMA), 2
    ).isEmpty()


@pytest.mark.parametrize(
    "ratings", [[1.0, 5.0, 2.0, 4.5, 3.0], [3.0] * 5], ids=["rank 3", "flat"]
)
def test_singular_values_beyond_the_rank_are_zero(spark, ratings):
    users, items = [1, 1, 2, 3, 7], [1, 2, 2, 4, 1]
    dense = np.zeros((8, 8))
    dense[users, items] = ratings - np.mean(ratings)
    cells_df = create_small_df(
        spark, zip(users, items, ratings, strict=True), f"{PAIRS_SCHEMA}, rating double"
    )
    _, values, energies = zip(
        *sorted_rows(leading_singular_values(cells_df, 8)), strict=True
    )
    np.testing.assert_allclose(values, np.linalg.svdvals(dense), atol=1e-6)
    np.testing.assert_allclose(energies, np.sum(dense**2))


@pytest.mark.parametrize(("n_distinct", "n_found"), [(3, 3), (7, 5)])
def test_clusters_are_nonempty_with_duplicate_vectors(spark, n_distinct, n_found):
    points = [[0.1, 0.7]] * 200 + [[0.1 + n * 1e-7, 0.7] for n in range(1, n_distinct)]
    vectors_df = create_small_df(
        spark, enumerate(points), "id long, features array<double>"
    )
    assignments_df, clusters_df = cluster_vectors(vectors_df, 2, n_segments=5)
    labels = [label for _, label, _ in sorted_rows(assignments_df)]
    assert len(set(labels[:200])) == 1
    assert sorted_rows(clusters_df.drop("mean")) == [
        (n, labels.count(n)) for n in range(n_found)
    ]
    assert set(labels) == set(range(n_found))
