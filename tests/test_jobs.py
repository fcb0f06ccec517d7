"""End-to-end tests for jobs and the CLI, using files on disk. Malformed lines are synthetic."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from stratafit.cli import main
from stratafit.plans.catalog import available_plans
from stratafit.sources.scratch import get_checkpoint_dir
from stratafit.sources.tables import read_model
from tests.by_hand import entries_to_vectors
from tests.comparing import sorted_rows

# A rank-1 matrix with about two thirds of its cells observed.
TRUE_RATINGS = np.outer(1 + np.arange(30) % 2, 1 + np.arange(20) % 3 / 2) * 2
OBSERVED_MASK = np.random.default_rng(0).random(TRUE_RATINGS.shape) < 2 / 3
TRIPLES_CSV = "".join(
    f"{u + 1},{i + 1},{TRUE_RATINGS[u, i]:.0f}\n" for u, i in np.argwhere(OBSERVED_MASK)
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def read_matrix(folder):
    lines = [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().split()
    ]
    return np.loadtxt(lines, delimiter=",")


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "in.csv").write_text(TRIPLES_CSV)
    return tmp_path / "in.csv", tmp_path / "W", tmp_path / "H"


def test_factorize_recovers_true_ratings_and_exported_model_scores_pairs(
    spark, tmp_path, paths
):
    assert run("factorize", 2, 2, 4, 0.7, 0.01, *paths) == 0
    predicted = read_matrix(paths[1]) @ read_matrix(paths[2])
    assert (
        np.sqrt(np.mean((predicted - TRUE_RATINGS)[~OBSERVED_MASK] ** 2))
        < 0.2 * TRUE_RATINGS.std()
    )

    pairs_path, scores_path, report_path = (
        tmp_path / name for name in ("pairs", "scores", "report")
    )
    pairs_df = spark.createDataFrame([(3, 20), (31, 1)], "user_id long, item_id long")
    pairs_df.write.parquet(str(pairs_path))
    assert run("score", 2, *paths[1:], pairs_path, scores_path, report_path) == 0
    expected = [(3, 20, pytest.approx(predicted[2, 19])), (31, 1, None)]
    assert sorted_rows(spark.read.parquet(str(scores_path))) == expected


def test_item_files_and_triples_produce_same_model(spark, tmp_path, paths):
    (tmp_path / "items").mkdir()
    for item, observed in enumerate(OBSERVED_MASK.T):
        lines = (
            f"{user + 1},{TRUE_RATINGS[user, item]:.0f},x\n"
            for user in np.flatnonzero(observed)
        )
        (tmp_path / "items" / f"{item}.txt").write_text(
            f"{item + 1}:\n{''.join(lines)}"
        )
    item_job_paths = tmp_path / "items", tmp_path / "W2", tmp_path / "H2"
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path) / "stratafit"
    tables_before = set(checkpoint_dir.glob("*"))
    for job_paths in (paths, item_job_paths):
        assert run("factorize", 2, 2, 1, 0.7, 0.01, *job_paths) == 0
    for triples_output, items_output in zip(paths[1:], item_job_paths[1:], strict=True):
        np.testing.assert_array_equal(
            read_matrix(triples_output), read_matrix(items_output)
        )
    assert (
        len(set(checkpoint_dir.glob("*")) - tables_before) == 2
    ), "only the returned models may stay"


def test_converge_prints_pass_count_excluding_final_pass(paths, capsys):
    assert run("converge", 2, 1, 2, 0.7, 0.01, *paths) == 0
    assert capsys.readouterr().out == "1\n"
    assert (read_matrix(paths[1]) @ read_matrix(paths[2])).shape == TRUE_RATINGS.shape


@pytest.mark.parametrize(
    ("text", "rank", "beta", "status", "message"),
    [
        (TRIPLES_CSV, 2, 0, 1, "not finite"),
        (TRIPLES_CSV, 0, 0.8, 2, "rank must be"),
        ("1,2,3\n1,2\n", 2, 0.8, 2, "field_count"),
        ("", 2, 0.8, 2, "no valid ratings"),
    ],
    ids=["diverged", "bad rank", "bad line", "empty"],
)
def test_failed_job_preserves_existing_output(
    paths, capsys, text, rank, beta, status, message
):
    paths[0].write_text(text)
    paths[1].write_text("earlier")
    assert run("factorize", rank, 1, 1, beta, 0.1, *paths) == status
    assert message in capsys.readouterr().err
    assert paths[1].read_text() == "earlier" and not paths[2].exists()


def test_job_refuses_to_overwrite_input(tmp_path, paths):
    assert run("factorize", 2, 1, 1, 0.8, 0.1, paths[0], tmp_path, paths[2]) == 2
    assert paths[0].read_text() == TRIPLES_CSV


def test_factorize_table_writes_model_and_quarantines_invalid_rows(
    spark, odd_dir, tmp_path
):
    model_path = tmp_path / "model"
    quarantine_path = tmp_path / "bad"
    assert (
        run(
            "factorize-table",
            2,
            1,
            1,
            0.8,
            0.1,
            f"{odd_dir}/ratings.parquet",
            model_path,
            quarantine_path,
        )
        == 0
    )
    side_counts_df = (
        read_model(spark, str(model_path), 2).factors.groupBy("side").count()
    )
    assert sorted_rows(side_counts_df) == [("H", 17), ("W", 42)]
    reason_counts_df = (
        spark.read.parquet(str(quarantine_path)).groupBy("reason").count()
    )
    assert sorted_rows(reason_counts_df) == [("bad_id", 10), ("bad_rating", 8)]


def test_load_is_idempotent(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,2,3\n1,2,3\nbroken\n")
    table_path = tmp_path / "table"
    quarantine_path = tmp_path / "bad"
    for _ in range(2):
        assert (
            run("load", tmp_path / "a.csv", table_path, "--quarantine", quarantine_path)
            == 0
        )
        assert (
            sorted_rows(spark.read.parquet(str(table_path)))
            == [("triples", 1, 2, 3)] * 2
        )
        assert spark.read.parquet(str(quarantine_path)).count() == 1


def test_plans_are_listed_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    assert run("plans") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(available_plans()) > 50
    assert run("plan", "import_factor_csv", odd_dir, tmp_path) == 0
    quarantined_df = (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .where("side = 'W'")
        .select("id")
    )
    assert sorted_rows(quarantined_df) == [(3,), (5,), (6,), (7,), (11,), (12,)]
    assert (tmp_path / "result").exists()
    assert run("plan", "no_such_plan", odd_dir, tmp_path) == 2
