"""Tests for scratch tables, checkpoints and batch table I/O."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from stratafit.errors import InvalidInputError
from stratafit.session import checkpoint_path
from stratafit.sources.filesystem import check_outputs
from stratafit.sources.scratch import LOCAL_FOLDER_ENV_VAR, Scratch, get_checkpoint_dir
from stratafit.sources.tables import read_ratings_table, write_table
from tests.comparing import sorted_rows


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_tables(spark):
    with Scratch(spark) as scratch, Scratch(spark) as other_scratch:
        other_dir = get_table_dir(other_scratch.save(spark.range(1)))
        first_df = scratch.advance("state", spark.range(3))
        second_df = scratch.advance("state", first_df.selectExpr("id + 1 AS id"))
        assert sorted_rows(second_df) == [(1,), (2,), (3,)]
        assert get_table_dir(second_df).is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
        assert other_dir.exists() and not get_table_dir(first_df).exists()
    assert not other_dir.exists() and not get_table_dir(second_df).exists()


def test_superseded_checkpoint_is_removed(spark):
    with Scratch(spark) as scratch:
        first_df = scratch.checkpoint("state", spark.range(2))
        second_df = scratch.checkpoint("state", first_df.selectExpr("id + 1 AS id"))
        old_path, new_path = (
            Path(urlparse(checkpoint_path(df)).path) for df in (first_df, second_df)
        )
        assert sorted_rows(second_df) == [(1,), (2,)]
        assert new_path.exists() and not old_path.exists()
    assert not new_path.exists()


def test_cluster_session_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///checkpoints/"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///checkpoints"


def test_local_session_requires_explicit_checkpoint_dir(monkeypatch):
    local_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    monkeypatch.setenv(LOCAL_FOLDER_ENV_VAR, "/named")
    assert get_checkpoint_dir(local_session) == "/named"
    monkeypatch.delenv(LOCAL_FOLDER_ENV_VAR)
    with pytest.raises(RuntimeError, match=LOCAL_FOLDER_ENV_VAR):
        get_checkpoint_dir(local_session)


@pytest.mark.parametrize(
    "outputs", [["/data"], ["/data/in"], ["/data/in/x"], ["/w", "file:/w/"]]
)
def test_outputs_may_not_overlap_inputs_or_each_other(spark, outputs):
    check_outputs(spark, ["/data/in"], ["/data/in2", None])
    with pytest.raises(ValueError, match="overlaps"):
        check_outputs(spark, ["/data/in"], outputs)


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    for n_rows in (3, 1):
        df = write_table(
            spark.range(n_rows).selectExpr("id", "id AS n"), str(tmp_path), ["n"]
        )
    assert sorted_rows(df) == [(0, 0)]
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="not an earlier output"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_read_ratings_table_validates_schema_and_widens_types(spark, tmp_path):
    source_df = spark.sql(
        "SELECT 1 AS user_id, 2S AS item_id, 3.5F AS rating, 'x' AS note"
    )
    source_df.write.parquet(str(tmp_path / "good"))
    source_df.selectExpr("note AS user_id", "item_id").write.parquet(
        str(tmp_path / "bad")
    )
    ratings_df = read_ratings_table(spark, str(tmp_path / "good"))
    assert [dtype for _, dtype in ratings_df.dtypes[:3]] == [
        "bigint",
        "bigint",
        "double",
    ]
    with pytest.raises(InvalidInputError, match="user_id, rating"):
        read_ratings_table(spark, str(tmp_path / "bad"))
