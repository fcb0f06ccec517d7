"""Tests for writing and reading models as positional CSV."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from stratafit.jobs.factorize import export_model
from stratafit.model import Model
from tests.by_hand import entries_to_vectors

FACTORS_SCHEMA = "side string, id long, features array<double>"


def read_part_files(folder):
    return "".join(part.read_text() for part in sorted(folder.glob("part-*")))


def test_failed_export_preserves_both_existing_matrices(spark, tmp_path):
    factors_df = spark.createDataFrame(
        [("W", 1, [1.5]), ("H", 1, [2.5])], FACTORS_SCHEMA
    )
    paths = str(tmp_path / "W"), str(tmp_path / "H")
    export_model(Model(factors_df, 1), *paths)
    failing_expr = expr("if(side = 'W', array(9D), raise_error('lost on purpose'))")
    with pytest.raises(Exception, match="lost on purpose"):
        export_model(Model(factors_df.withColumn("features", failing_expr), 1), *paths)
    assert {path.name: read_part_files(path) for path in tmp_path.iterdir()} == {
        "W": "1.5\n",
        "H": "2.5\n",
    }
    export_model(Model(factors_df.withColumn("features", lit([7.0])), 1), *paths)
    assert read_part_files(tmp_path / "W") == read_part_files(tmp_path / "H") == "7.0\n"
