"""Test join and row numbering correctness and skew handling with a hot key in a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from stratafit.operators.joins import lookup
from stratafit.operators.ordering import (
    top_per_group,
    with_position,
    with_running_total,
)
from tests.comparing import sorted_rows

N_ROWS = 3000


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 = 0 THEN NULL ELSE id % 500 END AS key"
    )
    return spark.range(0, N_ROWS, numPartitions=6).selectExpr(
        "id", key_expr, "id % 2 AS flag"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 10 AS value")
    joined_df = lookup(skewed, {"key": lookup_df}, how)
    assert sorted_rows(joined_df) == sorted_rows(
        skewed.join(lookup_df, "key", how).select(*joined_df.columns)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_small_input_with_large_lookup_table_matches_plain_join(
    spark, skewed, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    lookup_df = spark.range(0, 100_000, 2).selectExpr("id AS key", "id * 10 AS value")
    joined_df = lookup(skewed, {"key": lookup_df}, how)
    assert sorted_rows(joined_df) == sorted_rows(
        skewed.join(lookup_df, "key", how).select(*joined_df.columns)
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_supports_composite_join_key(skewed):
    counts_df = skewed.groupBy("key", "flag").count()
    joined_df = lookup(skewed, {("key", "flag"): counts_df})
    assert sorted_rows(joined_df) == sorted_rows(
        skewed.join(counts_df, ["key", "flag"]).select(*joined_df.columns)
    )


@pytest.mark.usefixtures("as_if_large")
def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(spark, skewed):
    joined_df = lookup(
        skewed.select("key"), {"key": spark.range(400).toDF("key")}, "left"
    )
    counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert max(row["count"] for row in counts_df.collect()) < N_ROWS / 3 / 2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("group_by", [[], ["key"], ["flag", "key"]])
def test_positions_match_window_row_number(skewed, group_by):
    window = Window.partitionBy(*group_by).orderBy(desc("id"))
    expected_df = skewed.withColumn("position", row_number().over(window) - 1)
    assert sorted_rows(
        with_position(skewed, "position", [desc("id")], group_by)
    ) == sorted_rows(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_match_window_sum(skewed):
    preceding_sum = F.sum("id").over(Window.partitionBy("flag").orderBy("id")) - col(
        "id"
    )
    totals_df = with_running_total(skewed, "before", "id", ["id"], ["flag"])
    assert sorted_rows(totals_df) == sorted_rows(
        skewed.withColumn("before", preceding_sum)
    )


def test_group_limit_is_applied_before_shuffle(skewed, capsys):
    top_per_group(skewed, 2, ["id"], ["key"]).explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
