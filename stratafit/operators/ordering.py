"""Row positions and running totals within groups of any size.

A window function processes each group in a single task. This module instead range-partitions rows
into sorted runs, which may split a group anywhere, and windows over one summary row per run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from stratafit.sources.scratch import Store, materialize

Order = Sequence[Column | str]


def with_position(
    df: DataFrame,
    output_col: str,
    order_by: Order,
    group_by: Sequence[str] = (),
    store: Store = materialize,
) -> DataFrame:
    """Add each row's zero-based position in its group. ``store`` materializes the sorted runs."""
    runs = store(_sorted_runs(df, order_by, group_by))
    return with_position_from_runs(
        runs, output_col, ["_run"], "_row", group_by, store
    ).select(*df.columns, output_col)


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight_col: str,
    order_by: Order,
    group_by: Sequence[str] = (),
    store: Store = materialize,
) -> DataFrame:
    """Add the running total of ``weight_col`` within each group, excluding the current row."""
    runs = store(_sorted_runs(df, order_by, group_by))
    run_cumsum = F.sum(weight_col).over(
        Window.partitionBy(*group_by, "_run").orderBy("_row")
    )
    total = col("_before_run") + run_cumsum - col(weight_col)
    with_offsets = _with_run_offsets(
        runs, ["_run"], "_row", group_by, col(weight_col), store
    )
    return with_offsets.select(*df.columns, total.alias(output_col))


def with_position_from_runs(
    df: DataFrame,
    output_col: str,
    run_cols: Sequence[str],
    index_col: str,
    group_by: Sequence[str] = (),
    store: Store = materialize,
) -> DataFrame:
    """Add zero-based positions to materialized rows already divided into runs, such as file splits.

    ``run_cols`` order the runs. ``index_col`` must be consecutive within each run, but may start
    at any value.
    """
    position = col("_before_run") + col(index_col) - col("_first_row")
    with_offsets = _with_run_offsets(df, run_cols, index_col, group_by, lit(1), store)
    return with_offsets.select(*df.columns, position.alias(output_col))


def top_per_group(
    df: DataFrame, k: int, order_by: Order, group_by: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows per group, with their one-based row number in ``place``.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= k)


def _sorted_runs(df: DataFrame, order_by: Order, group_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, adding a run id and a row index.

    Range boundaries are resampled on every evaluation, so materialize the result before using it.
    """
    keys = [*group_by, *order_by]
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    id_columns = {"_run": spark_partition_id(), "_row": monotonically_increasing_id()}
    return sorted_df.withColumns(id_columns)


def _with_run_offsets(
    df: DataFrame,
    run_cols: Sequence[str],
    index_col: str,
    group_by: Sequence[str],
    weight: Column,
    store: Store,
) -> DataFrame:
    """Add each group's total weight in preceding runs and its first row index in this run."""
    # Joining on a struct makes the join null-safe for the group columns.
    join_key = struct(*group_by, *run_cols).alias("_key")
    cumulative_weight = F.sum("_weight").over(
        Window.partitionBy(*group_by).orderBy(*run_cols)
    )
    summary = (
        df.groupBy(*group_by, *run_cols)
        .agg(F.sum(weight).alias("_weight"), F.min(index_col).alias("_first_row"))
        .select(
            join_key,
            "_first_row",
            (cumulative_weight - col("_weight")).alias("_before_run"),
        )
    )
    # Materializing tells Spark the summary's size, so a small one is broadcast, avoiding a shuffle.
    return df.select("*", join_key).join(store(summary), "_key", "left")
