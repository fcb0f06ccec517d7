"""Build the sparse user-item matrix from rating rows.

A rating is valid if both its ids are positive and its value is finite. A cell is one user and
item pair with a valid rating. A cell of 0 is observed; a pair without a cell is unknown, not 0.
Apart from the filters, the operators here expect valid ratings.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from stratafit.functions.vectors import is_finite
from stratafit.model import ID_COLUMN, explode_sides
from stratafit.operators.joins import has_hot_keys, lookup
from stratafit.operators.ordering import with_position
from stratafit.session import (
    broadcast_threshold,
    get_task_slots,
    estimated_bytes,
    shuffle_partitions,
)
from stratafit.sources.scratch import Scratch

PAIR_KEY = ["user_id", "item_id"]
# Each partition of cached cells shuffles its own partial sums per item, so keep them few and large.
CELLS_PER_PARTITION = 5_000_000
MIN_PARTITIONS = 8


def has_valid_ids() -> Column:
    """Return whether both ids are positive. Never null."""
    return expr(
        "user_id IS NOT NULL AND user_id > 0 AND item_id IS NOT NULL AND item_id > 0"
    )


def is_valid_rating() -> Column:
    """Return whether a row is a valid rating. Never null."""
    return has_valid_ids() & isnotnull("rating") & is_finite("rating")


def valid_ratings(df: DataFrame) -> DataFrame:
    """Return the rows with positive ids and a finite rating."""
    return df.where(is_valid_rating())


def invalid_ratings(df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with a ``reason`` of ``bad_id`` or ``bad_rating``."""
    reason = when(has_valid_ids(), "bad_rating").otherwise("bad_id")
    return df.where(~is_valid_rating()).withColumn("reason", reason)


def valid_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated valid events. Redeliveries are exact duplicates, so any can be kept."""
    return (
        valid_ratings(events)
        .select("event_id", *PAIR_KEY, "rating", *extra_columns)
        .distinct()
    )


def user_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings per user as ``(user_id, n_ratings)``, including repeated pairs."""
    return ratings.groupBy("user_id").agg(count("*").alias("n_ratings"))


def item_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings per item as ``(item_id, n_ratings)``, including repeated pairs."""
    return ratings.groupBy("item_id").agg(count("*").alias("n_ratings"))


def id_counts(df: DataFrame, output_col: str) -> DataFrame:
    """Count rows per ``(side, id)`` for all users and items in a single pass."""
    return (
        df.select(explode_sides())
        .groupBy("side", "id")
        .agg(count("*").alias(output_col))
    )


def rated_ids(df: DataFrame) -> DataFrame:
    """Return the distinct users and items as ``(side, id)``."""
    return df.select(explode_sides()).distinct()


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Return one row ``(max_user_id, max_item_id, n_ratings)``. Ids are indices, so gaps count."""
    return ratings.agg(
        F.max("user_id").alias("max_user_id"),
        F.max("item_id").alias("max_item_id"),
        count("*").alias("n_ratings"),
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, item_id)`` pairs."""
    return ratings.select(*PAIR_KEY).distinct()


def build_cells(ratings: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum the ratings of each pair into cells of ``(user_id, item_id, rating, n_ratings)``."""
    return ratings.groupBy(*PAIR_KEY).agg(
        F.sum("rating").alias("rating"),
        count("*").alias("n_ratings"),
        *extra_aggregates,
    )


def mean_cells(ratings: DataFrame) -> DataFrame:
    """Like ``build_cells``, but averaged, which keeps repeated pairs on the rating scale."""
    return build_cells(ratings).withColumn("rating", expr("rating / n_ratings"))


def rebalance_by_user(cells: DataFrame) -> DataFrame:
    """Cluster cells by user for storage, so repeated per-user sums are computed map-side.

    Spark splits an oversized partition here, so a very active user does not end up in one task.
    """
    return cells.select(*PAIR_KEY, "rating").hint("rebalance", "user_id")


def colocate_by_user(ratings: DataFrame) -> DataFrame:
    """Repartition ratings by user, so building cells and joining them by user share one shuffle.

    The input is returned unchanged if it is small enough to broadcast or is skewed by user.
    """
    spark = ratings.sparkSession
    if estimated_bytes(ratings) <= broadcast_threshold(spark) or has_hot_keys(
        ratings, "user_id"
    ):
        return ratings
    return ratings.repartition(shuffle_partitions(spark), "user_id")


def materialize_by_user(cells: DataFrame, scratch: Scratch) -> DataFrame:
    """Repartition and cache stored cells, so joins and aggregations by user avoid a shuffle.

    Small inputs are returned unchanged. Inputs skewed by user are only rebalanced, and later joins
    still salt the hot keys.
    """
    spark = cells.sparkSession
    if estimated_bytes(cells) <= broadcast_threshold(spark):
        return cells
    if has_hot_keys(cells, "user_id"):
        return scratch.save(cells.hint("rebalance", "user_id"))
    n_partitions = get_partition_count(spark, cells.count())
    return scratch.cache(
        cells.repartition(n_partitions, "user_id").sortWithinPartitions("user_id")
    )


def get_partition_count(spark: SparkSession, n_cells: float) -> int:
    """Return the partition count for ``n_cells``, rounded up to full waves of tasks."""
    n_slots = get_task_slots(spark)
    return max(
        MIN_PARTITIONS, n_slots * math.ceil(n_cells / CELLS_PER_PARTITION / n_slots)
    )


def dense_ids(ratings: DataFrame) -> DataFrame:
    """Return ``(side, id, dense_id)``, numbering each side's ids from 1 in ascending order."""
    numbered = with_position(rated_ids(ratings), "position", ["id"], ["side"])
    return numbered.selectExpr("side", "id", "position + 1 AS dense_id")


def remap_ids(ratings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace the user and item id of every rating using a ``dense_ids`` mapping."""
    tables = {
        column: mapping.where(col("side") == side).selectExpr(
            f"id AS {column}", f"dense_id AS dense_{column}"
        )
        for side, column in ID_COLUMN.items()
    }
    replacements = {column: col(f"dense_{column}") for column in tables}
    return lookup(ratings, tables).withColumns(replacements).select(*ratings.columns)
