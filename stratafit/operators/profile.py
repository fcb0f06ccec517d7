"""Reports on the quality, size and skew of a rating table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    xxhash64,
)

from stratafit.operators.matrix import (
    PAIR_KEY,
    has_valid_ids,
    id_counts,
    is_valid_rating,
    valid_ratings,
)

# 2^14 registers per HyperLogLog sketch give a standard error under 1%.
SKETCH_BITS = 14


def data_quality_by_month(df: DataFrame) -> DataFrame:
    """Count invalid, out-of-range and duplicate raw ratings per month of ``rated_on``.

    A valid row is a duplicate if its pair has another valid row in any month. Subtracting the pairs
    that occur once from the valid count avoids joining the pair counts back to the rows.
    """
    with_month = df.withColumn("month_start", trunc("rated_on", "month"))
    is_valid = is_valid_rating()
    monthly_counts = with_month.groupBy("month_start").agg(
        count("*").alias("n_rows"),
        count_if(~has_valid_ids()).alias("n_bad_id"),
        count_if(has_valid_ids() & ~is_valid).alias("n_bad_rating"),
        count_if(is_valid).alias("n_valid"),
        count_if(is_valid & ~col("rating").between(1, 5)).alias("n_off_scale"),
    )
    singleton_counts = (
        valid_ratings(with_month)
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("n"), F.max("month_start").alias("month"))
        .groupBy("month")
        .agg(count_if(col("n") == 1).alias("n_single"))
    )
    return monthly_counts.join(
        singleton_counts, expr("month_start <=> month"), "left"
    ).select(
        *monthly_counts.columns,
        expr("n_valid - zeroifnull(n_single)").alias("n_repeated"),
    )


def degree_histogram(cells: DataFrame) -> DataFrame:
    """Return ``(side, min_degree, n_ids, n_cells)``, with degrees bucketed by powers of two.

    Bucket 0 holds the unused ids below the maximum id, which are counted without enumerating them.
    """
    bucket = expr("shiftleft(1L, length(bin(degree)) - 1)").alias("min_degree")
    histogram = (
        id_counts(cells, "degree")
        .groupBy("side", bucket)
        .agg(
            count("*").alias("n_ids"),
            F.sum("degree").alias("n_cells"),
            F.max("id").alias("last_id"),
        )
    )
    zero_bucket = (
        histogram.groupBy("side")
        .agg((F.max("last_id") - F.sum("n_ids")).alias("n_ids"))
        .where("n_ids > 0")
        .selectExpr("side", "0L AS min_degree", "n_ids", "0L AS n_cells")
    )
    return histogram.drop("last_id").unionByName(zero_bucket)


def approx_profile(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users, items and cells, per month and overall (``all``).

    ``n_ratings`` is exact. The ratings are scanned once, and only monthly sketches are shuffled.
    """
    keys = {"n_users": "user_id", "n_items": "item_id", "n_cells": xxhash64(*PAIR_KEY)}
    month = coalesce(date_format("rated_on", "yyyy-MM"), lit("unknown"))
    monthly = ratings.groupBy(month.alias("period")).agg(
        count("*").alias("n_ratings"),
        *(hll_sketch_agg(key, SKETCH_BITS).alias(name) for name, key in keys.items()),
    )
    estimates = [hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in keys]
    return (
        monthly.rollup("period")
        .agg(F.sum("n_ratings").alias("n_ratings"), *estimates)
        .fillna({"period": "all"})
    )
