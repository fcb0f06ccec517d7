"""Explain recommendations by attributing their scores to the user's ratings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    lit,
    struct,
)

from stratafit.functions.arrow import to_lists, to_matrix, to_symmetric
from stratafit.functions.vectors import dot, sum_of_outer_products
from stratafit.model import Model
from stratafit.operators.joins import can_broadcast, lookup
from stratafit.operators.matrix import PAIR_KEY
from stratafit.session import shuffle_partitions, make_task_function
from stratafit.sources.scratch import Scratch, materialize

# Contributions within this tolerance of the maximum count as ties.
TIE_TOLERANCE = 1e-9
# Maximum contributions per user in a single task. Heavier users use distributed aggregation.
MAX_HELD_SHARES = 200_000
# Small enough for a task to sort the rows and their vectors in memory.
ROWS_PER_TASK = 1_000_000
EXPLANATION_SCHEMA = (
    "user_id bigint, item_id bigint,"
    " refit_score double, because_item_id bigint, contribution double"
)


def explain(
    recommendations: DataFrame, cells: DataFrame, model: Model, reg: float
) -> DataFrame:
    """Find the rated item that contributes most to each entry of short recommendation lists.

    Returns ``(user_id, item_id, refit_score, because_item_id, contribution)``. The least-squares
    user vector is linear in the user's ratings, so its prediction for a recommended item,
    ``refit_score``, is a sum of one contribution per cell (Hu, Koren and Volinsky, ICDM 2008).
    The largest contribution is reported, with ties broken by the smallest item id. Users with no
    rated item that has a vector get nulls.
    """
    with Scratch(cells.sparkSession) as scratch:
        recs = scratch.save(recommendations.select(*PAIR_KEY))
        cells = scratch.save(cells.select(*PAIR_KEY, "rating"))
        df = cells.withColumn("is_listed", lit(False)).unionByName(
            recs.withColumn("is_listed", lit(True)), allowMissingColumns=True
        )
        load = expr(
            "count_if(NOT is_listed) * greatest(count_if(is_listed), 1) AS load"
        )
        loads = df.groupBy("user_id").agg(load)
        hot_users = scratch.save(
            loads.where(col("load") > MAX_HELD_SHARES).select("user_id")
        )
        if hot_users.isEmpty():
            return materialize(_explain_by_partition(df, model, reg))
        regular_df = _explain_by_partition(
            lookup(df, {"user_id": hot_users}, "anti"), model, reg
        )
        recs, cells = (
            lookup(table, {"user_id": hot_users}, "semi") for table in (recs, cells)
        )
        skewed_df = _explain_with_joins(scratch.save(recs), cells, model, reg, scratch)
        return materialize(regular_df.unionByName(skewed_df))


def _explain_by_partition(df: DataFrame, model: Model, reg: float) -> DataFrame:
    """Colocate each user's cells and recommendations with one shuffle and explain them locally.

    If the item vectors can be broadcast, they are joined afterwards to keep the shuffle small.
    """
    n_partitions = max(shuffle_partitions(df.sparkSession), df.count() // ROWS_PER_TASK)
    dtypes = {"user_id": "bigint", "item_id": "bigint", "rating": "double"}
    df = df.withColumns({name: col(name).cast(dtype) for name, dtype in dtypes.items()})
    if can_broadcast(model.items, model.rank):
        df = df.repartition(n_partitions, "user_id")
        df = df.join(broadcast(model.items), "item_id", "left")
    else:
        df = lookup(df, {"item_id": model.items}, "left").repartition(
            n_partitions, "user_id"
        )
    df = df.where("is_listed OR h IS NOT NULL").sortWithinPartitions("user_id")
    return df.mapInArrow(
        make_task_function(_explain_sorted, rank=model.rank, reg=reg),
        EXPLANATION_SCHEMA,
    )


def _explain_sorted(
    batches: Iterator[pa.RecordBatch], rank: int, reg: float
) -> Iterator[pa.RecordBatch]:
    """Explain rows sorted by user, buffering each batch's last user as they may span batches."""
    pending = []
    for batch in filter(len, batches):
        user_ids = batch["user_id"].to_numpy()
        if n_complete := int(np.searchsorted(user_ids, user_ids[-1])):
            yield _explain_users(
                pa.concat_batches([*pending, batch[:n_complete]]), rank, reg
            )
            pending = []
        pending.append(batch[n_complete:])
    if pending:
        yield _explain_users(pa.concat_batches(pending), rank, reg)


def _explain_users(batch: pa.RecordBatch, rank: int, reg: float) -> pa.RecordBatch:
    is_listed = batch["is_listed"].to_numpy(zero_copy_only=False)
    recs = batch.filter(is_listed)
    history = batch.filter(~is_listed)
    users, offsets, sizes = np.unique(
        history["user_id"], return_index=True, return_counts=True
    )
    rec_users = recs["user_id"].to_numpy()
    is_explainable = np.isin(rec_users, users) & recs["h"].is_valid().to_numpy(
        zero_copy_only=False
    )
    user_idx = np.searchsorted(users, rec_users[is_explainable])

    h = to_matrix(history["h"], rank).astype(np.float64, copy=False)
    grams = np.stack(
        [np.add.reduceat(h * h[:, [f]], offsets) for f in range(rank)], axis=1
    )
    rec_vectors = to_matrix(recs["h"].filter(is_explainable), rank)
    directions = _solve_by_group(grams + reg * np.eye(rank), user_idx, rec_vectors)

    # Each recommendation gets a contiguous segment of contributions, one per cell of its user.
    counts = sizes[user_idx]
    starts = np.cumsum(counts) - counts
    cell_idx = np.arange(counts.sum()) + np.repeat(offsets[user_idx] - starts, counts)
    dots = np.einsum(
        "nf,nf->n", np.repeat(directions, counts, axis=0), h.take(cell_idx, axis=0)
    )
    contributions = history["rating"].to_numpy()[cell_idx] * dots
    max_contributions = np.maximum.reduceat(contributions, starts)
    below_max = contributions < np.repeat(max_contributions - TIE_TOLERANCE, counts)
    tied_ids = np.where(
        below_max, np.iinfo(np.int64).max, history["item_id"].to_numpy()[cell_idx]
    )
    results = {
        "refit_score": np.add.reduceat(contributions, starts),
        "because_item_id": np.minimum.reduceat(tied_ids, starts),
        "contribution": max_contributions,
    }
    result_idx = pa.array(np.cumsum(is_explainable) - 1, mask=~is_explainable)
    explanations = {
        name: pa.array(values).take(result_idx) for name, values in results.items()
    }
    return pa.record_batch({name: recs[name] for name in PAIR_KEY} | explanations)


def _solve_by_group(
    systems: np.ndarray, group_ids: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Solve each group's system for its targets, factoring once. ``group_ids`` must be sorted."""
    solutions = np.empty(targets.shape)
    groups, offsets, sizes = np.unique(group_ids, return_index=True, return_counts=True)
    for size in np.unique(sizes):
        rows = offsets[sizes == size, None] + np.arange(size)
        solutions[rows] = np.linalg.solve(
            systems[groups[sizes == size]], targets[rows].mT
        ).mT
    return solutions


def _explain_with_joins(
    recs: DataFrame, cells: DataFrame, model: Model, reg: float, scratch: Scratch
) -> DataFrame:
    """Explain recommendations with joins and aggregations, so one user can span many tasks."""
    rank = model.rank

    @arrow_udf("array<double>")
    def solve_directions(products: pa.Array, vectors: pa.Array) -> pa.Array:
        systems = to_symmetric(products, rank) + reg * np.eye(rank)
        return to_lists(
            np.linalg.solve(systems, to_matrix(vectors, rank)[:, :, None])[:, :, 0]
        )

    history = lookup(
        cells.select(*PAIR_KEY, "rating"), {"item_id": model.items}, unique_on=PAIR_KEY
    )
    history = scratch.save(history.withColumnRenamed("item_id", "rated_id"))

    def compute_contributions(directions: DataFrame) -> DataFrame:
        entry = struct(*directions.drop("user_id").columns)
        by_user = directions.groupBy("user_id").agg(
            collect_list(entry).alias("entries")
        )
        joined = lookup(history, {"user_id": scratch.save(by_user)})
        exploded = joined.select(*history.columns, inline("entries"))
        return exploded.withColumn("share", col("rating") * dot("direction", "h", rank))

    grams = history.groupBy("user_id").agg(
        sum_of_outer_products("h", rank).alias("products")
    )
    directions = scratch.save(
        lookup(recs, {"item_id": model.items})
        .join(grams, "user_id")
        .select(*PAIR_KEY, solve_directions("products", "h").alias("direction"))
    )
    totals = scratch.save(
        compute_contributions(directions)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("share").alias("refit_score"), F.max("share").alias("contribution"))
    )
    top_contributors = (
        compute_contributions(directions.join(totals.drop("refit_score"), PAIR_KEY))
        .where(col("share") >= col("contribution") - TIE_TOLERANCE)
        .groupBy(*PAIR_KEY)
        .agg(F.min("rated_id").alias("because_item_id"))
    )
    explained = recs.join(totals, PAIR_KEY, "left").join(
        top_contributors, PAIR_KEY, "left"
    )
    return explained.select(*PAIR_KEY, "refit_score", "because_item_id", "contribution")
