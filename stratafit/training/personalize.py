"""Update user vectors by applying their events in order, keeping item vectors fixed.

With the item vector fixed, each update is an affine map of the user vector, and affine maps can be
composed. This lets the events of a very active user be spread across tasks: they are split into
segments, each segment after the first is reduced to a single map in parallel, and only those maps
are applied sequentially.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    expr,
    lit,
    size,
    zeroifnull,
)

from stratafit.functions.arrow import to_lists, to_matrix
from stratafit.model import Model
from stratafit.operators.joins import lookup
from stratafit.operators.ordering import with_position
from stratafit.params import TrainingParams
from stratafit.sources.scratch import Scratch

EVENTS_PER_SEGMENT = 4096
# Initial value of every factor for users without an existing vector.
DEFAULT_FACTOR_VALUE = 0.5


def personalize(
    events: DataFrame,
    user_state: DataFrame,
    model: Model,
    params: TrainingParams,
    scratch: Scratch,
    segment_size: int = EVENTS_PER_SEGMENT,
) -> DataFrame:
    """Apply events and return ``(user_id, features, n_events)`` for each updated user.

    Events are applied in ascending ``event_id`` order, skipping those whose item has no vector.
    Each user resumes from their row in ``user_state``, which has the same columns as the result,
    or otherwise starts from the model. A user's n-th event uses the step size for ``t = n - 1``
    and 1/n of the L2 weight. The result depends on data stored in ``scratch``.
    """
    rank = model.rank

    @arrow_udf("array<double>")
    def apply_segment(
        vectors: pa.Array, segments: pa.Array, n_prior: pa.Array
    ) -> pa.Array:
        return _apply_events(
            to_matrix(vectors, rank)[:, :, None].copy(), segments, n_prior, params
        )

    @arrow_udf("array<double>")
    def to_affine_map(segments: pa.Array, n_prior: pa.Array) -> pa.Array:
        identities = np.tile(np.eye(rank, rank + 1), (len(segments), 1, 1))
        return _apply_events(identities, segments, n_prior, params)

    @arrow_udf("array<double>")
    def apply_maps(vectors: pa.Array, map_lists: pa.Array) -> pa.Array:
        return _apply_affine_maps(vectors, map_lists, rank)

    ratings = events.select("event_id", "user_id", "item_id", "rating")
    matched_events = lookup(ratings, {"item_id": model.items}, unique_on=["event_id"])
    segments = (
        with_position(
            matched_events, "position", ["event_id"], ["user_id"], scratch.save
        )
        .withColumn("segment", expr(f"position div {segment_size}"))
        .groupBy("user_id", "segment")
        .agg(
            expr("sort_array(collect_list(struct(position, rating, h)))").alias(
                "events"
            )
        )
        .join(user_state, "user_id", "left")
        .withColumn("n_before", zeroifnull("n_events"))
    )
    initial = coalesce("features", "w", array_repeat(lit(DEFAULT_FACTOR_VALUE), rank))
    first_segments = lookup(
        segments.where("segment = 0"), {"user_id": model.users}, "left", ["user_id"]
    )
    remaining_maps = (
        segments.where("segment > 0")
        .withColumn("map", to_affine_map("events", "n_before"))
        .groupBy("user_id")
        .agg(
            expr("sort_array(collect_list(struct(segment, map))).map").alias("maps"),
            F.sum(size("events")).alias("n_later"),
        )
    )
    updated = apply_maps(
        apply_segment(initial, "events", "n_before"), expr("coalesce(maps, array())")
    )
    return first_segments.join(remaining_maps, "user_id", "left").select(
        "user_id",
        updated.alias("features"),
        expr("n_before + size(events) + zeroifnull(n_later)").alias("n_events"),
    )


def _apply_events(
    states: np.ndarray, segments: pa.Array, n_prior: pa.Array, params: TrainingParams
) -> pa.Array:
    """Apply each segment's updates to the corresponding state.

    A state is either a column vector or an affine map M representing the vector ``M @ (w, 1)``.
    """
    events = pc.list_flatten(segments)
    ratings = events.field("rating").to_numpy()
    item_vectors = to_matrix(events.field("h"), states.shape[1])
    t = (
        events.field("position").to_numpy()
        + n_prior.to_numpy()[pc.list_parent_indices(segments)]
    )
    rates = 2 * params.step_at(t)
    decay_factors = 1 - rates * params.reg / (t + 1)
    for rows, indices in _iter_by_position(segments):
        errors = -np.einsum("nf,nfc->nc", item_vectors[indices], states[rows])
        errors[:, -1] += ratings[indices]
        gradient_steps = (rates[indices, None] * item_vectors[indices])[
            :, :, None
        ] * errors[:, None]
        states[rows] = (
            decay_factors[indices, None, None] * states[rows] + gradient_steps
        )
    return to_lists(states.reshape(len(segments), -1))


def _apply_affine_maps(
    initial_vectors: pa.Array, map_lists: pa.Array, rank: int
) -> pa.Array:
    """Apply each list of affine maps, in order, to the corresponding initial vector."""
    vectors = to_matrix(initial_vectors, rank).copy()
    maps = to_matrix(pc.list_flatten(map_lists), rank * (rank + 1)).reshape(
        -1, rank, rank + 1
    )
    for rows, indices in _iter_by_position(map_lists):
        vectors[rows] = (
            np.vecdot(maps[indices, :, :-1], vectors[rows, None]) + maps[indices, :, -1]
        )
    return to_lists(vectors)


def _iter_by_position(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each position, yield the rows with an element there and its flattened index in each."""
    sizes = pc.list_value_length(lists).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    rows = np.arange(len(sizes))
    for position in range(sizes.max(initial=0)):
        rows = rows[sizes[rows] > position]
        yield rows, offsets[rows] + position
