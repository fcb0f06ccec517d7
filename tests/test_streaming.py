"""Test streaming jobs with a crash injected after a batch is written but before it is committed."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from stratafit.model import Model
from stratafit.params import TrainingParams
from stratafit.session import create_small_df
from stratafit.sources.scratch import Scratch
from stratafit.training.personalize import personalize
from tests import by_hand
from tests.by_hand import assert_same_vectors

STORED_FACTORS = {
    ("W", 1): np.array([1.0, 0.5]),
    ("W", 2): np.array([0.5, 2.0]),
    ("H", 1): np.array([2.0, 1.0]),
    ("H", 2): np.array([2.0, 1.0]),
    ("H", 3): np.array([0.0, 1.0]),
}


def at(hours):
    """Return the base timestamp plus `hours`. DST starts at hour 22 in the session time zone."""
    return None if hours is None else datetime(2025, 3, 8, 12) + timedelta(hours=hours)


def make_event(event_id, user, item, rating, rated_hour):
    return event_id, user, item, rating, at(rated_hour), at(event_id)


# The second batch has a duplicate, a very late event, tied and null timestamps and an unknown item.
EVENT_BATCHES = [
    [
        make_event(1, 1, 1, 4.0, 1),
        make_event(2, 2, 3, 3.0, 2),
        make_event(3, None, 1, 2.0, 3),
    ],
    [
        make_event(1, 1, 1, 4.0, 1),
        make_event(3, None, 1, 2.0, 3),
        make_event(30, 1, 1, 1.0, -500),
    ]
    + [
        make_event(31, 2, 3, 5.0, 2),
        make_event(32, 7, 2, 2.0, None),
        make_event(33, 8, 9, 3.0, 3),
    ]
    + [make_event(34, 1, 1, math.nan, 34)],
]


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure("spark.sql.shuffle.partitions", 2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(*node, vector) for node, vector in STORED_FACTORS.items()]
    return Model(
        create_small_df(spark, rows, "side string, id long, features array<double>"), 2
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def process_available_batches(job, *sources, **options):
    job.start(
        *(source.stream for source in sources), availableNow=True, **options
    ).awaitTermination()
    return job


def run_with_crash_recovery(job_factory, *sources, **options):
    """Process batch 0, crash at the end of batch 1, then recover with a new job instance."""
    for source in sources:
        source.land(0)
    failing_job = process_available_batches(job_factory(), *sources, **options)

    def apply_and_fail(name, batch):
        type(failing_job).apply(failing_job, name, batch)
        raise RuntimeError("the process is lost")

    failing_job.apply = apply_and_fail
    for source in sources:
        source.land(1)
    with pytest.raises(StreamingQueryException, match="the process is lost"):
        process_available_batches(failing_job, *sources, **options)
    return process_available_batches(job_factory(), *sources, **options)


def assert_personalized(df, events):
    vectors, counts = by_hand.personalize_users(events, STORED_FACTORS)
    rows = df.collect()
    assert {row.user_id: row.n_events for row in rows} == counts
    assert_same_vectors(
        {("W", row.user_id): np.array(row.features) for row in rows}, vectors
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_user_events_are_applied_in_order_across_segments(spark, model):
    rng = random.Random(8)
    events = [
        (event_id, rng.choice([1, 1, 1, 2, 9]), rng.randint(1, 4), 5 * rng.random())
        for event_id in rng.sample(range(200), 200)
    ]
    events_df = create_small_df(
        spark, events, "event_id long, user_id long, item_id long, rating double"
    )
    empty_state_df = create_small_df(
        spark, [], "user_id long, features array<double>, n_events long"
    )
    with Scratch(spark) as scratch:
        updated_df = personalize(
            events_df, empty_state_df, model, TrainingParams(), scratch, segment_size=6
        )
        assert_personalized(updated_df, events)
