"""Incrementally update the stored sparse matrix from the rating feed in daily batches."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from stratafit.operators.matrix import (
    PAIR_KEY,
    build_cells,
    invalid_ratings,
    valid_ratings,
)
from stratafit.session import run_concurrently
from stratafit.sources.batch_tables import AppendTable, UpsertTable
from stratafit.sources.commits import numbered
from stratafit.sources.scratch import Scratch
from stratafit.sources.tables import SCHEMAS

HISTORY = "history"
CELL_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, n_ratings bigint, n_events bigint,"
    " event_id bigint"
)


class CellStore:
    """Incremental cell table that matches a full rebuild from the history and all merged events.

    Merges are idempotent, and days may arrive out of order or in parts. A redelivered event keeps
    its original ``received_at``, so deduplication only needs to check that day's earlier batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._cells = UpsertTable(
            spark, f"{folder}/cells", CELL_SCHEMA, _aggregate_changes
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['rating_feed']}, reason string"
        )

    def start_from(self, ratings: DataFrame) -> None:
        """Bootstrap the store from valid historical ratings, unless they are already loaded."""
        self._cells.add(
            HISTORY, build_cells(ratings).withColumn("n_events", expr("0L"))
        )

    def merge(self, feed: DataFrame) -> list[datetime.date]:
        """Upsert a feed as one batch per received date, and return the dates with new events."""
        events = feed.distinct()
        _append_new_events(
            self.quarantine,
            self.quarantine.batches(),
            "invalid",
            invalid_ratings(events),
        )
        with Scratch(self._spark) as scratch:
            changes = valid_ratings(events).selectExpr(
                *PAIR_KEY,
                "rating",
                "1L AS n_ratings",
                "1L AS n_events",
                "event_id",
                "date(received_at) AS day",
            )
            daily_changes = scratch.save(changes.hint("rebalance", "day"), ["day"])
            days = sorted(
                row.day for row in daily_changes.select("day").distinct().collect()
            )
            existing_batches = self._cells.batches()

            def upsert_day(day: datetime.date) -> bool:
                batch = daily_changes.where(col("day") == day).drop("day")
                return _append_new_events(
                    self._cells, existing_batches, day.isoformat(), batch
                )

            results = run_concurrently(self._spark, upsert_day, days)
        self._cells.compact()
        return [
            day
            for day, has_new_events in zip(days, results, strict=True)
            if has_new_events
        ]

    def cells(self) -> DataFrame:
        """Return the current cells as ``(user_id, item_id, rating, n_ratings, status)``.

        ``status`` is ``kept`` for cells only in the history, ``inserted`` for cells only in the
        feed, and ``updated`` for cells in both.
        """
        status = (
            when(col("n_events") == 0, "kept")
            .when(col("n_events") == col("n_ratings"), "inserted")
            .otherwise("updated")
        )
        return self._cells.read().withColumn("status", status).drop("n_events")


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("rating", "n_ratings", "n_events")]
    return changes.groupBy(*PAIR_KEY).agg(*sums)


def _append_new_events(
    table: AppendTable, existing_batches: list[str], prefix: str, events: DataFrame
) -> bool:
    """Deduplicate events against prior batches under ``prefix`` and append the rest as a batch."""
    prior_batches = [name for name in existing_batches if name.startswith(f"{prefix}.")]
    if prior_batches:
        events = events.join(table.read_batches(prior_batches), "event_id", "anti")
        if events.isEmpty():
            return False
    return table.add(f"{prefix}.{numbered(len(prior_batches))}", events)
