"""Streaming ingestion of the event feed and triples files into the rating matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from stratafit.model import explode_sides
from stratafit.operators.matrix import PAIR_KEY
from stratafit.sources.batch_tables import AppendTable, UpsertTable
from stratafit.sources.rating_text import (
    accepted_ratings,
    parse_triples,
    rejected_lines,
)
from stratafit.streaming.job import FeedJob, StreamJob


class CellUpserts(FeedJob):
    """Upserts each user-item pair's summed and latest rating, including arbitrarily late events."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "user_id bigint, item_id bigint, rating double, n_events bigint,"
            " latest struct<rated_at timestamp_ntz, event_id bigint, rating double>"
        )
        self._cells = UpsertTable(spark, f"{folder}/cells", schema, self._merge)

    def apply_events(self, batch_name: str, events_df: DataFrame) -> None:
        updates_df = events_df.selectExpr(
            *PAIR_KEY,
            "rating",
            "1L AS n_events",
            "struct(rated_at, event_id, rating) AS latest",
        )
        self._cells.upsert(batch_name, updates_df)

    def cells(self) -> DataFrame:
        """Return ``(user_id, item_id, rating, n_events, latest_event_id, latest_rating)``.

        The latest event is chosen by ``rated_at`` (nulls are oldest), then by highest ``event_id``.
        """
        latest_cols = {
            f"latest_{name}": col(f"latest.{name}") for name in ("event_id", "rating")
        }
        return self._cells.read().withColumns(latest_cols).drop("latest")

    @staticmethod
    def _merge(updates_df: DataFrame) -> DataFrame:
        return updates_df.groupBy(*PAIR_KEY).agg(
            F.sum("rating").alias("rating"),
            F.sum("n_events").alias("n_events"),
            F.max("latest").alias("latest"),
        )


class TripleIngest(StreamJob):
    """Appends valid lines from triples files to ``ratings`` and maintains counts per id."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = AppendTable(
            spark, f"{folder}/ratings", "user_id bigint, item_id bigint, rating double"
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "file_name string, line string, reason string",
        )
        schema = "side string, id bigint, n_ratings bigint, rating_sum double"
        self._counts = UpsertTable(spark, f"{folder}/counts", schema, self._merge)

    def start(self, lines_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the query on a stream of ``(file_name, line)`` rows."""
        return self._run(parse_triples(lines_df), trigger)

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        ratings_df = accepted_ratings(batch_df).drop("layout")
        self.ratings.add(batch_name, ratings_df)
        self.quarantine.add(batch_name, rejected_lines(batch_df).drop("layout"))
        updates_df = ratings_df.select(
            explode_sides(), expr("1L AS n_ratings"), col("rating").alias("rating_sum")
        )
        self._counts.upsert(batch_name, updates_df)

    def counts(self) -> DataFrame:
        """Return per-user and per-item totals as ``(side, id, n_ratings, rating_sum)``."""
        return self._counts.read()

    @staticmethod
    def _merge(updates_df: DataFrame) -> DataFrame:
        return updates_df.groupBy("side", "id").agg(
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("rating_sum").alias("rating_sum"),
        )
