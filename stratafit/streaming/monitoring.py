"""Monitor a deployed model against incoming ratings."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratafit.model import Model
from stratafit.operators.matrix import PAIR_KEY, has_valid_ids, valid_ratings
from stratafit.operators.scoring import predict, with_errors
from stratafit.sources.batch_tables import AppendTable, UpsertTable
from stratafit.streaming.job import FeedJob, StreamJob
from stratafit.streaming.sources import with_watermark


class DailyError(FeedJob):
    """Tracks model error and coverage per ``rated_at`` date. Late events update past dates."""

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        super().__init__(spark, folder)
        self._model = model
        schema = (
            "rated_on date, n_events bigint, n_late bigint, n_scored bigint,"
            " error_sum double, squared_sum double"
        )
        self._days = UpsertTable(spark, f"{folder}/days", schema, self._merge)

    def apply_events(self, batch_name: str, events_df: DataFrame) -> None:
        timestamped_df = events_df.where("rated_at IS NOT NULL")
        updates_df = with_errors(
            timestamped_df, self._model, "left", ["event_id"]
        ).selectExpr(
            "date(rated_at) AS rated_on",
            "1L AS n_events",
            "bigint(received_at > rated_at + INTERVAL 24 HOURS) AS n_late",
            "bigint(error IS NOT NULL) AS n_scored",
            "error AS error_sum",
            "error * error AS squared_sum",
        )
        self._days.upsert(batch_name, updates_df)

    def days(self) -> DataFrame:
        """Return daily metrics as ``(rated_on, n_events, n_late, n_scored, mean_error, rmse)``.

        An event is late if it is received more than 24 hours after ``rated_at``.
        """
        return self._days.read().selectExpr(
            "* EXCEPT (error_sum, squared_sum)",
            "try_divide(error_sum, n_scored) AS mean_error",
            "sqrt(try_divide(squared_sum, n_scored)) AS rmse",
        )

    @staticmethod
    def _merge(updates_df: DataFrame) -> DataFrame:
        date_col, *metric_cols = updates_df.columns
        return updates_df.groupBy(date_col).agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )


class RequestOutcomes(StreamJob):
    """Joins each requested user-item pair to its ratings in the following 24 hours.

    ``matches`` has columns ``(request_id, event_id, user_id, item_id, rating, prediction)``, with
    at most one row per request-event pair.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        super().__init__(spark, folder)
        self._model = model
        schema = (
            "request_id bigint, event_id bigint, user_id bigint, item_id bigint, rating double,"
            " prediction double"
        )
        self.matches = AppendTable(spark, f"{folder}/matches", schema)

    def start(
        self,
        requests_df: DataFrame,
        feed_df: DataFrame,
        max_lateness: datetime.timedelta | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start or resume the stream-stream join.

        By default, arbitrarily late rows still match, so the join keeps all rows in state. Setting
        ``max_lateness`` bounds the state, and rows that arrive later than that are not matched.
        """
        candidates_df = requests_df.where(has_valid_ids())
        candidates_df = with_watermark(
            candidates_df, "requested_at", "asked", max_lateness
        ).dropDuplicates()
        ratings_df = (
            valid_ratings(feed_df).where("rated_at IS NOT NULL").drop("received_at")
        )
        ratings_df = with_watermark(
            ratings_df, "rated_at", "rated", max_lateness
        ).dropDuplicates()

        # Add the date to the join key to reduce skew from frequently requested pairs.
        candidates_df = candidates_df.selectExpr("*", "date(requested_at) AS day")
        ratings_df = ratings_df.selectExpr(
            "*", "explode(array(date(rated_at) - 1, date(rated_at))) AS day"
        )
        match_condition = (
            "rated_at >= requested_at AND rated_at < requested_at + INTERVAL 24 HOURS"
        )
        # State eviction uses absolute time, and a day in the session time zone can last 25 hours.
        retention_condition = "rated >= asked AND rated < asked + INTERVAL 26 HOURS"
        matched_df = (
            candidates_df.join(ratings_df, [*PAIR_KEY, "day"])
            .where(f"{match_condition} AND {retention_condition}")
            .select("request_id", "event_id", *PAIR_KEY, "rating", "rated")
            .dropDuplicates(["request_id", "event_id", "rated"])
        )
        return self._run(matched_df.drop("rated"), trigger)

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        self.matches.add(batch_name, predict(batch_df, self._model))
