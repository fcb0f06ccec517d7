"""Base classes for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

import datetime
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stratafit.operators.matrix import invalid_ratings, valid_ratings
from stratafit.session import configured
from stratafit.sources.batch_tables import AppendTable
from stratafit.sources.commits import numbered
from stratafit.sources.scratch import Scratch
from stratafit.sources.tables import SCHEMAS
from stratafit.streaming.sources import first_deliveries

# State grows with the stream, so keep it off-heap in RocksDB unless the session sets a provider.
STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONF = {
    f"{STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": True,
    f"{STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": False,
    "spark.sql.streaming.join.stateFormatVersion": 3,
}


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables share a directory, so any process can resume it.

    On restart, Spark replays the last uncommitted micro-batch with the same batch id. Table writes
    are idempotent per batch name, so no data is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @abstractmethod
    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the output tables."""

    def _run(self, stream_df: DataFrame, trigger: dict[str, object]) -> StreamingQuery:
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self._folder}/progress"
        )
        if trigger:
            writer = writer.trigger(**trigger)
        session_provider = self._spark.conf.get(
            f"{STATE_STORE_PREFIX}.providerClass", None
        )
        with configured(self._spark, {} if session_provider else ROCKSDB_STATE_CONF):
            return writer.foreachBatch(self._handle).start()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators commit as the batch is read, so it must be read fully, and only once.
        with Scratch(self._spark) as scratch:
            self.apply(numbered(batch_id), scratch.save(batch_df))


class FeedJob(StreamJob):
    """A job on the deduplicated rating feed. Invalid events are routed to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", f"{SCHEMAS['rating_feed']}, reason string"
        )

    def start(
        self,
        feed_df: DataFrame,
        horizon: datetime.timedelta | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start or resume the query.

        See ``first_deliveries`` for ``horizon``. Other keyword arguments configure the trigger.
        """
        return self._run(first_deliveries(feed_df, horizon), trigger)

    def apply(self, batch_name: str, batch_df: DataFrame) -> None:
        self.quarantine.add(batch_name, invalid_ratings(batch_df).hint("rebalance"))
        self.apply_events(batch_name, valid_ratings(batch_df))

    @abstractmethod
    def apply_events(self, batch_name: str, events_df: DataFrame) -> None:
        """Apply one micro-batch's valid events to the output tables."""
