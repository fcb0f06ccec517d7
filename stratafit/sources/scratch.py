"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates its lineage and protects against executor loss. Unlike
``DataFrame.checkpoint``, it also gives the optimizer accurate size statistics.
"""

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stratafit.session import checkpoint_path
from stratafit.sources.filesystem import SharedPath
from stratafit.sources.tables import write_table

# Persists a table that an operator's result depends on: ``materialize`` or ``Scratch.save``.
Store = Callable[[DataFrame], DataFrame]
# Environment variable that sets a fallback checkpoint directory for local sessions.
LOCAL_FOLDER_ENV_VAR = "STRATAFIT_LOCAL_FOLDER"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured explicitly."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir and context.master.partition("[")[0] == "local":
        checkpoint_dir = os.environ.get(LOCAL_FOLDER_ENV_VAR)
    if not checkpoint_dir:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share,"
            f" or {LOCAL_FOLDER_ENV_VAR} for a local session"
        )
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/stratafit/{label}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Compute a table once and persist it for the lifetime of the checkpoint directory."""
    return write_table(table, new_scratch_path(table.sparkSession, "result"))


def materialize_sorted(table: DataFrame) -> DataFrame:
    """Materialize a table with sorted integer columns, using Parquet delta encoding."""
    path = new_scratch_path(table.sparkSession, "result")
    return write_table(table, path, **{"parquet.writer.version": "v2"})


class Scratch:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._latest: dict[str, str] = {}
        self._cached: list[DataFrame] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in self._cached:
            table.unpersist()
        for path in [self._folder, *self._latest.values()]:
            SharedPath(self._spark, path).remove()

    def save(self, table: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write a table and read it back with the session that owns this directory."""
        return write_table(table, self.new_path(), partition_by, self._spark)

    def advance(
        self, name: str, table: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Save the next iteration's state, then delete the previous state saved under this name."""
        path = self.new_path()
        saved = write_table(table, path, partition_by)
        self._supersede(name, path)
        return saved

    def checkpoint(self, name: str, table: DataFrame) -> DataFrame:
        """Like ``advance``, but use a reliable checkpoint: faster when no join needs size statistics."""
        context = self._spark.sparkContext
        if not context.getCheckpointDir():
            context.setCheckpointDir(get_checkpoint_dir(self._spark))
        saved = table.checkpoint()
        self._supersede(name, checkpoint_path(saved))
        return saved

    def cache(self, table: DataFrame) -> DataFrame:
        """Cache a table on the executors. Unlike ``save``, this preserves its partitioning."""
        self._cached.append(table.persist())
        # Spark uses a cached table's partitioning only after the cache is materialized.
        table.count()
        return table

    def new_path(self) -> str:
        """Return a unique path under this scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def _supersede(self, name: str, path: str) -> None:
        if name in self._latest:
            SharedPath(self._spark, self._latest[name]).remove()
        self._latest[name] = path
