"""Spark session utilities."""

import pickle
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Task = TypeVar("Task")
Result = TypeVar("Result")

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_settings: dict[SparkSession, ExitStack] = {}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks that can currently run in parallel."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query within a ``with`` block.

    Shuffle files otherwise accumulate until JVM garbage collection runs. The setting is reference
    counted, so blocks can overlap across threads and the last one to exit restores it.
    """
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _cleanup_settings[spark] = ExitStack()
            _cleanup_settings[spark].enter_context(
                configured(spark, {SHUFFLE_CLEANUP_KEY: True})
            )
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                _cleanup_settings.pop(spark).close()


def get_min_heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heap sizes, in bytes."""
    driver_heap = spark._jvm.Runtime.getRuntime().maxMemory()
    context = spark.sparkContext._jsc.sc()
    return (
        driver_heap
        if context.isLocal()
        else min(driver_heap, context.executorMemory() * 2**20)
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for a DataFrame without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def checkpoint_path(checkpointed_df: DataFrame) -> str:
    """Return the directory that ``DataFrame.checkpoint`` wrote for this DataFrame."""
    return (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, such as a training history."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_task_function(function: Callable, **kwargs: object) -> Callable:
    """Bind arguments like ``partial``, serializing the function only once for reuse across stages."""
    serialized = _serialize_function(function)
    return lambda batches: pickle.loads(serialized)(batches, **kwargs)


@cache
def _serialize_function(function: Callable) -> bytes:
    return cloudpickle.dumps(function)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, which a plain broadcast pickles by reference."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def run_concurrently(
    spark: SparkSession,
    function: Callable[[Task], Result],
    tasks: Iterable[Task],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), task)
            for task in tasks
        ]
        return [future.result() for future in futures]


def run_jobs_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables with ``run_concurrently``."""
    return run_concurrently(spark, lambda job: job(), jobs)
