"""Corpus table schemas and helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64, zeroifnull

from stratafit.operators.joins import JoinKey, lookup
from stratafit.session import configured, shuffle_partitions
from stratafit.sources.scratch import Scratch
from stratafit.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Names of the columns returned by ``row_identity``.
ROW_IDENTITY = ("row_hash", "row_id")
# Broadcast materialized tables up to this size to avoid shuffling texts or pages.
TEXT_JOIN_BROADCAST_BYTES = 8 << 20

_WORKSPACE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its schema in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch directory for a job that writes each step's output to storage.

    Later steps never need earlier shuffle files, so eager shuffle file cleanup is enabled.
    """
    with configured(spark, _WORKSPACE_SETTINGS), Scratch(spark) as scratch:
        yield scratch


def row_identity() -> list[Column]:
    """Return two non-null integer keys that identify documents despite null or duplicate ids."""
    doc_id = col("doc_id").cast("bigint")
    return [
        xxhash64(doc_id, "text").alias("row_hash"),
        zeroifnull(doc_id).alias("row_id"),
    ]


def join_texts(
    texts: DataFrame, key: JoinKey, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join via ``lookup``, using the broadcast threshold for rows that contain full texts."""
    return lookup(
        texts, {key: lookup_df}, how, broadcast_up_to=TEXT_JOIN_BROADCAST_BYTES
    )


def filter_by_row_identity(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join on ``row_identity``. Rows are unchanged."""
    packed = docs.select(*row_identity(), struct("*").alias("row"))
    return join_texts(packed, ROW_IDENTITY, keys_df.select(*ROW_IDENTITY), how).select(
        "row.*"
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across all shuffle partitions, for work that is expensive for its size."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)
