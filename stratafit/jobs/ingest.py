"""Ingest text rating files into a single ratings table."""

from pyspark.sql import DataFrame, SparkSession

from stratafit.sources.filesystem import check_outputs
from stratafit.sources.rating_text import read_ratings
from stratafit.sources.scratch import Scratch
from stratafit.sources.tables import write_table


def load_ratings(
    spark: SparkSession,
    input_paths: list[str],
    table_path: str,
    *,
    layout: str = "auto",
    quarantine: str | None = None,
) -> DataFrame:
    """Write all valid lines to a ``(layout, user_id, item_id, rating)`` table and return it.

    Unless ``layout`` is specified, a file is parsed as triples and a directory as per-item files.
    The output and quarantine tables are overwritten, so the job is idempotent.
    """
    check_outputs(spark, input_paths, [table_path, quarantine])
    with Scratch(spark) as scratch:
        ratings = read_ratings(
            spark, input_paths, layout, quarantine=quarantine, store=scratch.save
        )
        return write_table(ratings, table_path)
