"""Helpers for building small test corpora. All text is synthetic, made of numbered dummy words."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stratafit.session import create_small_df
from stratafit.sources.tables import table_path

# Column names that the operators use internally.
CLASHING_NAMES = (
    "_task count end first group hash hashes host key kept n_words part passages region row"
    " row_hash score side signature size start toxic width words wrapper"
).split()


def words(n: int, seed: object) -> list[str]:
    """Generate ``n`` random words. Sequences from different seeds share no shingles."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(100_000)}" for _ in range(n)]


def make_text(n: int, seed: object) -> str:
    """Return the output of ``words`` as a space-separated string."""
    return " ".join(words(n, seed))


def replace_words(
    original: list[str], positions: Iterable[int], marker: object = ""
) -> list[str]:
    """Return a copy with the words at the given positions replaced."""
    to_replace = set(positions)
    return [
        f"x{marker}x{i}" if i in to_replace else word for i, word in enumerate(original)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with three partitions."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(table: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must neither read nor fail on."""
    return table.withColumns(dict.fromkeys([*CLASHING_NAMES, "a.b"], lit("extra")))


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a sample table without Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def uses_python(table: DataFrame) -> bool:
    """Return whether a DataFrame's physical plan runs Python on the executors."""
    plan = table._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
