"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import StringType

from stratafit.functions.randomness import uniform
from stratafit.session import (
    broadcast_threshold,
    estimated_bytes,
    shuffle_partitions,
    get_min_heap_bytes,
)
from stratafit.sources.scratch import Store

# Fraction of rows sampled to detect hot keys. The join itself always processes every row.
SKEW_SAMPLE_FRACTION = 0.01
# At most this many keys are salted. Every other key then holds under a thousandth of the rows.
MAX_HOT_KEYS = 1000
# A key is hot if it exceeds this fraction of an average partition, and is salted to fit within it.
HOT_KEY_SHARE = 0.25
# Broadcast limits for tables sized by row count: a fraction of the heap and an absolute cap.
BROADCAST_HEAP_FRACTION = 1 / 12
MAX_BROADCAST_BYTES = 400 * 2**20
# Per-row memory overhead in a broadcast table, excluding the values.
ROW_OVERHEAD_BYTES = 64

JoinKey = str | tuple[str, ...]


def lookup(
    df: DataFrame,
    tables: dict[JoinKey, DataFrame],
    how: str = "inner",
    unique_on: Sequence[str] = (),
    broadcast_up_to: int = 0,
    widths: dict[JoinKey, int] | None = None,
) -> DataFrame:
    """Join ``df`` to lookup tables, each of which must be unique on its join key.

    A key's leading column must be an integer, and any others integers or strings.
    A table under the session's broadcast threshold is broadcast. If only ``df`` is under it, its
    keys prefilter the table with a broadcast semi join. Otherwise the join needs a shuffle, which
    would send all ratings of a popular item to one task. To avoid this skew, hot values of each
    key's leading column are detected in a sample; their rows are salted across several partitions
    and the matching lookup rows are replicated to each.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
        unique_on: Columns that uniquely identify a row, if any. They make sampling cheaper, because
            Spark can push the sample filter below the aggregation that produced ``df``.
        broadcast_up_to: A higher threshold in bytes, for when ``df`` is expensive to shuffle.
            Ignored if the session disables broadcasts.
        widths: Numeric values per row for tables that are usually much smaller than ``df``. Before
            falling back to a shuffle, such a table is counted, and broadcast if it fits in memory.
    """
    threshold = broadcast_threshold(df.sparkSession)
    limit = max(threshold, broadcast_up_to) if threshold >= 0 else threshold

    def is_too_large(key: JoinKey, table: DataFrame) -> bool:
        if estimated_bytes(table) <= limit:
            return False
        should_count = key in (widths or {}) and estimated_bytes(df) > limit
        return not (should_count and can_broadcast(table, widths[key]))

    joins = [
        ([key] if isinstance(key, str) else list(key), table, is_too_large(key, table))
        for key, table in tables.items()
    ]
    shuffle_keys = sorted({on[0] for on, _, is_large in joins if is_large})
    has_small_side = not shuffle_keys or estimated_bytes(df) <= limit
    salt_counts = (
        {}
        if has_small_side
        else _salt_counts(_sample_rows(df, unique_on), shuffle_keys)
    )

    joined = df
    for on, table, is_large in joins:
        if not is_large:
            joined = joined.join(broadcast(table), on, how)
        elif has_small_side:
            filtered_table = table.join(
                broadcast(df.select(*on).distinct()), on, "semi"
            )
            joined = joined.join(filtered_table, on, how)
        elif on[0] in salt_counts:
            joined = _salted_join(joined, table, on, salt_counts[on[0]], how)
        else:
            joined = joined.join(table, on, how)
    return joined.select(*dict.fromkeys(df.columns + joined.columns))


def can_broadcast(table: DataFrame, width: int) -> bool:
    """Return whether a table with ``width`` numeric values per row can be broadcast to each JVM."""
    spark = table.sparkSession
    if broadcast_threshold(spark) < 0:
        return False
    max_bytes = min(
        MAX_BROADCAST_BYTES, get_min_heap_bytes(spark) * BROADCAST_HEAP_FRACTION
    )
    return table.count() * (8 * width + ROW_OVERHEAD_BYTES) <= max_bytes


def has_hot_keys(df: DataFrame, column: str) -> bool:
    """Return whether shuffling by an integer column would produce skewed partitions."""
    return bool(_salt_counts(_sample_rows(df, ()), [column]))


def estimate_size_and_skew(
    df: DataFrame, column: str, unique_on: Sequence[str], store: Store
) -> tuple[float, bool]:
    """Estimate the row count and ``has_hot_keys`` from a sample, without computing every row."""
    sample = store(_sample_rows(df, unique_on).select(column))
    return sample.count() / SKEW_SAMPLE_FRACTION, bool(_salt_counts(sample, [column]))


def _sample_rows(df: DataFrame, unique_on: Sequence[str]) -> DataFrame:
    if unique_on:
        return df.where(uniform(0, "hot keys", *unique_on) < SKEW_SAMPLE_FRACTION)
    return df.sample(SKEW_SAMPLE_FRACTION, seed=0)


def _salt_counts(sample: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Return a per-row salt count expression for each column with hot keys. Null can be hot too."""
    # The extra key with an empty column name gives the total sample size.
    stack_args = "".join(f", '{column}', bigint({column})" for column in columns)
    counts = (
        sample.selectExpr(
            f"stack({len(columns) + 1}, '', 0L{stack_args}) AS (name, value)"
        )
        .groupBy("name", "value")
        .count()
        .orderBy(desc("count"))
        .take(1 + MAX_HOT_KEYS * len(columns))
    )
    n_partitions = shuffle_partitions(sample.sparkSession)
    hot_keys: dict[str, dict[int | None, int]] = {}
    for column, value, count in counts:
        n_salts = math.ceil(n_partitions * count / counts[0]["count"] / HOT_KEY_SHARE)
        if column and count > 1 and n_salts > 1:
            hot_keys.setdefault(column, {})[value] = n_salts
    return {column: _salt_count(column, values) for column, values in hot_keys.items()}


def _salt_count(column: str, hot_keys: dict[int | None, int]) -> Column:
    """Build a CASE with one branch per salt count, rounded up to powers of two to keep it short."""
    values_by_count: dict[int, list[str]] = {}
    for value, n_salts in hot_keys.items():
        if value is not None:
            values_by_count.setdefault(2 ** math.ceil(math.log2(n_salts)), []).append(
                f"{value}L"
            )
    branches = " ".join(
        f"WHEN {column} IN ({', '.join(values)}) THEN {n_salts}"
        for n_salts, values in values_by_count.items()
    )
    return expr(
        f"CASE WHEN {column} IS NULL THEN {hot_keys.get(None, 1)} {branches} ELSE 1 END"
    )


def _salted_join(
    df: DataFrame, table: DataFrame, on: list[str], n_salts: Column, how: str
) -> DataFrame:
    n_partitions = shuffle_partitions(df.sparkSession)
    n_salts = least(n_salts, lit(n_partitions))
    string_mask = [isinstance(df.schema[column].dataType, StringType) for column in on]
    keys = (
        col(key).cast("string" if is_str else "bigint")
        for key, is_str in zip(on, string_mask)
    )
    key_hash = F.hash(*keys).cast("bigint")

    def repartition_with_salt(side: DataFrame, salt: Column) -> DataFrame:
        """Offset the key's hash partition by the salt. Hashing the salts could cause collisions."""
        partition_id = pmod(key_hash + col("_task"), n_partitions).cast("int")
        assigned = side.withColumn("_task", salt).withColumn("_task", partition_id)
        return assigned.repartitionById(n_partitions, "_task")

    # Salting by source partition also spreads exact duplicates and is stable across task retries.
    salted = repartition_with_salt(df, spark_partition_id() % n_salts)
    replicated = repartition_with_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, "_task"], how).drop("_task")
