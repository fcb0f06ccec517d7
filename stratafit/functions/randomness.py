"""Deterministic random values derived only from a seed and a row's keys.

``rand(seed)`` depends on partitioning and row order, so a retried task or a resized cluster would
train a different model. Hashing the keys makes results reproducible for a given seed.
"""

import random

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stratafit.functions.vectors import build_vector
from stratafit.model import ID_COLUMN

RANDOM_BITS = 63


def random_key(seed: int, salt: str, *keys: str) -> Column:
    """Return a 64-bit key for sorting or splitting. Different salts give independent keys."""
    return expr(_hash_sql(seed, salt, keys))


def uniform(seed: int, salt: str, *keys: str) -> Column:
    """Return a uniform random value in [0, 1)."""
    return expr(_uniform_sql(seed, salt, keys))


def uniform_vector(rank: int, seed: int, salt: str, *keys: str) -> Column:
    """Return a vector of independent uniform random values in [0, 1)."""
    return build_vector(_uniform_sql(seed, salt, (*keys, "{f}")), rank)


def stratum_order(num_blocks: int, seed: int, epoch: int) -> list[int]:
    """Return the random order in which strata are processed in an epoch."""
    return random.Random(f"{seed}:{epoch}").sample(range(num_blocks), num_blocks)


def id_random_key_sql(seed: int, epoch: int, side: str, id_column: str) -> str:
    """Build SQL for an id's per-epoch ``RANDOM_BITS``-bit key. ``side`` is a SQL expression."""
    hash_expr = _hash_sql(
        seed, f"cells of epoch {epoch}", (side, f"bigint({id_column})")
    )
    return f"shiftrightunsigned({hash_expr}, {64 - RANDOM_BITS})"


def cell_sort_key(seed: int, epoch: int) -> Column:
    """Return the per-epoch sort key for cells in a block: the XOR of the user and item random keys.

    With users and items bucketed by random key prefix, cells that share a sort key prefix pair each
    user bucket with a distinct item bucket. The same ordering can therefore be parallelized across
    any power-of-two number of tasks.
    """
    user_key, item_key = (
        id_random_key_sql(seed, epoch, f"'{side}'", name)
        for side, name in ID_COLUMN.items()
    )
    return expr(f"{user_key} ^ {item_key}")


def _hash_sql(seed: int, salt: str, keys: tuple[str, ...]) -> str:
    return f"xxhash64({seed}L, '{salt}', {', '.join(keys)})"


def _uniform_sql(seed: int, salt: str, keys: tuple[str, ...]) -> str:
    """Build SQL that scales the top 53 hash bits, which a double represents exactly, to [0, 1)."""
    return f"shiftrightunsigned({_hash_sql(seed, salt, keys)}, 11) / {2**53}D"
