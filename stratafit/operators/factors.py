"""Initialize factor vectors and assemble them into the rows of the matrices W and H."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, posexplode

from stratafit.functions.randomness import uniform_vector
from stratafit.functions.vectors import zero_vector
from stratafit.model import ITEMS, USERS, Model, union_sides
from stratafit.session import shuffle_partitions

# A row of H has one value per item, so it is split into chunks of at most this many values.
CHUNK_WIDTH = 250_000
IDS_PER_TASK = 250_000


def random_init_vector(rank: int, seed: int) -> Column:
    """Return an initial vector, uniform in [0, 1) and deterministic per seed and ``(side, id)``."""
    return uniform_vector(rank, seed, "start", "side", "id")


def init_factors(
    spark: SparkSession, max_user_id: int, max_item_id: int, rank: int, seed: int
) -> Model:
    """Initialize random vectors for all user and item ids from 1 to the given maximums."""
    ids = union_sides(_id_range(spark, max_user_id), _id_range(spark, max_item_id))
    return random_model(ids, rank, seed)


def random_model(ids: DataFrame, rank: int, seed: int) -> Model:
    """Initialize random vectors for the given ``(side, id)`` rows."""
    return Model(
        ids.select("side", "id", random_init_vector(rank, seed).alias("features")), rank
    )


def extend_model(model: Model, ids: DataFrame, seed: int) -> Model:
    """Add initial vectors for ``(side, id)`` rows not in the model. ``ids`` must be distinct."""
    features = coalesce("features", random_init_vector(model.rank, seed)).alias(
        "features"
    )
    joined = model.factors.join(ids, ["side", "id"], "full")
    return Model(joined.select("side", "id", features), model.rank)


def assemble_user_rows(model: Model, n_users: int) -> DataFrame:
    """Return W as ``(line_no, first_col, values)``. Line n is user n's vector, or zeros if none."""
    return _fill_missing_ids(model, USERS, n_users).selectExpr(
        "id AS line_no", "1L AS first_col", "features AS values"
    )


def assemble_item_rows(
    model: Model, n_items: int, chunk_width: int = CHUNK_WIDTH
) -> DataFrame:
    """Return H as ``(line_no, first_col, values)`` chunks: a line per factor, a column per item."""
    entries = _fill_missing_ids(model, ITEMS, n_items).select(
        "id", posexplode("features").alias("factor", "value")
    )
    return entries.groupBy(
        expr("factor + 1L").alias("line_no"),
        expr(f"id - (id - 1) % {chunk_width}").alias("first_col"),
    ).agg(expr("sort_array(collect_list(struct(id, value))).value").alias("values"))


def assemble_factors(model: Model, chunk_width: int = CHUNK_WIDTH) -> DataFrame:
    """Return W and H as ``(side, line_no, first_col, values)``, up to each side's maximum id."""
    max_ids = dict(model.factors.groupBy("side").agg(F.max("id")).collect())
    users = assemble_user_rows(model, max_ids.get(USERS, 0))
    items = assemble_item_rows(model, max_ids.get(ITEMS, 0), chunk_width)
    return union_sides(users, items).withColumnRenamed("id", "line_no")


def _id_range(spark: SparkSession, max_id: int) -> DataFrame:
    n_partitions = min(math.ceil(max_id / IDS_PER_TASK), shuffle_partitions(spark))
    return spark.range(1, max_id + 1, numPartitions=max(n_partitions, 1))


def _fill_missing_ids(model: Model, side: str, max_id: int) -> DataFrame:
    all_ids = _id_range(model.factors.sparkSession, max_id)
    features = coalesce("features", zero_vector(model.rank)).alias("features")
    return all_ids.join(model.side(side), "id", "left").select("id", features)
