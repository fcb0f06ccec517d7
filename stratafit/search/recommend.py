"""Top-k queries on a model: items per user, users per item, and nearest neighbors within a side."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sqrt

from stratafit.functions.vectors import squared_norm, build_vector
from stratafit.model import ID_COLUMN, Model
from stratafit.search.shard import SearchParams
from stratafit.search.top_k import top_k

# Compare cosine similarities at this precision so that rescaling a vector does not change rankings.
COSINE_DECIMALS = 9


def recommend_items(
    model: Model, ratings: DataFrame, k: int, reach: float = 1.0
) -> DataFrame:
    """Return each user's top-k unrated items as ``(user_id, place, item_id, score)``.

    A ``reach`` below 1 trades some recall for speed; the scores are always exact.
    """
    rated_pairs = ratings.select("user_id", "item_id")
    matches = top_k(
        model.users, model.items, model.rank, SearchParams(k, reach=reach), rated_pairs
    )
    return matches.toDF("user_id", "place", "item_id", "score")


def find_audience(model: Model, ratings: DataFrame, k: int) -> DataFrame:
    """Return each item's top-k users yet to rate it as ``(item_id, place, user_id, score)``."""
    rated_pairs = ratings.select("item_id", "user_id")
    matches = top_k(model.items, model.users, model.rank, SearchParams(k), rated_pairs)
    return matches.toDF("item_id", "place", "user_id", "score")


def nearest_neighbors(model: Model, side: str, k: int, reach: float = 1.0) -> DataFrame:
    """Return the k nearest neighbors within one side as ``(<id>, place, neighbor_id, cosine)``.

    Zero vectors are excluded because their cosine similarity is undefined.
    """
    unit_vectors = _normalize_vectors(model.side(side), model.rank)
    params = SearchParams(k, COSINE_DECIMALS if reach == 1 else None, reach)
    matches = top_k(
        unit_vectors,
        unit_vectors,
        model.rank,
        params,
        model.side(side).select("id", "id"),
    )
    return matches.toDF(ID_COLUMN[side], "place", "neighbor_id", "cosine")


def _normalize_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Scale vectors to unit L2 norm, dropping zero vectors.

    Divides by the largest absolute entry first to avoid overflow or underflow when squaring.
    """
    scaled_features = build_vector("features[{f}] / size", rank)
    return (
        vectors.withColumn(
            "size", expr("greatest(array_max(features), -array_min(features))")
        )
        .where("size > 0")
        .withColumn("features", scaled_features)
        .withColumn("size", sqrt(squared_norm("features", rank)))
        .select("id", scaled_features.alias("features"))
    )
