"""Segment users or items by k-means clustering of their factor vectors."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, struct

from stratafit.functions.arrow import to_matrix
from stratafit.functions.vectors import squared_norm, build_vector
from stratafit.session import create_small_df

# Convergence threshold: the maximum fraction of vectors that are closer to another segment's mean.
MAX_REASSIGNED_FRACTION = 0.02


def cluster_vectors(
    vectors: DataFrame, rank: int, n_segments: int, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Cluster ``(id, features)`` rows into ``n_segments`` non-empty segments.

    Returns the assignments ``(id, segment, sq_distance)``, with the squared distance to the
    segment's exact mean, and the segments ``(segment, mean, size)``. Identical vectors share a
    segment. Fewer segments are returned only if there are too few distinct vectors.
    """
    spark = vectors.sparkSession
    centers = np.zeros((1, rank))
    if n_segments > 1 and not vectors.isEmpty():
        points = vectors.select(array_to_vector("features").alias("features"))
        centers = np.array(KMeans(k=n_segments, seed=seed).fit(points).clusterCenters())
    centers, means, sizes = _refine_centers(vectors, centers, n_segments)

    rows = zip(range(len(sizes)), means.tolist(), sizes, strict=True)
    segments = create_small_df(
        spark, rows, "segment int, mean array<double>, size bigint"
    )
    assignments = (
        vectors.withColumn("segment", _nearest_center(centers)["index"])
        .join(broadcast(segments), "segment")
        .withColumn("gap", build_vector("features[{f}] - mean[{f}]", rank))
        .select("id", "segment", squared_norm("gap", rank).alias("sq_distance"))
    )
    return assignments, segments


def _refine_centers(
    vectors: DataFrame, centers: np.ndarray, n_segments: int
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Refine the centers until convergence and return ``(centers, means, sizes)``.

    K-means can leave segments empty or missing, so these are reseeded from the farthest point.
    """
    rank = centers.shape[1]
    while True:
        segment_stats = (
            vectors.select("features", _nearest_center(centers).alias("nearest"))
            .groupBy(col("nearest.index").alias("segment"))
            .agg(
                count("*").alias("size"),
                build_vector("avg(features[{f}])", rank).alias("mean"),
                F.max(struct("nearest.distance", "features")).alias("farthest"),
            )
            .collect()
        )
        segment_stats.sort()
        means = np.array([row.mean for row in segment_stats])
        sizes = [row.size for row in segment_stats]
        if not segment_stats:
            return centers, means, sizes
        centers = centers[[row.segment for row in segment_stats]]
        outlier = max(row.farthest for row in segment_stats)
        if len(segment_stats) < n_segments and outlier.distance > 0:
            centers = np.vstack([centers, outlier.features])
            continue
        n_reassigned = vectors.where(
            _nearest_center(centers)["index"] != _nearest_center(means)["index"]
        ).count()
        if n_reassigned <= MAX_REASSIGNED_FRACTION * sum(sizes):
            return centers, means, sizes
        centers = means


def _nearest_center(centers: np.ndarray) -> Column:
    @arrow_udf("index int, distance double")
    def find_nearest(features: pa.Array) -> pa.Array:
        points = to_matrix(features, centers.shape[1])
        sq_distances = np.stack(
            [((points - center) ** 2).sum(axis=1) for center in centers]
        )
        columns = [
            sq_distances.argmin(axis=0).astype(np.int32),
            sq_distances.min(axis=0),
        ]
        return pa.StructArray.from_arrays(columns, ["index", "distance"])

    return find_nearest("features")
