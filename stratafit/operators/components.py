"""Connected components for graphs with integer node ids."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from stratafit.functions.arrow import coalesce_batches
from stratafit.functions.randomness import random_key
from stratafit.operators.joins import lookup
from stratafit.sources.scratch import Scratch

LINKS_PER_CHUNK = 2_000_000


def component_labels(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the connected components of a two-column edge list as ``(node, group)``.

    ``group`` is the id of an arbitrary node in the component.

    Each iteration contracts every node into a neighbor chosen by a new random priority. This
    shrinks each component by a constant fraction, so even a long chain takes O(log n) iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    mappings = []
    for iteration in itertools.count():
        star_edges = scratch.advance(
            "stars", edges.mapInArrow(_to_star_edges, "node long, neighbor long")
        )
        representative = min_by("neighbor", random_key(iteration, "merge", "neighbor"))
        mapping = scratch.save(
            star_edges.groupBy("node").agg(representative.alias("group"))
        )
        mappings.append(mapping)
        endpoint_groups = {
            "node": mapping,
            "neighbor": mapping.toDF("neighbor", "other"),
        }
        cross_edges = (
            lookup(star_edges, endpoint_groups)
            .where("group != other")
            .select("group", "other")
        )
        edges = scratch.advance("links", cross_edges.distinct())
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for prev_mapping in reversed(mappings):
        joined = lookup(prev_mapping, {"group": labels.toDF("group", "final")}, "left")
        labels = scratch.save(
            joined.selectExpr("node", "coalesce(final, group) AS group")
        )
    return labels


def local_component_labels(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its component.

    ``edges`` is a ``(2, n_edges)`` array of zero-based node indices.
    """
    labels = np.arange(n_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        edges = labels[edges]
    return labels


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each size-bounded chunk, emit one edge from every node to its local component's root."""
    for chunk in coalesce_batches(batches, 16 * LINKS_PER_CHUNK):
        edges = np.stack(
            [column.to_numpy() for column in chunk.columns], dtype=np.int64
        )
        nodes, local_edges = np.unique(edges, return_inverse=True)
        labels = local_component_labels(len(nodes), local_edges)
        yield pa.record_batch({"node": nodes, "neighbor": nodes[labels]})
