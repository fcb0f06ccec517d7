"""Exact set-similarity self-join using Jaccard distance, which is a metric.

A large region is partitioned into the Voronoi cells of sampled pivots. If x and y are within the
radius, the triangle inequality puts y at most two radii farther from x's pivot than from its own.
Sets within that window of a boundary are therefore replicated across it, and each cell is joined
recursively (Jacox and Samet, "Metric space similarity joins", TODS 2008).

A dense cluster has no useful Voronoi split. It is partitioned into rings around its center instead,
each one radius wide. By the same inequality, a ring only needs comparing with itself and adjacent
rings. Comparisons run on blocks of bounded size, so no task has to hold an entire group, and no
task emits pairs. The sets in the cluster's kernel, those within half a radius of its consensus set,
all link with each other, so their links are counted without comparisons.

Each replica is tagged with a mark. Two sets that share a mark are joined elsewhere, so every link
is found exactly once.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    forall,
    greatest,
    least,
    lit,
    map_from_entries,
    min_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stratafit.llm.tables import repartition_by_keys
from stratafit.operators.components import local_component_labels
from stratafit.operators.joins import lookup
from stratafit.sources.scratch import Scratch

MEMBER_COLUMNS = ("region", "set_id", "n_copies", "elements", "marks")
# Split a region only if its cells contain at most this fraction of its candidate pairs.
MAX_SPLIT_COST_RATIO = 0.8
# Tolerance that widens windows to allow for floating-point error. Links use exact integer math.
EPSILON = 1e-9
# The two innermost rings. Together they hold the sets guaranteed to link with the center.
KERNEL, CORE = -1, 0
_PIVOT_COLUMNS = ("set_id", "elements", "marks")
_TILE_KEYS = ("region", "low_block", "high_block")


@dataclass(frozen=True)
class MetricJoinConfig:
    """Similarity join settings. Only the first two affect the result.

    Attributes:
        threshold: Minimum Jaccard similarity for two sets to be linked.
        count_links: Whether to count every link, which costs one comparison per link outside the
            kernels. If false, sets that link with a cluster's center are not compared with each
            other, since they are already connected.
        leaf_size: A region with at most this many sets is not split further.
        block_sets, block_elements: Approximate maximum number of sets and elements per block.
    """

    threshold: float = 0.8
    count_links: bool = True
    n_pivots: int = 12
    leaf_size: int = 32
    block_sets: int = 500
    block_elements: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must lie between 0 and 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction without floating-point error, e.g. 4/5 for 0.8."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return float(1 - self.ratio)


def join_regions(
    members: DataFrame, join: MetricJoinConfig, scratch: Scratch
) -> DataFrame:
    """Self-join the ``MEMBER_COLUMNS`` rows of each region and return ``(set_id, hub, n_links)``.

    The set-to-hub edges have the same connected components as the links. With ``count_links``, a
    set's ``n_links`` values sum to the total ``n_copies`` of all sets it links with.
    """
    tiles, core_links = [], []
    while True:
        members = scratch.save(members.select(*MEMBER_COLUMNS))
        large_regions = scratch.save(_find_large_regions(members, join))
        leaves = lookup(members, {"region": large_regions.select("region")}, "anti")
        tiles.append(_assign_tiles(leaves, lit(0), lit(0)))
        if large_regions.isEmpty():
            break
        with_distances = scratch.save(
            _with_distances(members, large_regions, join, scratch)
        )
        cells = _voronoi_cells(with_distances, join)
        split_regions = {
            "region": scratch.save(_select_regions_to_split(cells, large_regions))
        }
        clusters = _with_rings(
            lookup(with_distances, split_regions, "anti"), join, scratch
        )
        tiles.append(_ring_tiles(clusters, join))
        core_links.append(_guaranteed_links(clusters))
        if split_regions["region"].isEmpty():
            break
        members = lookup(cells, split_regions, "semi").withColumn("region", col("cell"))

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, join.ratio)

    grouped = repartition_by_keys(
        reduce(DataFrame.unionByName, tiles), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    links = grouped.applyInArrow(join_tile, "set_id long, hub long, n_links long")
    return scratch.save(reduce(DataFrame.union, core_links, links))


def _load(join: MetricJoinConfig) -> Column:
    """Return the fraction of a block's capacity that a set uses."""
    return greatest(size("elements") / join.block_elements, lit(1 / join.block_sets))


def _jaccard_distance(first: Column, second: Column) -> Column:
    total_size = size(first) + size(second)
    return 2 - total_size / (total_size - size(array_intersect(first, second)))


def _find_large_regions(members: DataFrame, join: MetricJoinConfig) -> DataFrame:
    return (
        members.groupBy("region")
        .agg(count("*").alias("n_sets"), F.sum(_load(join)).alias("load"))
        .where(f"n_sets > {join.leaf_size} OR load > 2")
    )


def _with_distances(
    members: DataFrame,
    large_regions: DataFrame,
    join: MetricJoinConfig,
    scratch: Scratch,
) -> DataFrame:
    """Add the ``distances`` to the region's pivots. The first pivot is the region's ``center``.

    Pivots are sampled at random and sorted with the most central first. A pivot too close to an
    earlier one is dropped, because the boundary window between them would cover both cells.

    The consensus set contains the elements found in a majority of the sampled sets. A set
    ``is_typical`` if it is within half a radius of the consensus and its first mark, if any, equals
    the center's.
    """

    def with_total_distance(pivot: Column) -> Column:
        total_distance = aggregate(
            "drawn",
            lit(0.0),
            lambda acc, x: acc + _jaccard_distance(pivot.elements, x.elements),
        )
        return struct(
            total_distance, *(pivot[name].alias(name) for name in _PIVOT_COLUMNS)
        )

    def is_well_separated(pivot: Column, index: Column) -> Column:
        return forall(
            F.slice("ranked", 1, index),
            lambda other: _jaccard_distance(pivot.elements, other.elements)
            > 3 * join.radius,
        )

    sampled_pivot = min_by(struct(*_PIVOT_COLUMNS), xxhash64("set_id", "region"))
    majority_elements = expr(
        "filter(pooled, (x, index) -> get(pooled, int(index + n_drawn div 2)) = x)"
    )
    pivots = scratch.save(
        lookup(members, {"region": large_regions.select("region")}, "semi")
        .groupBy("region", pmod(xxhash64("region", "set_id"), join.n_pivots))
        .agg(sampled_pivot.alias("pivot"))
        .groupBy("region")
        .agg(collect_list("pivot").alias("drawn"), count("*").alias("n_drawn"))
        .withColumn("ranked", sort_array(transform("drawn", with_total_distance)))
        .withColumn("pooled", sort_array(flatten("drawn.elements")))
        .select(
            "region",
            F.filter("ranked", is_well_separated),
            array_distinct(majority_elements),
        )
        .toDF("region", "pivots", "consensus")
    )
    distances = transform(
        "pivots", lambda pivot: _jaccard_distance(col("elements"), pivot.elements)
    )
    is_near_consensus = (
        _jaccard_distance(col("elements"), col("consensus")) < join.radius / 2 - EPSILON
    )
    is_typical = expr("get(marks, 0) <=> get(pivots[0].marks, 0)") & is_near_consensus
    return lookup(members, {"region": pivots}).select(
        *MEMBER_COLUMNS,
        distances.alias("distances"),
        col("pivots")[0].set_id.alias("center"),
        (lit(join.count_links) & is_typical).alias("is_typical"),
    )


def _voronoi_cells(measured: DataFrame, join: MetricJoinConfig) -> DataFrame:
    """Assign each set to the ``cell`` of its nearest pivot.

    A marked replica also goes to each earlier cell whose boundary window contains the set.
    """
    min_distance = array_min("distances")
    nearest_pivot = array_position("distances", min_distance) - 1
    in_window = col("distance") <= min_distance + 2 * join.radius + EPSILON
    replica_marks = array_append("marks", col("cell"))
    return (
        measured.select("*", posexplode("distances").alias("pivot", "distance"))
        .where((col("pivot") <= nearest_pivot) & in_window)
        .withColumn("cell", xxhash64("region", "pivot"))
        .withColumn(
            "marks",
            when(col("pivot") < nearest_pivot, replica_marks).otherwise(col("marks")),
        )
    )


def _select_regions_to_split(cells: DataFrame, large_regions: DataFrame) -> DataFrame:
    cell_sizes = cells.groupBy("region", "cell").count()
    pair_counts = cell_sizes.groupBy("region").agg(
        F.sum(F.pow("count", 2)).alias("n_pairs")
    )
    reduces_cost = col("n_pairs") <= MAX_SPLIT_COST_RATIO * F.pow("n_sets", 2)
    return (
        pair_counts.join(large_regions, "region").where(reduces_cost).select("region")
    )


def _with_rings(
    measured: DataFrame, join: MetricJoinConfig, scratch: Scratch
) -> DataFrame:
    """Add each set's ``ring``, plus its region's ``n_blocks`` per ring and ``kernel_copies``."""
    distance = col("distances")[0]
    inner_ring = when(col("is_typical"), KERNEL).otherwise(CORE)
    outer_ring = greatest(floor(distance / (join.radius + EPSILON)), lit(1))
    ring = when(distance < join.radius - EPSILON, inner_ring).otherwise(outer_ring)
    clusters = measured.withColumn("ring", ring)
    n_blocks = least(ceil(F.sum(_load(join))), count("*"))
    region_stats = scratch.save(
        clusters.groupBy("region", "ring")
        .agg(n_blocks.alias("n"), F.sum("n_copies").alias("n_copies"))
        .groupBy("region")
        .agg(
            map_from_entries(collect_list(struct("ring", "n"))).alias("n_blocks"),
            F.sum(when(col("ring") == KERNEL, col("n_copies"))).alias("kernel_copies"),
        )
    )
    return lookup(clusters, {"region": region_stats})


def _guaranteed_links(clusters: DataFrame) -> DataFrame:
    """Link kernel and core sets to their center, and count the links within each kernel.

    The sets of a marked kernel share a mark, so their links are counted elsewhere.
    """
    kernel_links_sql = (
        f"if(ring = {KERNEL} AND size(marks) = 0, kernel_copies - n_copies, 0L)"
    )
    return clusters.where(col("ring") <= CORE).selectExpr(
        "set_id", "center", kernel_links_sql
    )


def _ring_tiles(clusters: DataFrame, join: MetricJoinConfig) -> DataFrame:
    max_resolved_ring = KERNEL if join.count_links else CORE
    replicas = (
        clusters.selectExpr("*", "explode(sequence(ring - 2, ring + 2)) AS other_ring")
        .where(f"abs(greatest(ring, {CORE}) - greatest(other_ring, {CORE})) <= 1")
        .where(greatest("ring", "other_ring") > max_resolved_ring)
        .selectExpr(
            "*",
            "explode(sequence(0, try_element_at(n_blocks, other_ring) - 1)) AS other",
        )
    )
    block_id = expr("shiftleft(ring, 32) + pmod(xxhash64(set_id), n_blocks[ring])")
    return _assign_tiles(replicas, block_id, expr("shiftleft(other_ring, 32) + other"))


def _assign_tiles(members: DataFrame, own: Column, other: Column) -> DataFrame:
    blocks = {
        "block": own,
        "low_block": least(own, other),
        "high_block": greatest(own, other),
    }
    return members.select(
        *MEMBER_COLUMNS, *(x.cast("bigint").alias(name) for name, x in blocks.items())
    )


def _join_tile(tile: pa.Table, ratio: Fraction) -> pa.Table:
    """Self-join one block, or join two blocks with each other."""
    sizes = pc.list_value_length(tile["elements"]).to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(tile["elements"])
    adjacency = ratio.denominator * overlaps >= ratio.numerator * (
        sizes[:, None] + sizes - overlaps
    )
    adjacency &= _intersection_sizes(tile["marks"]) == 0
    if tile["low_block"][0] != tile["high_block"][0]:
        blocks = tile["block"].to_numpy()
        adjacency &= blocks[:, None] != blocks
    np.fill_diagonal(adjacency, False)
    ids = tile["set_id"].to_numpy()
    has_link = adjacency.any(axis=1)
    hubs = ids[
        local_component_labels(len(ids), np.stack(np.nonzero(np.triu(adjacency))))
    ]
    n_links = adjacency @ tile["n_copies"].to_numpy()
    return pa.table(
        {"set_id": ids[has_link], "hub": hubs[has_link], "n_links": n_links[has_link]}
    )


def _intersection_sizes(sets: pa.ChunkedArray, chunk_size: int = 4096) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying incidence matrix chunks."""
    elements = pc.list_flatten(sets).to_numpy()
    set_indices = pc.list_parent_indices(sets).to_numpy()
    order = np.argsort(elements)
    is_repeat = np.concatenate([[False], np.diff(elements[order]) == 0, [False]])[
        : len(order) + 1
    ]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_indices = set_indices[order][is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((len(sets), columns[chunk][-1] + 1 - start), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
