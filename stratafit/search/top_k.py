"""Top-k maximum inner product search that avoids a cross join of queries and targets.

Targets are partitioned into regions of factor space. Each query first probes its most promising
(home) region, then only the regions whose upper bound beats its k-th match so far. Small target sets
are broadcast and larger ones are shuffled. This choice affects only data movement: the regions and
pruning are the same either way, so even an approximate search returns the same matches.
"""

import math
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    rint,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from stratafit.functions.arrow import coalesce_batches, to_matrix
from stratafit.functions.randomness import uniform
from stratafit.functions.vectors import squared_norm, build_vector
from stratafit.operators.joins import can_broadcast, lookup
from stratafit.operators.ordering import top_per_group
from stratafit.search.shard import BYTES_PER_CHUNK, SearchParams, Shard
from stratafit.search.tree import NO_ID, SAMPLES_PER_LEAF, Cuts, Tree
from stratafit.session import (
    broadcast_object,
    get_task_slots,
    estimated_bytes,
    shuffle_partitions,
)
from stratafit.sources.scratch import Scratch, materialize

MATCHES_SCHEMA = "query_id bigint, place int, target_id bigint, score double"
SHARD_KEY = ("region", "part")
QUERY_SHARD_KEY = ["query_id", *SHARD_KEY]


@dataclass(frozen=True)
class SizeLimits:
    """Broadcast and per-task size limits. Sizes are in vector elements of 8 bytes each."""

    broadcast_values: int = 8_000_000
    shard_values: int = 2_000_000
    query_values: int = 1_000_000
    max_regions: int = 4096


def top_k(
    queries: DataFrame,
    targets: DataFrame,
    rank: int,
    params: SearchParams,
    excluded: DataFrame,
    limits: SizeLimits = SizeLimits(),
) -> DataFrame:
    """Return up to ``params.k`` matches per query as ``(query_id, place, target_id, score)``.

    Args:
        queries: Unique ids, each with a finite vector of ``rank`` elements.
        targets: Same format as ``queries``.
        excluded: ``(query_id, target_id)`` pairs to exclude. Duplicates are allowed.
    """
    spark = queries.sparkSession
    queries = queries.toDF("query_id", "features").withColumns(
        {"floor": lit(-math.inf), "floor_id": lit(NO_ID)}
    )
    targets = targets.toDF("target_id", "features")
    excluded = excluded.toDF("query_id", "target_id")
    n_targets = targets.count()
    if not n_targets:
        return spark.createDataFrame([], MATCHES_SCHEMA)
    if n_targets * rank <= min(limits.broadcast_values, limits.shard_values / 2):
        return _search_single_region(queries, targets, excluded, rank, params)
    with (
        Scratch(spark) as scratch,
        closing(
            _RegionIndex(targets, n_targets, excluded, rank, params, limits, scratch)
        ) as index,
    ):
        home_matches = index.search_homes(queries)
        # Each query has one home region, so a merge is needed only if regions have multiple shards.
        home_matches = materialize(
            _best(home_matches, params) if index.n_parts > 1 else home_matches
        )
        floors = home_matches.where(col("place") == params.k).selectExpr(
            "query_id", "score AS floor", "target_id AS floor_id"
        )
        queries_with_floors = (
            queries.drop("floor", "floor_id")
            .join(floors, "query_id", "left")
            .fillna({"floor": -math.inf, "floor_id": NO_ID})
        )
        probes, probe_exclusions = (
            index.other_visits(queries_with_floors),
            index.excluded,
        )
        if estimated_bytes(excluded) > estimated_bytes(queries):
            # Most results are already final, so shuffle exclusions only for the pending queries.
            probes = scratch.save(probes)
            pending_ids = scratch.save(probes.select("query_id").distinct())
            if can_broadcast(pending_ids, 0):
                probe_exclusions = probe_exclusions.join(
                    broadcast(pending_ids), "query_id", "semi"
                )
        return _merge_matches(
            home_matches, scratch.save(index.search(probes, probe_exclusions)), params
        )


def _merge_matches(
    home_matches: DataFrame, other_matches: DataFrame, params: SearchParams
) -> DataFrame:
    """Merge in matches from other regions, rewriting only the affected queries if there are few."""
    improved_ids = other_matches.select("query_id").distinct()
    if not can_broadcast(improved_ids, 0):
        return materialize(_best(home_matches.unionByName(other_matches), params))
    stale_matches = home_matches.join(broadcast(improved_ids), "query_id", "semi")
    updated_matches = materialize(
        _best(stale_matches.unionByName(other_matches), params)
    )
    updated_ids = broadcast(updated_matches.where("place = 1").select("query_id"))
    return home_matches.join(updated_ids, "query_id", "anti").unionByName(
        updated_matches
    )


def _search_single_region(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame,
    rank: int,
    params: SearchParams,
) -> DataFrame:
    """Search targets that fit in a single region, skipping routing and merging."""
    # Spark broadcasts large task closures, which here includes the shard.
    shard = Shard(targets.toArrow(), rank, params)
    relevant_exclusions = excluded.join(
        broadcast(targets.select("target_id")), "target_id", "semi"
    )
    repartitioned = _repartition_queries(
        queries, estimated_bytes(queries) + estimated_bytes(excluded)
    )
    return _with_excluded(repartitioned, relevant_exclusions, ["query_id"]).mapInArrow(
        shard.search_all, MATCHES_SCHEMA
    )


def _repartition_queries(queries: DataFrame, n_bytes: int) -> DataFrame:
    """Repartition even small inputs, since search costs far more per byte than Spark assumes."""
    spark = queries.sparkSession
    n_tasks = max(get_task_slots(spark), n_bytes // BYTES_PER_CHUNK)
    return queries.repartition(min(n_tasks, shuffle_partitions(spark)), "query_id")


class _RegionIndex:
    """Targets partitioned into regions, each split into equal shards that fit in one task."""

    def __init__(
        self,
        targets: DataFrame,
        n_targets: int,
        excluded: DataFrame,
        rank: int,
        params: SearchParams,
        limits: SizeLimits,
        scratch: Scratch,
    ):
        self._rank = rank
        self._params = params
        self._limits = limits
        self._scratch = scratch
        cuts = _sample_cuts(targets, n_targets, rank, limits)

        @arrow_udf("int")
        def assign_region(ids: pa.Array, features: pa.Array) -> pa.Array:
            return pa.array(cuts.leaf_of(ids.to_numpy(), to_matrix(features, rank)))

        assigned_targets = scratch.save(
            targets.withColumn("region", assign_region("target_id", "features"))
        )
        boxes = _compute_bounding_boxes(assigned_targets, rank).toArrow()
        low, high = (to_matrix(boxes[name], rank + 1) for name in ("low", "high"))
        regions = boxes["region"].to_numpy()
        first_ids = boxes["first_id"].to_numpy()
        self._tree = Tree(cuts, regions, low, high, first_ids, params.reach)
        self.n_parts = math.ceil(
            boxes["size"].to_numpy().max() * rank / limits.shard_values
        )
        self._targets = assigned_targets.withColumn(
            "part", _hash_bucket("target_id", lit(self.n_parts))
        )
        self._shards = {}
        if n_targets * rank > limits.broadcast_values:
            shard_lookup = {"target_id": self._targets.drop("features")}
            self.excluded = scratch.save(
                lookup(excluded, shard_lookup, widths={"target_id": 2})
            )
        else:
            ids = broadcast(assigned_targets.select("target_id"))
            self.excluded = excluded.join(ids, "target_id", "semi")
            # Workers load each broadcast lazily and cache it for later tasks.
            self._shards = {
                key: broadcast_object(
                    targets.sparkSession, Shard(shard_rows, rank, params)
                )
                for key, shard_rows in _group_by_shard(self._targets.toArrow())
            }

    def close(self) -> None:
        """Destroy the broadcast shards. Matches must be materialized first."""
        for shard in self._shards.values():
            shard.destroy()

    def search_homes(self, queries: DataFrame) -> DataFrame:
        """Return each query's matches in its home region, which is probed first."""
        if self._shards:
            return self._search_broadcast(queries, self.excluded, at_home=True)
        tree, rank = self._tree, self._rank

        @arrow_udf("int")
        def assign_home_region(features: pa.Array) -> pa.Array:
            return pa.array(tree.home_leaves(to_matrix(features, rank)))

        return self.search(
            queries.withColumn("region", assign_home_region("features")), self.excluded
        )

    def other_visits(self, queries: DataFrame) -> DataFrame:
        """Return one probe per query and non-home ``region`` that could beat its score floor."""
        tree = self._tree
        rank = self._rank
        params = self._params

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _route_queries(batch, tree, rank, params)

        return queries.mapInArrow(
            route_batches, queries.withColumn("region", lit(0)).schema.toNullable()
        )

    def search(self, probes: DataFrame, excluded: DataFrame) -> DataFrame:
        """Search every shard of each probe's region, given the relevant ``self.excluded`` rows."""
        if self._shards:
            return self._search_broadcast(probes, excluded, at_home=False)
        all_parts = explode(sequence(lit(0), lit(self.n_parts - 1)))
        probes = _with_excluded(
            probes.withColumn("part", all_parts), excluded, QUERY_SHARD_KEY
        )
        return self._search_shuffled(self._scratch.save(probes))

    def _search_broadcast(
        self, probes: DataFrame, excluded: DataFrame, at_home: bool
    ) -> DataFrame:
        shards = self._shards
        tree = self._tree
        rank = self._rank

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in coalesce_batches(batches, BYTES_PER_CHUNK):
                queries = to_matrix(chunk["features"], rank)
                regions = (
                    tree.home_leaves(queries) if at_home else chunk["region"].to_numpy()
                )
                for (region, _), shard in shards.items():
                    if (in_region := regions == region).any():
                        yield shard.value.search(chunk.filter(in_region))

        # A single shuffle both distributes the probes across cores and serves the exclusions join.
        repartitioned = probes.repartition(
            shuffle_partitions(probes.sparkSession), "query_id"
        )
        return _with_excluded(repartitioned, excluded, ["query_id"]).mapInArrow(
            search_batches, MATCHES_SCHEMA
        )

    def _search_shuffled(self, probes: DataFrame) -> DataFrame:
        """Search with a cogroup, salting probes and replicating hot shards to handle skew."""
        rank, params = self._rank, self._params

        def search_shard(queries: pa.Table, targets: pa.Table) -> pa.Table:
            if not len(queries) or not len(targets):
                return pa.table({})
            shard = Shard(targets, rank, params)
            return pa.Table.from_batches(shard.search_all(queries.to_batches()))

        load = F.sum(rank + size("excluded")) / self._limits.query_values
        replica_counts = probes.groupBy(*SHARD_KEY).agg(
            ceil(load).cast("int").alias("n_copies")
        )
        replica_lookup = {SHARD_KEY: self._scratch.save(replica_counts)}
        salted_probes = lookup(probes, replica_lookup).withColumn(
            "copy", _hash_bucket("query_id", col("n_copies"))
        )
        replicated_targets = lookup(self._targets, replica_lookup).withColumn(
            "copy", expr("explode(sequence(0, n_copies - 1))")
        )
        n_tasks = shuffle_partitions(probes.sparkSession)
        group_keys = [*SHARD_KEY, "copy"]
        left, right = (
            side.drop("n_copies").repartition(n_tasks, *group_keys).groupBy(*group_keys)
            for side in (salted_probes, replicated_targets)
        )
        return left.cogroup(right).applyInArrow(search_shard, MATCHES_SCHEMA)


def _group_by_shard(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[tuple, pa.Table | pa.RecordBatch]]:
    keys = np.column_stack([rows[name].to_numpy() for name in SHARD_KEY])
    for key in np.unique(keys, axis=0):
        yield tuple(key.tolist()), rows.filter((keys == key).all(axis=1))


def _sample_cuts(
    targets: DataFrame, n_targets: int, rank: int, limits: SizeLimits
) -> Cuts:
    """Fit splits on a sample, targeting half-full shards since the balance is only approximate."""
    n_regions = min(limits.max_regions, 2 * n_targets * rank / limits.shard_values)
    depth = max(0, math.ceil(math.log2(n_regions)))
    n_samples = SAMPLES_PER_LEAF * 2**depth
    sampled_targets = targets.where(
        uniform(0, "region sample", "target_id") < n_samples / n_targets
    )
    sample = sampled_targets.limit(2 * n_samples).toArrow().sort_by("target_id")
    return Cuts.fit(
        sample["target_id"].to_numpy(), to_matrix(sample["features"], rank), depth
    )


def _compute_bounding_boxes(assigned_targets: DataFrame, rank: int) -> DataFrame:
    point = array_append("features", sqrt(squared_norm("features", rank)))
    return (
        assigned_targets.withColumn("point", point)
        .groupBy("region")
        .agg(
            build_vector("min(point[{f}])", rank + 1).alias("low"),
            build_vector("max(point[{f}])", rank + 1).alias("high"),
            F.min("target_id").alias("first_id"),
            count("*").alias("size"),
        )
    )


def _route_queries(
    batch: pa.RecordBatch, tree: Tree, rank: int, params: SearchParams
) -> Iterator[pa.RecordBatch]:
    queries = to_matrix(batch["features"], rank)
    floors = batch["floor"].to_numpy()
    floor_ids = batch["floor_id"].to_numpy()
    home_regions = tree.home_leaves(queries)

    def beats_floor(rows: np.ndarray, scores: np.ndarray, first_id: int) -> np.ndarray:
        return params.beats(scores, first_id, floors[rows], floor_ids[rows])

    for region, rows in tree.walk(queries, beats_floor):
        probes = batch.take(rows[home_regions[rows] != region])
        yield probes.append_column(
            "region", pa.array(np.full(len(probes), region, np.int32))
        )


def _with_excluded(
    queries: DataFrame, excluded: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add an array of excluded ids to each query, bounded in size by the targets a task can hold."""
    exclusion_lists = excluded.groupBy(*join_keys).agg(
        collect_set("target_id").alias("excluded")
    )
    return queries.join(exclusion_lists, join_keys, "left").withColumn(
        "excluded", expr("coalesce(excluded, array())")
    )


def _hash_bucket(id_column: str, n_buckets: Column) -> Column:
    return pmod(xxhash64(id_column), n_buckets).cast("int")


def _best(matches: DataFrame, params: SearchParams) -> DataFrame:
    score = col("score")
    sort_key = score if params.decimals is None else rint(score * 10.0**params.decimals)
    return top_per_group(
        matches, params.k, [sort_key.desc(), "target_id"], ["query_id"]
    )
