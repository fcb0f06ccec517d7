"""Partition cells by user so iterative joins avoid reshuffling them, regardless of model size."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from stratafit.operators.joins import can_broadcast, lookup, estimate_size_and_skew
from stratafit.operators.matrix import PAIR_KEY, rebalance_by_user, get_partition_count
from stratafit.session import broadcast_threshold, estimated_bytes
from stratafit.sources.scratch import Scratch


class UserPartitions:
    """Cells hash-partitioned by user and cached as ``rows``.

    User vectors are co-partitioned with the cells. Item vectors are broadcast if small enough;
    otherwise each is replicated once to every partition with a rating for that item. Small inputs
    are materialized without fixed partitioning. So are skewed inputs, where a hot user would
    overload a partition; every join then redistributes them.
    """

    def __init__(self, cells: DataFrame, scratch: Scratch):
        spark = cells.sparkSession
        self._scratch, self._n_parts = scratch, 0
        if estimated_bytes(cells) <= broadcast_threshold(spark):
            self.rows = scratch.save(cells)
            return
        n_cells, has_hot_users = estimate_size_and_skew(
            cells, "user_id", PAIR_KEY, scratch.save
        )
        if has_hot_users:
            self.rows = scratch.save(rebalance_by_user(cells))
        else:
            self._n_parts = get_partition_count(spark, n_cells)
            self.rows = scratch.cache(
                self._by_user(cells).sortWithinPartitions("user_id", "part")
            )

    def group(self, key: str) -> list[str]:
        """Return the grouping columns for aggregating by ``user_id`` or ``item_id``.

        When the cells are partitioned by user, per-user aggregations need no shuffle.
        """
        return ["part", key] if self._n_parts and key == "user_id" else [key]

    def joined(self, join_key: str, table: DataFrame, width: int) -> DataFrame:
        """Join the cells with a table of ``width`` values per ``user_id`` or ``item_id``."""
        if not self._n_parts:
            return lookup(self.rows, {join_key: table}, widths={"item_id": width})
        if join_key == "user_id":
            return self.rows.join(self._by_user(table), [join_key, "part"])
        if can_broadcast(table, width):
            return self.rows.join(broadcast(table), join_key)
        replicated = self._routes.join(table, join_key).repartitionById(
            self._n_parts, "part"
        )
        return self.rows.join(replicated.hint("shuffle_hash"), ["part", join_key])

    @cached_property
    def _routes(self) -> DataFrame:
        item_partitions = self.rows.select("item_id", "part").distinct()
        return self._scratch.save(
            item_partitions.repartition("item_id").sortWithinPartitions("item_id")
        )

    def _by_user(self, df: DataFrame) -> DataFrame:
        partition_id = pmod(F.hash(col("user_id").cast("bigint")), lit(self._n_parts))
        return df.withColumn("part", partition_id).repartitionById(
            self._n_parts, "part"
        )
