"""Algorithms on the bipartite user-item graph, which has one edge per matrix cell.

Within this module, node ids are user ids or negated item ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from stratafit.model import ITEMS, USERS
from stratafit.operators.components import component_labels
from stratafit.operators.joins import lookup
from stratafit.sources.scratch import Scratch, materialize


def k_core(pairs: DataFrame, min_degree: int) -> DataFrame:
    """Find the largest subgraph in which every user and item has at least ``min_degree`` edges.

    Expects distinct pairs and returns ``(side, id, n_core_cells, n_cells)``. Low-degree nodes are
    pruned until none remain, and each iteration subtracts only the edges of the nodes it prunes.
    The edge list is compacted whenever that would halve it, so iterations get cheaper while all
    compactions together cost no more than one full copy.
    """
    with Scratch(pairs.sparkSession) as scratch:
        all_edges = pairs.selectExpr("user_id AS node", "-item_id AS neighbor")
        edges = scratch.advance("cells", all_edges)
        n_stored = edges.count()
        degrees = (
            _bidirectional_edges(edges).groupBy("node").agg(count("*").alias("n_cells"))
        )
        active = scratch.advance(
            "alive", degrees.withColumn("n_core_cells", col("n_cells"))
        )
        below_min = col("n_core_cells") < min_degree
        while True:
            n_to_prune, degree_sum = active.agg(
                count_if(below_min), F.sum("n_core_cells")
            ).first()
            if not n_to_prune:
                return materialize(
                    active.select(*_decode_node_id(), "n_core_cells", "n_cells")
                )
            if degree_sum <= n_stored:
                nodes = active.select("node")
                endpoints = {
                    "node": nodes,
                    "neighbor": nodes.where("node < 0").toDF("neighbor"),
                }
                active_edges = lookup(edges, endpoints, "semi", widths={"neighbor": 0})
                edges, n_stored = (
                    scratch.advance("cells", active_edges),
                    degree_sum // 2,
                )
            pruned_nodes = {"node": active.where(below_min).select("node")}
            removed_counts = (
                lookup(
                    _bidirectional_edges(edges),
                    pruned_nodes,
                    "semi",
                    widths={"node": 0},
                )
                .groupBy(col("neighbor").alias("node"))
                .agg(count("*").alias("n_lost"))
            )
            decrements = {"node": scratch.advance("lost", removed_counts)}
            remaining = lookup(
                active.where(~below_min), decrements, "left", widths={"node": 1}
            )
            new_degree = expr("n_core_cells - zeroifnull(n_lost)").alias("n_core_cells")
            active = scratch.advance(
                "alive", remaining.select("node", "n_cells", new_degree)
            )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each user and item with its connected component.

    Returns ``(side, id, component, n_users, n_items)``, where ``component`` is the smallest user
    id in the component.
    """
    with Scratch(pairs.sparkSession) as scratch:
        labels = component_labels(pairs.selectExpr("user_id", "-item_id"), scratch)
        component_stats = labels.groupBy("group").agg(
            expr("min(node) FILTER (WHERE node > 0)").alias("component"),
            expr("count_if(node > 0)").alias("n_users"),
            expr("count_if(node < 0)").alias("n_items"),
        )
        joined = lookup(labels, {"group": component_stats})
        return materialize(
            joined.select(*_decode_node_id(), "component", "n_users", "n_items")
        )


def _bidirectional_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbor, neighbor, node) AS (node, neighbor)"
    )


def _decode_node_id() -> list[Column]:
    return [
        expr(f"if(node > 0, '{USERS}', '{ITEMS}') AS side"),
        F.abs("node").alias("id"),
    ]
