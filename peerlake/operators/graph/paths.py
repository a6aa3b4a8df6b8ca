"""Multi-source shortest paths using breadth-first search (BFS)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.combine import lookup_join, union_all
from peerlake.runtime.scratch import WorkingTable, materialize

# The hops of one job share a single scan and shuffle of the edges.
HOPS_PER_JOB = 4
# Completed BFS layers are compacted once they span this many tables.
MAX_LAYER_TABLES = 8


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``(node, origin, hops)`` with the nearest origin of each reachable node.

    Ties go to the smallest origin. ``edges`` must contain both directions and ``origins`` must be
    a single column of distinct nodes. In an undirected graph, a neighbour of the frontier is
    unvisited unless it is in one of the last two layers, so the search never rescans the full
    visited set and query plans do not grow with the distance.
    """
    # Zero-length self-loops carry nodes over to the next hop, so a hop reads its input only once.
    self_loops = edges.selectExpr(
        "source", "source AS target", "0 AS length"
    ).distinct()
    weighted_edges = materialize(
        edges.selectExpr("source", "target", "1 AS length").union(self_loops)
    )

    recent_layers = materialize(
        origins.toDF("node").selectExpr("node", "node AS origin", "0 AS hops")
    )
    initial_layer, table_sizes = recent_layers, {}
    for depth in count(0, HOPS_PER_JOB):
        target_depth = depth + HOPS_PER_JOB
        for frontier_depth in range(depth, target_depth):
            recent_layers = _expand_frontier(
                weighted_edges, recent_layers, frontier_depth
            )
        layer_table = WorkingTable(edges.sparkSession)
        metrics = layer_table.write(
            recent_layers.where(f"hops > {depth}"),
            "count(*) AS size",
            "max(hops) AS last",
        )
        table_sizes[layer_table] = metrics["size"]
        if metrics["last"] != target_depth:
            return union_all([initial_layer, *(table.rows for table in table_sizes)])
        recent_layers = layer_table.rows.where(f"hops >= {target_depth - 1}")
        if len(table_sizes) >= MAX_LAYER_TABLES:
            _compact_smallest_tables(table_sizes, spare=layer_table)


def _expand_frontier(
    edges: DataFrame, visited: DataFrame, frontier_depth: int
) -> DataFrame:
    return (
        lookup_join(
            edges, visited.withColumnRenamed("node", "source"), ["source"], "inner"
        )
        .where(f"length = 0 OR hops = {frontier_depth}")
        .groupBy(F.expr("target AS node"))
        .agg(F.expr("min(struct(hops + length AS hops, origin)) AS way"))
        .select("node", "way.origin", "way.hops")
    )


def _compact_smallest_tables(
    sizes: dict[WorkingTable, int], spare: WorkingTable
) -> None:
    """Merge the smaller half of the tables, excluding ``spare``, to avoid rewriting large ones."""
    smallest_tables = sorted(sizes.keys() - {spare}, key=sizes.get)[: len(sizes) // 2]
    compacted = WorkingTable(spare.rows.sparkSession)
    compacted.write(
        union_all(table.rows for table in smallest_tables).hint("rebalance")
    )
    sizes[compacted] = sum(map(sizes.pop, smallest_tables))
    for table in smallest_tables:
        table.release()
