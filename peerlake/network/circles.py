"""Structural analysis of the friendship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.derived.checks import filter_awarded_checks
from peerlake.derived.friendships import both_directions, friend_pairs
from peerlake.functions.sql import exprs
from peerlake.operators.combine import lookup_join
from peerlake.operators.graph.communities import communities
from peerlake.operators.graph.components import connected_components, with_group_sizes
from peerlake.operators.graph.paths import nearest_origins
from peerlake.operators.graph.triangles import triangles
from peerlake.runtime.scratch import materialize
from peerlake.sources.tables import Tables


def friend_triangles(tables: Tables) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each peer with a friend."""
    pairs = materialize(friend_pairs(tables))
    endpoints = pairs.selectExpr(
        "explode(array(peer1, peer2)) AS peer", "false AS corner"
    )
    triangle_nodes = triangles(pairs).selectExpr("explode(array(a, b, c))", "true")
    max_triangles = "friend_count * (friend_count - 1D) / 2"
    return (
        endpoints.union(triangle_nodes)
        .groupBy("peer")
        .agg(
            *exprs(
                "count_if(NOT corner) AS friend_count", "count_if(corner) AS triangles"
            )
        )
        .selectExpr(
            "*", f"coalesce(try_divide(triangles, {max_triangles}), 0) AS clustering"
        )
    )


def friend_circles(tables: Tables) -> DataFrame:
    """Assign each peer to a connected component (``circle``), labelled by its smallest name."""
    components = connected_components(
        both_directions(materialize(friend_pairs(tables)))
    )
    isolated_nodes = (
        tables.peers.selectExpr("nickname AS node")
        .union(tables.friends.where("peer1 = peer2").select("peer1"))
        .distinct()
        .join(components, "node", "left_anti")
        .selectExpr("node", "node", "1L")
    )
    return (
        with_group_sizes(components, "component")
        .union(isolated_nodes)
        .toDF("peer", "circle", "circle_size")
    )


def study_groups(tables: Tables) -> DataFrame:
    """Assign each peer with a friend to a community, labelled by its smallest name."""
    members = communities(materialize(friend_pairs(tables)).selectExpr("*", "1L"))
    groups = members.groupBy("community").agg(
        *exprs("min(node) AS study_group", "count(*) AS group_size")
    )
    return lookup_join(members, groups, ["community"], "inner").selectExpr(
        "node AS peer", "study_group", "group_size"
    )


def nearest_helper(tables: Tables, task: str) -> DataFrame:
    """For each registered peer, find the nearest peer by friendship hops who completed ``task``."""
    helpers = (
        filter_awarded_checks(tables, tables.checks.where(F.col("task") == task))
        .select("peer")
        .distinct()
    )
    nearest = nearest_origins(
        both_directions(materialize(friend_pairs(tables))), helpers
    )
    return tables.peers.selectExpr("nickname AS peer").join(
        nearest.toDF("peer", "helper", "hops"), "peer", "left"
    )
