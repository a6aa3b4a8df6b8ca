"""Connected and strongly connected components, each labelled with its smallest node."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerlake.functions.sql import exprs
from peerlake.operators.combine import lookup_join, union_all
from peerlake.runtime.scratch import WorkingTable

# Trimming stops once a pass retains more than this fraction of the edges.
_TRIM_THRESHOLD = 0.75


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node. ``edges`` must contain both directions."""
    directed_edges = edges.selectExpr("source", "target", "'component' AS way")
    return _propagate_min_labels(directed_edges, ["component"])


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for all nodes on a cycle. Others may appear as singletons.

    Each node is labelled with its smallest upstream and downstream node. If the two labels are
    equal, they identify its component. An edge whose endpoints differ in either label is on no
    cycle and is dropped, so the remaining graph splits quickly and is processed the same way.
    """
    remaining_edges = WorkingTable(edges.sparkSession)
    components = [edges.selectExpr("source AS node", "source AS component").limit(0)]
    while _write_trimmed_edges(remaining_edges, edges):
        directed_edges = remaining_edges.rows.selectExpr(
            "stack(2, source, target, 'up', target, source, 'down') AS (source, target, way)"
        )
        labels = _propagate_min_labels(directed_edges, ["up", "down"])
        components.append(
            labels.where("up = down").selectExpr("node", "up AS component")
        )
        unresolved_nodes = labels.where("up <> down")
        edges = (
            remaining_edges.rows.join(
                unresolved_nodes.toDF("source", "up", "down"), "source"
            )
            .join(
                unresolved_nodes.toDF("target", "up", "down"), ["target", "up", "down"]
            )
            .select("source", "target")
        )
    return union_all(components)


def with_group_sizes(df: DataFrame, group_col: str) -> DataFrame:
    """Append a ``count`` column with the number of rows that share each ``group_col`` value."""
    sizes = df.groupBy(group_col).count()
    return lookup_join(df, sizes, [group_col], "inner").select(*df.columns, "count")


def _write_trimmed_edges(table: WorkingTable, edges: DataFrame) -> int:
    """Trim most edges incident to source or sink nodes, write the rest and return their count."""
    count = table.write(edges, "count(*) AS edges")["edges"]
    while count:
        edges = table.rows
        nodes_with_incoming = edges.selectExpr("target AS source").distinct()
        nodes_with_outgoing = edges.selectExpr("source AS target").distinct()
        edges = lookup_join(edges, nodes_with_incoming, ["source"], "left_semi")
        edges = lookup_join(edges, nodes_with_outgoing, ["target"], "left_semi")
        previous_count = count
        count = table.write(edges, "count(*) AS edges")["edges"]
        if count > previous_count * _TRIM_THRESHOLD:
            break
    return count


def _propagate_min_labels(edges: DataFrame, directions: Sequence[str]) -> DataFrame:
    """Label each node with the smallest node that reaches it in each direction (``way``).

    Two shortcuts let labels cross long chains in far fewer iterations than the chain has edges.
    Each node reads directly from the node its label points to (pointer jumping). A node whose
    labels were all equal shares a component with that ``leader`` node, and sends its updates
    straight back to it.
    """
    table = WorkingTable(edges.sparkSession)
    endpoints = edges.selectExpr(
        "way", "stack(2, target, source, source, source) AS (node, offer)"
    )
    label_exprs = (
        f"min(if(way = '{d}', least(node, offer), node)) AS {d}" for d in directions
    )
    initial_labels = endpoints.groupBy("node").agg(*exprs(*label_exprs))
    table.write(initial_labels.selectExpr("*", "node AS leader", "true AS changed"))
    while table.write(
        _update_labels(table.rows, edges, directions), "count_if(changed) AS nodes"
    )["nodes"]:
        pass
    return table.rows.select("node", *directions)


def _update_labels(
    labels: DataFrame, edges: DataFrame, directions: Sequence[str]
) -> DataFrame:
    """Run one propagation step, keeping the minimum of each node's current and received labels."""
    shortcut_edges = (
        labels.selectExpr(
            f"{d} AS source", "node AS target", f"'{d}' AS way", "true AS jump"
        )
        for d in directions
    )
    label_exprs = (f"if(way = '{d}', {d}, NULL) AS {d}" for d in directions)
    messages = (
        union_all([edges, *shortcut_edges], fill_missing=True)
        .join(labels.withColumnRenamed("node", "source"), "source")
        .where("changed OR jump")
        .selectExpr("target AS node", *label_exprs)
    )
    leader_updates = labels.where("changed AND leader IS NOT NULL").selectExpr(
        "leader AS node", *directions
    )
    current = labels.selectExpr(
        "node", *directions, *(f"{d} AS old_{d}" for d in directions)
    )

    all_equal_sql = " AND ".join(f"old_{d} = old_{directions[0]}" for d in directions)
    leader_sql = f"if({all_equal_sql}, old_{directions[0]}, NULL) AS leader"
    changed_sql = " OR ".join(f"{d} <> old_{d}" for d in directions)
    return (
        union_all([current, messages, leader_updates], fill_missing=True)
        .groupBy("node")
        .agg(*exprs(*(f"min({name}) AS {name}" for name in current.columns[1:])))
        .selectExpr("node", *directions, leader_sql, f"{changed_sql} AS changed")
    )
