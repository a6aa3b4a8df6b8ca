"""PageRank with a fixed number of iterations.

Each iteration hands all nodes one equal amount, from random jumps and from nodes without outgoing
edges, and moves the rest along the edges. A final score is therefore a sum over k of the amount
handed out k iterations before the end, times the node's share of the walks of k steps.

The walks do not depend on those amounts. Several steps can thus run as one job over one shuffle
of the edges, where the usual formulation must stop after every step for a global sum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.operators.combine import lookup_join, union_all
from peerlake.runtime.scratch import WorkingTable, materialize

_STEPS_PER_JOB = 4


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """``(node, score)`` for the one column of ``nodes``, linked by the distinct ``edges``."""
    links = materialize(
        lookup_join(
            edges, edges.groupBy("source").count(), ["source"], "inner"
        ).selectExpr("source AS node", "target", f"{damping}D / count AS share")
    )
    walks = nodes.toDF("node").selectExpr("node", "0 AS steps", "1D AS weight")
    all_walks, totals = [walks], [max(nodes.count(), 1)]
    for first in range(1, iterations + 1, _STEPS_PER_JOB):
        lengths = range(first, min(first + _STEPS_PER_JOB, iterations + 1))
        table = WorkingTable(nodes.sparkSession)
        sums = table.write(
            _extend_walks(walks, links, lengths),
            *(f"sum(if(steps = {steps}, weight, 0)) AS of{steps}" for steps in lengths),
        )
        totals += [sums[f"of{steps}"] or 0 for steps in lengths]
        all_walks.append(table.rows)
        walks = table.rows.where(f"steps = {lengths[-1]}")

    amounts = ", ".join(f"{amount}D" for amount in _compute_teleport_weights(totals))
    score = F.expr(f"sum(array({amounts})[steps] * weight) AS score")
    return union_all(all_walks).groupBy("node").agg(score)


def _extend_walks(walks: DataFrame, links: DataFrame, lengths: range) -> DataFrame:
    """The weight of the walks that end in each node, for each of the next ``lengths``."""
    longer = []
    for steps in lengths:
        walks = (
            lookup_join(links, walks, ["node"], "inner")
            .groupBy("target")
            .agg(F.expr("sum(share * weight) AS weight"))
            .selectExpr("target AS node", f"{steps} AS steps", "weight")
            # The same filter that the next join implies, so that both readers share one shuffle.
            .where("node IS NOT NULL")
        )
        longer.append(walks)
    return union_all(longer)


def _compute_teleport_weights(totals: list[float]) -> list[float]:
    """What each iteration hands to every node, the last first: enough to make the scores sum to 1.

    ``totals`` holds the summed weight of the walks of 0, 1, 2, ... steps.
    """
    amounts: list[float] = []
    for _ in totals:
        in_motion = sum(amount * total for amount, total in zip(amounts, totals[1:]))
        amounts.insert(0, (1 - in_motion) / totals[0])
    return amounts
