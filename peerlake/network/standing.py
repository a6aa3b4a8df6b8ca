"""Reputation scoring and trading ring detection on the recommendation and payment graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.derived.ledger import ledger_by_pair
from peerlake.operators.graph.components import strong_components, with_group_sizes
from peerlake.operators.graph.pagerank import pagerank
from peerlake.runtime.scratch import materialize
from peerlake.sources.tables import Tables


def reviewer_reputation(
    tables: Tables, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for each registered peer, with recommendations as edges. Scores sum to 1."""
    peers = tables.peers.select("nickname")
    edges = materialize(
        tables.recommendations.where("peer <> recommended_peer")
        .selectExpr("peer AS source", "recommended_peer AS target")
        .distinct()
        .join(peers.toDF("source"), "source", "left_semi")
        .join(peers.toDF("target"), "target", "left_semi")
    )
    return pagerank(peers, edges, iterations, damping).toDF("peer", "score")


def point_trading_rings(tables: Tables, regular_points: int) -> DataFrame:
    """Find strongly connected components of two or more peers in the payment graph.

    An edge exists when one peer has paid another at least ``regular_points`` in total. Each ring is
    labelled by its smallest name.
    """
    payments = (
        ledger_by_pair(tables.transferred_points.where("checked_peer <> checking_peer"))
        .where(F.col("points_amount") >= regular_points)
        .selectExpr("checked_peer AS source", "checking_peer AS target")
    )
    rings = with_group_sizes(strong_components(payments), "component")
    return rings.toDF("peer", "ring", "ring_size").where("ring_size > 1")
