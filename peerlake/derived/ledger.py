"""Point transfers derived from reviews, and their representation in the ledger."""

from pyspark.sql import DataFrame

from peerlake.functions.events import IS_START
from peerlake.functions.sql import exprs

PAIR_KEY = ["checking_peer", "checked_peer"]


def derive_point_transfers(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Return one ``(p2p_id, checking_peer, checked_peer, check_date)`` transfer per Start event.

    Self-reviews and events without a matching check transfer no points and are excluded.
    """
    return (
        p2p.where(IS_START)
        .selectExpr("id AS p2p_id", "check_id", "checking_peer")
        .join(
            checks.selectExpr("id AS check_id", "peer AS checked_peer", "check_date"),
            "check_id",
        )
        .where("checking_peer <> checked_peer")
        .drop("check_id")
    )


def ledger_by_pair(ledger: DataFrame) -> DataFrame:
    """Sum the ledger's points per directed peer pair, keeping each pair's lowest id."""
    return (
        ledger.groupBy(*PAIR_KEY)
        .agg(
            *exprs("min(id) AS id", "coalesce(sum(points_amount), 0) AS points_amount")
        )
        .select("id", *PAIR_KEY, "points_amount")
    )


def to_postings(transfers: DataFrame, receiver_col: str, payer_col: str) -> DataFrame:
    """Unpivot each transfer into two ``(peer, points)`` rows: a credit and a debit."""
    points = "coalesce(points_amount, 0L)"
    return transfers.selectExpr(
        f"stack(2, {receiver_col}, {points}, {payer_col}, -{points}) AS (peer, points)"
    )
