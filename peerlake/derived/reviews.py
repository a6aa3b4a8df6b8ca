"""Tables with one row per review, derived from the review event log."""

from pyspark.sql import DataFrame

from peerlake.functions.events import IS_START, IS_SUCCESS, IS_VERDICT, elapsed_seconds
from peerlake.functions.sql import exprs
from peerlake.operators.combine import flag_matches
from peerlake.operators.membership import KeySet
from peerlake.sources.tables import Tables

REVIEW_KEY = ["checked_peer", "task", "checking_peer"]


def aggregate_reviews(p2p: DataFrame) -> DataFrame:
    """Aggregate the review log to one row per check, for batch or streaming input.

    ``checking_peer`` and ``start_time_s`` come from the first recorded Start, ``judged_by`` and
    ``passed`` from the first recorded verdict, and ``duration_s`` from both. A column is null if
    an event it depends on is missing.
    """
    start_id = f"if({IS_START}, id, NULL)"
    verdict_id = f"if({IS_VERDICT}, id, NULL)"
    return (
        p2p.groupBy("check_id")
        .agg(
            *exprs(
                f"min_by(checking_peer, {start_id}) AS checking_peer",
                f"min_by(time_s, {start_id}) AS start_time_s",
                f"min_by(checking_peer, {verdict_id}) AS judged_by",
                f"min_by({IS_SUCCESS}, {verdict_id}) AS passed",
                f"min_by(time_s, {verdict_id}) AS end_time_s",
            )
        )
        .selectExpr(
            "*", f"{elapsed_seconds('start_time_s', 'end_time_s')} AS duration_s"
        )
    )


def started_reviews(tables: Tables) -> DataFrame:
    """Return one row per check and reviewer with a Start; ``judged`` flags checks with a verdict."""
    verdict_check_ids = tables.p2p.where(IS_VERDICT).select("check_id").distinct()
    starts = tables.p2p.where(IS_START).select("check_id", "checking_peer")
    checks = tables.checks.withColumnsRenamed(
        {"id": "check_id", "peer": "checked_peer"}
    )
    return (
        flag_matches(starts, verdict_check_ids, ["check_id"], "judged")
        .distinct()
        .join(checks, "check_id")
    )


def unfinished_reviews(tables: Tables) -> DataFrame:
    """Return the ``started_reviews`` whose check has no review verdict."""
    starts = tables.p2p.where(IS_START)
    verdicts = tables.p2p.where(IS_VERDICT)
    open_ids = KeySet.of(starts.select("check_id"), but_not=verdicts.select("check_id"))
    checks = tables.checks.withColumnsRenamed(
        {"id": "check_id", "peer": "checked_peer"}
    )
    reviews = (
        open_ids.matching(starts, "check_id")
        .select("check_id", "checking_peer")
        .distinct()
    )
    return reviews.join(open_ids.matching(checks, "check_id"), "check_id")
