"""Peer review analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.derived.checks import checks_with_check_id
from peerlake.derived.friendships import friend_pairs
from peerlake.derived.ledger import derive_point_transfers
from peerlake.derived.reviews import aggregate_reviews
from peerlake.functions.events import IS_FAILURE
from peerlake.functions.sql import exprs
from peerlake.operators.combine import lookup_join
from peerlake.operators.ordered import look_back, total
from peerlake.runtime.scratch import materialize
from peerlake.schema import SECONDS_PER_DAY
from peerlake.sources.tables import Tables


def reviewer_scorecard(tables: Tables) -> DataFrame:
    """Aggregate reviews, verdicts, autograder-overturned passes and median duration per reviewer.

    The median is exact. Spark keeps a count per distinct duration (bounded by the seconds in a
    day) and partially aggregates before the shuffle, so high-volume reviewers do not cause skew.
    """
    failed_runs = tables.autograder.where(IS_FAILURE).groupBy("check_id").count()
    return (
        aggregate_reviews(tables.p2p)
        .where("checking_peer IS NOT NULL")
        .join(failed_runs.toDF("check_id", "failed_runs"), "check_id", "left")
        .groupBy("checking_peer")
        .agg(
            *exprs(
                "count(*) AS reviews",
                "count_if(passed) AS passed",
                "count_if(NOT passed) AS failed",
                "count_if(passed AND failed_runs > 0) AS overturned",
                "median(duration_s) AS median_duration_s",
            )
        )
    )


def points_history(tables: Tables) -> DataFrame:
    """Rebuild each peer's daily points earned, points spent and balance from the review log."""
    return (
        derive_point_transfers(tables.p2p, tables.checks)
        .selectExpr(
            "check_date",
            "stack(2, checking_peer, true, checked_peer, false) AS (peer, earns)",
        )
        .groupBy("peer", "check_date")
        .agg(*exprs("count_if(earns) AS earned", "count_if(NOT earns) AS spent"))
        .selectExpr(
            "*",
            "sum(earned - spent) OVER (PARTITION BY peer ORDER BY check_date) AS balance",
        )
    )


def friend_review_bias(tables: Tables) -> DataFrame:
    """Compare per-task pass rates for reviews by friends and non-friends."""
    verdicts = (
        aggregate_reviews(tables.p2p)
        .join(checks_with_check_id(tables), "check_id")
        .where("judged_by <> peer")
        .selectExpr(
            "task",
            "passed",
            "least(peer, judged_by) AS peer1",
            "greatest(peer, judged_by) AS peer2",
        )
    )
    friendships = friend_pairs(tables).selectExpr("*", "true AS friends")
    return (
        lookup_join(verdicts, friendships, ["peer1", "peer2"])
        .groupBy("task")
        .agg(
            *exprs(
                "count(friends) AS friend_reviews",
                "count_if(friends IS NULL) AS other_reviews",
                "avg(if(friends, int(passed), NULL)) AS friend_pass_rate",
                "avg(if(friends, NULL, int(passed))) AS other_pass_rate",
            )
        )
    )


def overlapping_reviews(tables: Tables) -> DataFrame:
    """Find finished reviews that overlap others by the same reviewer, counted in ``other_reviews``.

    Two running counts per reviewer avoid a self-join: the reviews overlapping a given review are
    those that started before its end, minus those that had ended by its start.
    """
    review_columns = [
        "check_id",
        "checking_peer",
        "check_date",
        "start_time_s",
        "duration_s",
    ]
    finished_reviews = aggregate_reviews(tables.p2p).where("duration_s > 0")
    start_sql = f"{SECONDS_PER_DAY}L * unix_date(check_date) + start_time_s"
    endpoints = materialize(
        finished_reviews.join(checks_with_check_id(tables), "check_id").select(
            *review_columns
        )
    ).selectExpr(
        "*",
        f"stack(2, {start_sql}, true, {start_sql} + duration_s, false) AS (moment, opens)",
    )
    # Ends sort before starts, so back-to-back reviews do not count as overlapping.
    running_counts = look_back(
        endpoints,
        ["checking_peer"],
        ["moment", "opens", "check_id"],
        begun=total("int(opens)"),
        ended=total("int(NOT opens)"),
    )
    return (
        running_counts.groupBy(*review_columns)
        .agg(F.expr("sum(if(opens, -ended, begun)) - 1 AS other_reviews"))
        .where("other_reviews > 0")
    )
