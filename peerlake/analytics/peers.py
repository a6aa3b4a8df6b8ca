"""Peer activity profiles and cohort retention."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.derived.attendance import days_present
from peerlake.derived.checks import checks_with_check_id
from peerlake.derived.friendships import both_directions, friend_pairs
from peerlake.derived.ledger import to_postings
from peerlake.functions.events import IS_ENTRY, IS_START
from peerlake.functions.sql import exprs
from peerlake.operators.combine import union_all
from peerlake.runtime.scratch import materialize
from peerlake.sources.tables import Tables

_PROFILE_TOTALS = (
    "check_count",
    "tasks_completed",
    "xp_total",
    "reviews_given",
    "points_change",
    "friend_count",
    "days_on_campus",
)


def peer_profile(tables: Tables) -> DataFrame:
    """Return study, review, points, friendship and attendance metrics for each registered peer.

    Partial rows from each table are unioned and aggregated by peer to avoid one join per table.
    """
    xp_per_check = tables.xp.groupBy("check_id").agg(F.expr("sum(xp_amount) AS xp"))
    study_metrics = (
        checks_with_check_id(tables)
        .join(xp_per_check, "check_id", "left")
        .groupBy("peer", "task")
        .agg(*exprs("count(*) AS check_count", "sum(xp) AS xp_total"))
        .selectExpr(
            "peer", "check_count", "xp_total", "nvl2(xp_total, 1, 0) AS tasks_completed"
        )
    )
    reviews = tables.p2p.where(IS_START).select("checking_peer", "check_id").distinct()
    postings = to_postings(tables.transferred_points, "checking_peer", "checked_peer")
    facts = [
        tables.peers.selectExpr("nickname AS peer", "true AS registered"),
        study_metrics,
        reviews.selectExpr("checking_peer AS peer", "1 AS reviews_given"),
        postings.toDF("peer", "points_change"),
        both_directions(friend_pairs(tables)).selectExpr(
            "source AS peer", "1 AS friend_count"
        ),
        days_present(tables).selectExpr("*", "1 AS days_on_campus"),
    ]
    sum_exprs = (f"coalesce(sum({name}), 0) AS {name}" for name in _PROFILE_TOTALS)
    return (
        union_all(facts, fill_missing=True)
        .groupBy("peer")
        .agg(
            *exprs(
                *sum_exprs,
                "max(visit_date) AS last_visit",
                "bool_or(registered) AS registered",
            )
        )
        .where("registered")
        .drop("registered")
    )


def cohort_retention(tables: Tables) -> DataFrame:
    """Count monthly active peers per cohort, where a cohort is defined by first active month.

    A peer is active in any month in which they have a check or a campus entry.
    """
    activity = tables.checks.selectExpr(
        "peer", "trunc(check_date, 'month') AS month"
    ).union(
        tables.time_tracking.where(IS_ENTRY).selectExpr(
            "peer", "trunc(visit_date, 'month')"
        )
    )
    # One row per (cohort_month, month), regardless of the number of peers.
    active_counts = materialize(
        activity.distinct()
        .selectExpr("month", "min(month) OVER (PARTITION BY peer) AS cohort_month")
        .groupBy("cohort_month", "month")
        .count()
    )
    return (
        active_counts.where("month = cohort_month")
        .withColumn("last_month", active_counts.selectExpr("max(month)").scalar())
        .selectExpr(
            "cohort_month",
            "count AS cohort_size",
            "explode(sequence(0, int(months_between(last_month, cohort_month)))) AS months_since",
        )
        .selectExpr("*", "add_months(cohort_month, months_since) AS month")
        .join(active_counts, ["cohort_month", "month"], "left")
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "coalesce(count, 0) AS active_peers",
        )
    )
