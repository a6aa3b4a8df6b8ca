"""Checks with their outcomes and XP awards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.events import IS_FAILURE, IS_START, IS_SUCCESS
from peerlake.functions.sql import exprs
from peerlake.sources.tables import Tables

_OUTCOME = """
    CASE WHEN failed THEN 'failure'
         WHEN review_passed AND (grader_passed OR NOT graded) THEN 'success'
         ELSE 'pending'
    END"""


def checks_with_check_id(tables: Tables) -> DataFrame:
    """Return the checks with ``id`` renamed to ``check_id``, the join key for logs and XP."""
    return tables.checks.withColumnRenamed("id", "check_id")


def aggregate_check_logs(p2p: DataFrame, autograder: DataFrame) -> DataFrame:
    """Return ``(check_id, start_time_s, outcome)`` per check in either log, batch or streaming.

    A check fails if either stage has a Failure. It succeeds if its review succeeded and the
    autograder succeeded or never ran. Anything else is pending.
    """
    events = p2p.selectExpr(
        "check_id", "state", "time_s", "true AS by_peer"
    ).unionByName(
        autograder.selectExpr(
            "check_id", "state", "int(NULL) AS time_s", "false AS by_peer"
        )
    )
    return (
        events.groupBy("check_id")
        .agg(
            *exprs(
                f"min(if({IS_START}, time_s, NULL)) AS start_time_s",
                f"bool_or({IS_FAILURE}) AS failed",
                f"bool_or(by_peer AND {IS_SUCCESS}) AS review_passed",
                f"bool_or(NOT by_peer AND {IS_SUCCESS}) AS grader_passed",
                "bool_or(NOT by_peer) AS graded",
            )
        )
        .selectExpr("check_id", "start_time_s", f"{_OUTCOME} AS outcome")
    )


def check_outcomes(tables: Tables) -> DataFrame:
    """Return every check with its review start time and outcome; see ``aggregate_check_logs``."""
    return (
        checks_with_check_id(tables)
        .join(aggregate_check_logs(tables.p2p, tables.autograder), "check_id", "left")
        .fillna({"outcome": "pending"})
    )


def max_xp_per_check(tables: Tables) -> DataFrame:
    """Return ``(check_id, xp_amount)`` with the maximum XP for each check that has an award."""
    return tables.xp.groupBy("check_id").agg(F.expr("max(xp_amount) AS xp_amount"))


def filter_awarded_checks(tables: Tables, checks: DataFrame) -> DataFrame:
    """Filter ``checks`` to those with at least one XP award, without duplicating rows."""
    return checks.join(
        tables.xp.selectExpr("check_id AS id").distinct(), "id", "left_semi"
    )
