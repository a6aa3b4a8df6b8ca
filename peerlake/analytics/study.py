"""Curriculum progress analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlake.derived.checks import (
    filter_awarded_checks,
    check_outcomes,
    checks_with_check_id,
)
from peerlake.derived.curriculum import task_blocks, task_parents
from peerlake.functions.numbers import composite_sort_key
from peerlake.functions.sql import exprs
from peerlake.operators.combine import lookup_join
from peerlake.operators.hierarchy import ancestors
from peerlake.operators.ordered import look_back, total
from peerlake.runtime.scratch import materialize
from peerlake.sources.tables import Tables


def task_records(tables: Tables) -> DataFrame:
    """Return attempt count, first attempt date and first/last award dates per peer and task."""
    awards = (
        tables.xp.selectExpr("check_id AS id")
        .distinct()
        .selectExpr("id", "true AS awarded")
    )
    return (
        tables.checks.join(awards, "id", "left")
        .groupBy("peer", "task")
        .agg(
            *exprs(
                "count(*) AS attempts",
                "min(check_date) AS first_tried_on",
                "min(if(awarded, check_date, NULL)) AS first_awarded_on",
                "max(if(awarded, check_date, NULL)) AS last_awarded_on",
            )
        )
    )


def task_difficulty(tables: Tables) -> DataFrame:
    """Count attempts, passes, failures and first-attempt passes per task."""
    attempt_sort_key = composite_sort_key("unix_date(check_date)", "check_id")
    peer_stats = (
        check_outcomes(tables)
        .groupBy("task", "peer")
        .agg(
            *exprs(
                "count(*) AS attempts",
                "count_if(outcome = 'success') AS successes",
                "count_if(outcome = 'failure') AS failures",
                f"min_by(outcome = 'success', {attempt_sort_key}) AS passed_first",
            )
        )
    )
    task_stats = peer_stats.groupBy("task").agg(
        *exprs(
            "sum(attempts) AS attempts",
            "count(*) AS peer_count",
            "sum(successes) AS successes",
            "sum(failures) AS failures",
            "count_if(passed_first) AS first_try_passes",
        )
    )
    return (
        tables.tasks.selectExpr("title AS task")
        .join(task_stats, "task", "left")
        .fillna(0)
        .selectExpr("*", "try_divide(successes, successes + failures) AS pass_rate")
    )


def block_progress(tables: Tables) -> DataFrame:
    """Return each peer's progress in every block where they have at least one check."""
    blocks = task_blocks(tables).selectExpr(
        "*", "count(*) OVER (PARTITION BY block) AS block_size"
    )
    return (
        lookup_join(task_records(tables), blocks, ["task"], "inner")
        .groupBy("peer", "block")
        .agg(
            *exprs(
                "count(last_awarded_on) AS tasks_done",
                "max(block_size) AS tasks_total",
                "min(first_tried_on) AS started_on",
                "if(count(last_awarded_on) = max(block_size), max(last_awarded_on), NULL)"
                " AS completed_on",
            )
        )
    )


def xp_leaderboard(tables: Tables) -> DataFrame:
    """Compute each peer's cumulative XP and rank for every month since their first award.

    To avoid sorting all peers in a month, peers are counted per distinct XP total. A peer's rank
    is one plus the number of peers with a higher total.
    """
    monthly_xp = materialize(
        tables.xp.join(checks_with_check_id(tables), "check_id")
        .groupBy("peer", F.expr("trunc(check_date, 'month') AS month"))
        .agg(F.expr("sum(xp_amount) AS gained"))
    )
    window_sql = "(PARTITION BY peer ORDER BY month)"
    last_month = monthly_xp.selectExpr("max(month)").scalar()
    cumulative_xp = materialize(
        monthly_xp.selectExpr(
            "*",
            f"sum(gained) OVER {window_sql} AS xp_total",
            f"add_months(lead(month) OVER {window_sql}, -1) AS holds_until",
        )
        .withColumn("holds_until", F.coalesce("holds_until", last_month))
        .selectExpr(
            "*",
            "explode(sequence(0, int(months_between(holds_until, month)))) AS later",
        )
        .selectExpr(
            "add_months(month, later) AS month_start",
            "peer",
            "if(later = 0, gained, 0) AS xp_gained",
            "xp_total",
        )
    )
    peer_counts = (
        cumulative_xp.groupBy("month_start", "xp_total")
        .count()
        .selectExpr("*", "-xp_total AS falling")
    )
    ranks = look_back(
        peer_counts, ["month_start"], ["falling"], ahead=total("count")
    ).selectExpr("month_start", "xp_total", "ahead + 1 AS standing")
    return lookup_join(
        cumulative_xp, ranks, ["month_start", "xp_total"], "inner"
    ).select(*cumulative_xp.columns, "standing")


def prerequisite_violations(tables: Tables) -> DataFrame:
    """Find checks where the peer had not completed the direct prerequisite by the check date."""
    completions = (
        filter_awarded_checks(tables, tables.checks)
        .groupBy("peer", F.expr("task AS parent_task"))
        .agg(F.expr("min(check_date) AS parent_completed_on"))
    )
    checks_with_parent = checks_with_check_id(tables).join(
        task_parents(tables).dropna(), "task"
    )
    return (
        lookup_join(checks_with_parent, completions, ["peer", "parent_task"])
        .where("parent_completed_on IS NULL OR parent_completed_on > check_date")
        .select(
            "check_id",
            "peer",
            "task",
            "check_date",
            "parent_task",
            "parent_completed_on",
        )
    )


def unlocked_tasks(tables: Tables) -> DataFrame:
    """List the unlocked, incomplete tasks for each registered peer."""
    records = materialize(
        task_records(tables).select("peer", "task", "attempts", "first_awarded_on")
    )
    prerequisites = task_parents(tables)
    peers = tables.peers.selectExpr("nickname AS peer")
    # The list of root tasks is bounded by the curriculum, which does not grow with the data.
    root_tasks = (
        prerequisites.where("parent_task IS NULL")
        .selectExpr("collect_list(task)")
        .scalar()
    )
    unlocked_roots = peers.withColumn("roots", root_tasks).selectExpr(
        "peer", "explode(roots) AS task", "date(NULL) AS unlocked_on"
    )
    unlocked_children = (
        records.selectExpr(
            "peer", "task AS parent_task", "first_awarded_on AS unlocked_on"
        )
        .dropna()
        .join(peers, "peer", "left_semi")
        .join(prerequisites, "parent_task")
        .drop("parent_task")
    )
    return (
        unlocked_roots.unionByName(unlocked_children)
        .join(records, ["peer", "task"], "left")
        .where("first_awarded_on IS NULL")
        .selectExpr("peer", "task", "unlocked_on", "coalesce(attempts, 0) AS attempts")
    )


def prerequisite_closure(tables: Tables) -> DataFrame:
    """Return the transitive closure of prerequisites. A task in a cycle is its own ancestor."""
    return ancestors(task_parents(tables)).toDF("task", "ancestor", "distance")


def task_completion_curves(tables: Tables) -> DataFrame:
    """Estimate each task's cumulative completion rate by ``days`` since prerequisite completion.

    Uses the Kaplan-Meier estimator: peers who have not completed the task stay ``at_risk`` until
    they are right-censored at the latest check date. Peers who completed it before its prerequisite
    are excluded. Durations are pre-aggregated, so a task's window has at most one row per day.
    """
    completions = materialize(
        filter_awarded_checks(tables, tables.checks)
        .groupBy("peer", "task")
        .agg(F.min("check_date"))
    )
    censor_date = tables.checks.selectExpr("max(check_date)").scalar()
    survival_window = Window.partitionBy("task").orderBy("days")
    at_risk_window = Window.partitionBy("task").orderBy(F.desc("days"))
    survival_prob = F.product(F.expr("1 - completed / at_risk")).over(survival_window)
    return (
        completions.toDF("peer", "parent_task", "unlocked_on")
        .join(task_parents(tables), "parent_task")
        .join(
            completions.toDF("peer", "task", "completed_on"), ["peer", "task"], "left"
        )
        .withColumn(
            "days", F.datediff(F.coalesce("completed_on", censor_date), "unlocked_on")
        )
        .where("days >= 0")
        .groupBy("task", "days")
        .agg(*exprs("count(*) AS waits", "count(completed_on) AS completed"))
        .withColumn("at_risk", F.sum("waits").over(at_risk_window))
        .where("completed > 0")
        .select("task", "days", "at_risk", "completed")
        .withColumn("completed_share", 1 - survival_prob)
    )
