"""Campus attendance, occupancy and co-presence analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.derived.attendance import PEER_DAY_KEY, days_present, with_previous_swipe
from peerlake.derived.checks import checks_with_check_id
from peerlake.derived.friendships import friend_pairs
from peerlake.functions.events import IS_ENTRY, IS_EXIT, IS_START
from peerlake.functions.sql import exprs, with_computed
from peerlake.operators.combine import lookup_join
from peerlake.operators.ordered import latest, look_back
from peerlake.runtime.scratch import materialize
from peerlake.sources.tables import Tables


def campus_visits(tables: Tables) -> DataFrame:
    """Return one row per entry immediately followed by an exit for the same peer and day."""
    exits = with_previous_swipe(tables).where(f"was_inside AND {IS_EXIT}")
    return exits.selectExpr(
        "previous_id AS entry_id",
        "id AS exit_id",
        *PEER_DAY_KEY,
        "previous_s AS entered_s",
        "time_s - previous_s AS duration_s",
    )


def _visit_intervals(tables: Tables) -> DataFrame:
    """Return visits lasting at least one second as ``[entered_s, left_s)`` intervals."""
    return (
        campus_visits(tables)
        .where("duration_s > 0")
        .selectExpr(*PEER_DAY_KEY, "entered_s", "entered_s + duration_s AS left_s")
    )


def campus_peak_occupancy(tables: Tables) -> DataFrame:
    """Compute daily peak occupancy, the time it was first reached, and total person-seconds.

    Entries and exits are pre-aggregated per second, limiting each daily window to 86,400 rows.
    """
    return (
        _visit_intervals(tables)
        .selectExpr(
            "visit_date", "stack(2, entered_s, 1, left_s, -1) AS (time_s, change)"
        )
        .groupBy("visit_date", "time_s")
        .agg(F.expr("sum(change) AS change"))
        .selectExpr(
            "*", "sum(change) OVER (PARTITION BY visit_date ORDER BY time_s) AS inside"
        )
        .groupBy("visit_date")
        .agg(
            *exprs(
                "max(inside) AS peak",
                "max_by(time_s, struct(inside, -time_s)) AS peak_time_s",
                "sum(-change * time_s) AS person_seconds",
            )
        )
    )


def review_presence(tables: Tables) -> DataFrame:
    """Flag whether each of the two peers was badged in at every review Start event.

    This is an as-of join. Start events are unioned with the swipes and ordered after any swipes in
    the same second. Each event takes the state of the latest preceding swipe.
    """
    review_starts = materialize(
        tables.p2p.where(IS_START)
        .join(checks_with_check_id(tables), "check_id")
        .selectExpr(
            "id",
            "check_id",
            "check_date AS visit_date",
            "time_s",
            "stack(2, peer, false, checking_peer, true) AS (peer, checking)",
        )
    )
    timeline = tables.time_tracking.unionByName(review_starts, allowMissingColumns=True)
    # ``checking`` is null for swipes, so they sort first within a second.
    return (
        look_back(
            timeline,
            PEER_DAY_KEY,
            ["time_s", "checking", "id"],
            inside=latest(IS_ENTRY),
        )
        .where("checking IS NOT NULL")
        .groupBy(F.expr("id AS p2p_id"), "check_id")
        .agg(
            *exprs(
                "count_if(inside AND NOT checking) > 0 AS checked_inside",
                "count_if(inside AND checking) > 0 AS checking_inside",
            )
        )
    )


def attendance_streaks(tables: Tables) -> DataFrame:
    """Return each peer's days on campus and longest daily streak, taking the earliest on ties."""
    row_number_sql = "row_number() OVER (PARTITION BY peer ORDER BY visit_date)"
    return (
        days_present(tables)
        .selectExpr("*", f"unix_date(visit_date) - {row_number_sql} AS streak")
        .groupBy("peer", "streak")
        .agg(*exprs("count(*) AS days", "min(visit_date) AS first_day"))
        .groupBy("peer")
        .agg(
            *exprs(
                "sum(days) AS days_present",
                "max(days) AS longest_streak",
                "min_by(first_day, struct(-days, first_day)) AS streak_start",
            )
        )
    )


def _sum_interval_seconds(endpoints_sql: str) -> str:
    """Build SQL that sums interval lengths from a sorted array of alternating starts and ends."""
    return f"aggregate({endpoints_sql}, 0, (covered, time_s) -> time_s - covered)"


def friends_time_together(tables: Tables) -> DataFrame:
    """Compute the days and seconds that each pair of friends overlapped on campus.

    To avoid a visit-level self-join, entry and exit times are collected into one array per peer
    and day, whose size is bounded by the seconds in a day. Merging two arrays gives the time when
    exactly one peer was inside (the symmetric difference); the remaining time is their overlap.
    """
    daily_intervals = materialize(
        _visit_intervals(tables)
        .groupBy(*PEER_DAY_KEY)
        .agg(
            *exprs(
                "flatten(collect_list(array(entered_s, left_s))) AS edges",
                "sum(left_s - entered_s) AS seconds",
            )
        )
    )
    # Join from the friend with fewer swipes so a hot key (a shared badge) stays on the lookup side.
    swipe_counts = daily_intervals.groupBy("peer").agg(F.expr("sum(size(edges))"))
    pairs = lookup_join(
        friend_pairs(tables), swipe_counts.toDF("peer1", "swipes1"), ["peer1"], "inner"
    )
    pairs = lookup_join(
        pairs, swipe_counts.toDF("peer2", "swipes2"), ["peer2"], "inner"
    ).selectExpr(
        "if(swipes1 <= swipes2, peer1, peer2) AS peer",
        "if(swipes1 <= swipes2, peer2, peer1) AS friend",
    )
    friend_intervals = daily_intervals.toDF(
        "friend", "visit_date", "friend_edges", "friend_seconds"
    )
    shared_days = pairs.join(daily_intervals, "peer").join(
        friend_intervals, ["friend", "visit_date"]
    )
    non_overlap_sql = _sum_interval_seconds("sort_array(edges || friend_edges)")
    return (
        with_computed(
            shared_days,
            together=f"(seconds + friend_seconds - {non_overlap_sql}) div 2",
        )
        .where("together > 0")
        .groupBy(
            *exprs("least(peer, friend) AS peer1", "greatest(peer, friend) AS peer2")
        )
        .agg(*exprs("count(*) AS days_together", "sum(together) AS seconds_together"))
    )


def gate_outages(
    tables: Tables, min_baseline: int = 10, min_ratio: float = 0.25
) -> DataFrame:
    """Compare each gate's hourly swipe count with its trailing five-week median, ``usual``.

    An hour is an ``outage`` if ``usual >= min_baseline`` and ``swipes < min_ratio * usual``. Each
    count is exploded over the next five weeks, so hours with no swipes appear without a date spine.
    """
    group_keys = ["visit_date", "hour_of_day", "state"]
    swipes = tables.time_tracking.withColumn(
        "hour_of_day", F.expr("int(time_s div 3600)")
    )
    hourly_counts = materialize(swipes.groupBy(*group_keys).count())
    # Weeks with no swipes are absent from the array, so the median of five is the third largest.
    prior_counts_sql = "sort_array(collect_list(if(weeks > 0, count, NULL)), false)"
    baseline = F.col("usual")
    return (
        hourly_counts.selectExpr("*", "explode(sequence(0, 5)) AS weeks")
        .withColumn("visit_date", F.expr("date_add(visit_date, 7 * weeks)"))
        .where(
            F.col("visit_date") <= hourly_counts.selectExpr("max(visit_date)").scalar()
        )
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "sum(if(weeks = 0, count, 0)) AS swipes",
                f"coalesce(try_element_at({prior_counts_sql}, 3), 0) AS usual",
            )
        )
        .where("swipes > 0 OR usual > 0")
        .withColumn(
            "outage",
            (baseline >= min_baseline) & (F.col("swipes") < min_ratio * baseline),
        )
    )
