"""Daily attendance from the badge log. A break is any exit that is not the day's last swipe."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.events import IS_ENTRY, IS_EXIT
from peerlake.functions.numbers import composite_sort_key
from peerlake.functions.sql import exprs
from peerlake.operators.ordered import latest, look_back
from peerlake.sources.tables import Tables

PEER_DAY_KEY = ["peer", "visit_date"]


def aggregate_swipes(swipes: DataFrame) -> DataFrame:
    """Count entries, exits and breaks per peer and day, for batch or streaming input.

    The day's last swipe is found with an aggregate instead of a window, so even a skewed key
    such as a shared badge is partially aggregated before the shuffle.
    """
    return (
        swipes.groupBy("peer", "visit_date")
        .agg(
            *exprs(
                f"count_if({IS_ENTRY}) AS entries",
                f"count_if({IS_EXIT}) AS exits",
                f"max_by({IS_EXIT}, {composite_sort_key('time_s', 'id')}) AS went_home",
            )
        )
        .selectExpr(
            "peer", "visit_date", "entries", "exits", "exits - int(went_home) AS breaks"
        )
    )


def daily_attendance(tables: Tables) -> DataFrame:
    """Count entries, exits and breaks for each peer and day with at least one swipe."""
    return aggregate_swipes(tables.time_tracking)


def days_present(tables: Tables) -> DataFrame:
    """Return the distinct ``(peer, visit_date)`` pairs with a campus entry.

    Dates are aggregated into 64-day bitmaps, so a task does not have to hold one row per day.
    """
    day_bitmap = F.expr("bit_or(shiftleft(1L, unix_date(visit_date) & 63)) AS bits")
    day_offsets = "filter(sequence(0, 63), day -> bit_get(bits, day) = 1)"
    return (
        tables.time_tracking.where(IS_ENTRY)
        .groupBy("peer", F.expr("unix_date(visit_date) & -64 AS first_day"))
        .agg(day_bitmap)
        .selectExpr("*", f"explode_outer({day_offsets}) AS day")
        .selectExpr("peer", "date_from_unix_date(first_day + day) AS visit_date")
    )


def with_previous_swipe(tables: Tables) -> DataFrame:
    """Add the id, time and direction of the peer's previous same-day swipe to each swipe."""
    return look_back(
        tables.time_tracking,
        PEER_DAY_KEY,
        ["time_s", "id"],
        previous_id=latest("id"),
        previous_s=latest("time_s"),
        was_inside=latest(IS_ENTRY),
    )
