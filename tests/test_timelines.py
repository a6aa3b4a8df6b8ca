"""Test gate outages, review overlaps and task completion curves against hand-computed results."""

from datetime import timedelta

import pytest

from peerlake.analytics.campus import gate_outages
from peerlake.analytics.reviewing import overlapping_reviews
from peerlake.analytics.study import task_completion_curves
from peerlake.operators.ordered import HOT_GROUP_SETTING
from tests.comparing import assert_same_rows, collect_rows
from tests.datasets import to_seconds, march, with_ids


def test_hour_without_swipes_is_outage_when_baseline_is_high(tables_of):
    fridays = [march(1) + timedelta(weeks=week) for week in range(5)]
    counts = zip(fridays, [12, 20, 16, 0, 3])
    swipes = [
        ("ann", day, to_seconds(9, 59), 1)
        for day, count in counts
        for _ in range(count)
    ]
    hourly_df = gate_outages(tables_of(time_tracking=with_ids(swipes))).orderBy(
        "visit_date"
    )
    assert collect_rows(hourly_df.select("swipes", "usual", "outage")) == [
        (12, 0, False),
        (20, 0, False),
        (16, 0, False),
        (0, 12, True),
        (3, 12, False),
    ]


@pytest.mark.parametrize("hot_group_rows", [2, 1000])
def test_review_overlap_spans_midnight_and_excludes_adjacent_intervals(
    tables_of, configure, hot_group_rows
):
    configure({HOT_GROUP_SETTING: hot_group_rows})
    reviews = with_ids([(1, 23, 2), (2, 0, 1), (2, 1, 3), (2, 3, 4), (2, 1, 1)])
    events = [
        (check_id, "bob", state, to_seconds(hour))
        for check_id, _, start, end in reviews
        for state, hour in (("Start", start), ("Success", end))
    ]
    checks = [(check_id, "ann", "C1", march(day)) for check_id, day, _, _ in reviews]
    overlaps_df = overlapping_reviews(tables_of(checks=checks, p2p=with_ids(events)))
    assert sorted(collect_rows(overlaps_df.select("check_id", "other_reviews"))) == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_completion_curves_right_censor_unfinished_tasks(tables_of):
    unlock_days = {"ann": 1, "bob": 1, "cat": 1, "dan": 8, "eve": 5}
    completion_days = {"ann": 1, "bob": 10, "eve": 2}
    checks = with_ids(
        (peer, task, march(day))
        for task, days in (("C1", unlock_days), ("C2", completion_days))
        for peer, day in days.items()
    )
    xp = with_ids((check[0], 1) for check in checks)
    curves_df = task_completion_curves(
        tables_of(tasks=[("C2", "C1", 9)], checks=checks, xp=xp)
    )
    assert_same_rows(
        collect_rows(curves_df), [("C2", 0, 4, 1, 0.25), ("C2", 9, 2, 1, 0.625)]
    )
