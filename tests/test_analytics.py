"""Test analytics queries against hand-computed results on variants of the small school dataset."""

from collections import Counter
from datetime import date

import pytest

from peerlake.analytics import queries
from tests.comparing import collect_multiset
from tests.datasets import march, with_ids, small_school, write_tables

APRIL = date(2024, 4, 1)
MAY = date(2024, 5, 1)
JULY = date(2024, 7, 1)
MID_JULY = date(2024, 7, 15)

# Covers consecutive entries, a zero-duration visit, an unmatched exit and an overnight visit.
SWIPES = with_ids(
    [
        ("ann", march(1), 5, 1),
        ("ann", march(1), 10, 1),
        ("ann", march(1), 30, 2),
        ("bob", march(1), 20, 1),
        ("bob", march(1), 50, 2),
        ("cat", march(1), 30, 1),
        ("cat", march(1), 40, 2),
        ("cat", march(1), 45, 2),
        ("dan", march(1), 60, 1),
        ("dan", march(2), 1, 2),
        ("ann", march(2), 7, 1),
        ("ann", march(2), 7, 2),
    ]
)

EXPECTED_RESULTS = {
    "peer_profile": (
        {},
        [
            ("ann", 3, 2, 350, 2, -1, 3, 2, march(2)),
            ("bob", 4, 3, 679, 3, -1, 1, 1, march(1)),
            ("cat", 1, 0, 0, 2, 1, 1, 1, march(1)),
            ("dan", 1, 0, 0, 2, 1, 1, 0, None),
            ("eve", 0, 0, 0, 0, 0, 0, 0, None),
        ],
    ),
    "cohort_retention": (
        {"time_tracking": with_ids([("ann", MAY, 0, 1), ("eve", MAY, 0, 2)])},
        [
            *((march(1), n, 3, active) for n, active in enumerate([3, 0, 1, 0, 0])),
            (JULY, 0, 1, 1),
        ],
    ),
    "task_difficulty": (
        {},
        [
            ("C1", 5, 4, 3, 1, 2, 0.75),
            ("C2", 3, 2, 2, 1, 1, 2 / 3),
            ("CPP1", 0, 0, 0, 0, 0, None),
            ("SQL1", 1, 1, 1, 0, 1, 1.0),
        ],
    ),
    "block_progress": (
        {},
        [
            ("ann", "C", 2, 2, march(1), march(4)),
            ("bob", "C", 2, 2, march(1), march(3)),
            ("bob", "SQL", 1, 1, march(3), march(3)),
            ("cat", "C", 0, 2, march(3), None),
            ("dan", "C", 0, 2, MID_JULY, None),
        ],
    ),
    "xp_leaderboard": (
        {
            "checks": with_ids(
                [("a", "C1", march(9)), ("b", "C1", MAY), ("c", "C1", MAY)]
            ),
            "xp": with_ids([(1, 4), (1, 6), (2, 10), (3, -1), (99, 50)]),
        },
        [
            (march(1), "a", 10, 10, 1),
            (APRIL, "a", 0, 10, 1),
            (MAY, "a", 0, 10, 1),
            (MAY, "b", 10, 10, 1),
            (MAY, "c", -1, -1, 3),
        ],
    ),
    "prerequisite_violations": (
        {"tasks": [("C1", "C2", 1), ("C2", "None", 1), ("SQL1", "gone", 1)]},
        [
            (3, "bob", "C1", march(1), "C2", march(3)),
            (6, "cat", "C1", march(3), "C2", None),
            (7, "bob", "SQL1", march(3), "gone", None),
            (9, "dan", "C1", MID_JULY, "C2", None),
        ],
    ),
    "unlocked_tasks": (
        {},
        [
            ("ann", "CPP1", march(1), 0),
            ("ann", "SQL1", march(1), 0),
            ("bob", "CPP1", march(3), 0),
            ("cat", "C1", None, 1),
            ("dan", "C1", None, 1),
            ("eve", "C1", None, 0),
        ],
    ),
    "prerequisite_closure": (
        {
            "tasks": [
                ("a", "b", 1),
                ("b", "a", 1),
                ("c", "a", 1),
                ("d", "x", 1),
                ("e", "None", 1),
            ]
        },
        [
            ("a", "b", 1),
            ("a", "a", 2),
            ("b", "a", 1),
            ("b", "b", 2),
            ("c", "a", 1),
            ("c", "b", 2),
        ],
    ),
    "reviewer_scorecard": (
        {
            "p2p": with_ids(
                [
                    (4, "a", "Start", 86_390),
                    (4, "b", "Start", 0),
                    (4, "b", "Success", 10),
                    (4, "a", "Failure", 20),
                    (5, "a", "Start", 0),
                    (5, "a", "Failure", 5),
                    (6, "c", "Start", 0),
                    (7, "d", "Success", 0),
                ]
            )
        },
        [("a", 2, 1, 1, 1, 12.5), ("c", 1, 0, 0, 0, None)],
    ),
    "points_history": (
        {
            "p2p": with_ids(
                (check_id, reviewer, "Start", 0)
                for check_id, reviewer in [
                    (1, "bob"),
                    (1, "bob"),
                    (2, "ann"),
                    (4, "ann"),
                    (99, "cat"),
                ]
            )
        },
        [
            ("ann", march(1), 0, 2, -2),
            ("bob", march(1), 2, 0, 2),
            ("ann", march(2), 1, 0, -1),
            ("bob", march(2), 0, 1, 1),
        ],
    ),
    "friend_review_bias": (
        {},
        [("C1", 3, 1, 1.0, 0.0), ("C2", 1, 2, 1.0, 1.0), ("SQL1", 0, 1, None, 1.0)],
    ),
    "campus_visits": (
        {"time_tracking": SWIPES},
        [
            (2, 3, "ann", march(1), 10, 20),
            (4, 5, "bob", march(1), 20, 30),
            (6, 7, "cat", march(1), 30, 10),
            (11, 12, "ann", march(2), 7, 0),
        ],
    ),
    "campus_peak_occupancy": ({"time_tracking": SWIPES}, [(march(1), 2, 20, 60)]),
    "friends_time_together": ({"time_tracking": SWIPES}, [("ann", "bob", 1, 10)]),
    "review_presence": (
        {
            "time_tracking": SWIPES,
            "p2p": with_ids(
                [
                    (1, "bob", "Start", 20),
                    (1, "cat", "Start", 30),
                    (4, "dan", "Start", 0),
                ]
            ),
        },
        [(1, 1, True, True), (2, 1, False, True), (3, 4, False, False)],
    ),
    "attendance_streaks": (
        {
            "time_tracking": with_ids(
                [
                    *(("a", march(day), 0, 1) for day in (1, 3, 4, 4, 8, 9)),
                    ("a", march(2), 0, 2),
                ]
            )
        },
        [("a", 5, 2, march(3))],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, tmp_path, name):
    overrides, expected = EXPECTED_RESULTS[name]
    data_dir = write_tables(tmp_path, **small_school() | overrides)
    assert collect_multiset(getattr(queries, name)(spark, data_dir)) == Counter(
        expected
    )
