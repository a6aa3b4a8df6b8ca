"""Tests for the standard reports against hand-computed expected results."""

from datetime import date

import pytest

from peerlake.derived.checks import check_outcomes
from tests.comparing import collect_rows
from tests.datasets import march

BALANCES = [("cat", 1), ("dan", 1), ("ann", -1), ("bob", -1)]
TOP_TASKS = [(march(1), "C1"), (march(2), "C2"), (march(3), "C1"), (march(3), "C2")]
TOP_TASKS += [(march(3), "SQL1"), (march(4), "C1"), (date(2024, 7, 15), "C1")]
NET_TRANSFERS = [
    ("ann", "bob", -2),
    ("ann", "dan", 1),
    ("cat", "bob", 2),
    ("dan", "bob", 1),
]
AWARDS = [("ann", "C1", 100), ("ann", "C2", 160), ("bob", "C1", 79), ("bob", "C2", 200)]


def test_check_outcomes(school):
    outcomes = dict(collect_rows(check_outcomes(school).select("check_id", "outcome")))
    assert outcomes == dict.fromkeys([1, 2, 3, 5, 7, 8], "success") | {
        4: "failure",
        6: "failure",
        9: "pending",
    }
