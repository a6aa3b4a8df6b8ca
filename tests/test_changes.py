"""Test change jobs against a sequential replay, and across interruptions and reruns."""

from collections import Counter

from peerlake import Tables
from peerlake.changes import points
from peerlake.derived.ledger import ledger_by_pair
from peerlake.schema import SCHEMAS, STAGE_STATES
from tests.comparing import collect_multiset, collect_rows
from tests.datasets import MAX_INT, frame, march, with_ids

CALL_TABLES = ("peers", "tasks", "checks", "p2p", "autograder", "transferred_points")


class SequentialModel:
    """Reference model that stores tables as Python lists and applies calls sequentially."""

    def __init__(self, rows: dict[str, list[tuple]]):
        self.rows = {name: list(rows[name]) for name in CALL_TABLES}
        self.rejected = {}
        self.points = Counter()
        for _, reviewer, reviewee, amount in rows["transferred_points"]:
            self.points[reviewer, reviewee] += amount or 0
        self.checks = {check[0]: check for check in rows["checks"]}
        closed_ids = {
            check_id
            for _, check_id, _, state, _ in rows["p2p"]
            if state in ("Success", "Failure")
        }
        self.open = {
            (*self.checks[check_id][1:3], reviewer): check_id
            for _, check_id, reviewer, state, _ in sorted(
                rows["p2p"], key=lambda event: event[1]
            )
            if state == "Start"
            and check_id in self.checks
            and check_id not in closed_ids
        }

    def insert(self, table: str, *values) -> tuple:
        row = (max((row[0] for row in self.rows[table]), default=0) + 1, *values)
        self.rows[table].append(row)
        return row

    def call(self, seq, stage, reviewee, reviewer, task, state, day, time_s) -> None:
        reason = "invalid"
        if (
            state in STAGE_STATES
            and time_s in range(86400)
            and None not in (reviewee, task)
        ):
            if stage == "p2p":
                reason = self.review((reviewee, task, reviewer), state, day, time_s)
            elif stage == "autograder":
                reason = self.grade((reviewee, task), state, time_s)
        if reason:
            self.rejected[seq] = reason

    def review(self, key: tuple, state, day, time_s) -> str | None:
        reviewee, task, reviewer = key
        peers, tasks = (
            {row[0] for row in self.rows[name]} for name in ("peers", "tasks")
        )
        if (
            reviewee == reviewer
            or not {reviewee, reviewer} <= peers
            or task not in tasks
        ):
            return "invalid"
        if state == "Start":
            if key in self.open:
                return "already_open"
            check = self.insert("checks", reviewee, task, day)
            self.checks[check[0]], self.open[key] = check, check[0]
            self.points[reviewer, reviewee] += 1
            self.insert("p2p", check[0], reviewer, state, time_s)
        elif key in self.open:
            self.insert("p2p", self.open.pop(key), reviewer, state, time_s)
        else:
            return "nothing_open"
        return None

    def grade(self, attempt: tuple, state, time_s) -> str | None:
        successful_reviews = [
            (self.checks[check_id][3], event_time, event_id, check_id)
            for event_id, check_id, _, review_state, event_time in self.rows["p2p"]
            if review_state == "Success"
            and self.checks.get(check_id, ())[1:3] == attempt
        ]
        if not successful_reviews:
            return "no_successful_review"
        self.insert("autograder", max(successful_reviews)[-1], state, time_s)
        return None


def assert_matches_replay(actual, expected: SequentialModel) -> None:
    for name in ("checks", "p2p", "autograder"):
        assert collect_multiset(actual[name]) == Counter(expected.rows[name])
    ledger = collect_rows(ledger_by_pair(actual.transferred_points))
    assert {
        (reviewer, reviewee): amount for _, reviewer, reviewee, amount in ledger
    } == dict(expected.points)
    assert len({row[0] for row in ledger}) == len(ledger)


def test_overlapping_transfer_runs_rebuild_ledger(warehouse, school):
    for settled_before in (march(3), march(1), march(1)):
        points.apply_point_transfers(warehouse, school, settled_before)
    ledger = warehouse.snapshot().transferred_points
    assert collect_multiset(ledger.drop("id")) == collect_multiset(
        school.transferred_points.drop("id")
    )
    assert sorted(collect_rows(ledger.select("id"))) == with_ids([()] * 6)


def test_pair_total_can_exceed_int32(spark):
    ledger = frame(
        spark, SCHEMAS["transferred_points"], [(4, "a", "b", 1), (3, "a", "b", MAX_INT)]
    )
    transfer_schema = "p2p_id bigint, checking_peer string, checked_peer string"
    transfers = frame(spark, transfer_schema, [(1, "a", "b")])
    updates = points.build_ledger_updates(
        Tables.of(transferred_points=ledger), transfers
    )
    assert collect_rows(updates) == [(3, "a", "b", MAX_INT + 1)]
