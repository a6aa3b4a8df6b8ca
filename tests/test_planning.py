"""Tests for reviewer assignment constraints, and for study paths against brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from peerlake.analytics.planning import assign_reviewers, common_study_paths
from peerlake.operators import matching
from peerlake.operators.ordered import HOT_GROUP_SETTING
from tests.comparing import collect_multiset, collect_rows
from tests.datasets import march, with_ids
from tests.measuring import rows_shuffled


def skewed_school(peers: int, waiting: int) -> dict[str, list[tuple]]:
    """Generate skewed data with a reviewer shortage and a task that few peers have passed.

    One peer submits about a third of the pending checks and is friends with most other peers.
    """
    rng = random.Random(peers)
    names = [f"p{i}" for i in range(peers)]
    strides = {"A": 1, "B": 3, "C": 20}
    passed = [
        (name, task, march(1))
        for task, stride in strides.items()
        for name in names[::stride]
    ]
    authors = rng.choices(names + names[:1] * (peers // 2), k=waiting)
    pending = [
        (name, rng.choice("AABCD"), march(rng.randint(2, 30))) for name in authors
    ]
    checks = with_ids(passed + pending)
    friendships = [(name, names[0]) for name in names if rng.random() < 0.9]
    friendships += [tuple(rng.choices(names, k=2)) for _ in range(5 * peers)]
    return {
        "peers": [(name, march(1)) for name in names[:-2]],
        "checks": checks,
        "p2p": with_ids(
            (check[0], "p1", "Success", 1) for check in checks[: len(passed)]
        ),
        "xp": with_ids((check[0], 1) for check in checks[: len(passed)]),
        "friends": with_ids(friendships),
        "time_tracking": with_ids(
            (name, march(rng.choice([9, 10, 10, 11])), 1, rng.choice([1, 1, 1, 2]))
            for name in names
        ),
    }


def assert_fair(
    rows: dict, assignments: list[tuple], capacity: int, since: date
) -> None:
    reviewed_ids = {
        check_id
        for _, check_id, _, state, _ in rows["p2p"]
        if state in ("Success", "Failure")
    }
    assert sorted(row[:4] for row in assignments) == sorted(
        check for check in rows["checks"] if check[0] not in reviewed_ids
    )
    active_peers = {
        peer
        for _, peer, day, _, state in rows["time_tracking"]
        if state == 1 and day >= since
    }
    active_peers &= {name for name, _ in rows["peers"]}
    awarded_ids = {check_id for _, check_id, _ in rows["xp"]}
    qualified = {
        (peer, task)
        for check_id, peer, task, _ in rows["checks"]
        if check_id in awarded_ids
    }
    friends = {frozenset(pair) for _, *pair in rows["friends"]}
    workloads = defaultdict(list)
    for *_, day, reviewer in assignments:
        workloads[reviewer].append(day)

    for _, peer, task, day, reviewer in assignments:
        eligible = {
            name
            for name in active_peers - {peer}
            if (name, task) in qualified and frozenset([name, peer]) not in friends
        }
        if reviewer is not None:
            assert reviewer in eligible and len(workloads[reviewer]) <= capacity
        else:
            assert all(
                len(workloads[n]) == capacity and max(workloads[n]) <= day
                for n in eligible
            )


def test_assign_reviewers_handles_edge_case_and_empty_tables(tables_of, awkward_rows):
    since = date(2024, 12, 1)
    assignments = collect_rows(assign_reviewers(tables_of(**awkward_rows), 1, since))
    assert_fair(awkward_rows, assignments, 1, since)
    assert assign_reviewers(tables_of(), 1, since).isEmpty()


def test_assignment_is_independent_of_row_order_and_partitioning(tables_of, configure):
    rows = skewed_school(peers=40, waiting=12)
    assignments = collect_rows(assign_reviewers(tables_of(**rows), 2, march(10)))
    assert_fair(rows, assignments, 2, march(10))
    configure({HOT_GROUP_SETTING: 10, "spark.sql.shuffle.partitions": 3})
    reordered = tables_of(**{name: table[::-1] for name, table in rows.items()})
    assert collect_multiset(assign_reviewers(reordered, 2, march(10))) == Counter(
        assignments
    )


def test_assignment_is_fair_with_small_candidate_lists(tables_of, monkeypatch):
    monkeypatch.setattr(matching, "CHEAP_FRONT", 1)
    rows = skewed_school(peers=60, waiting=40)
    assert_fair(
        rows,
        collect_rows(assign_reviewers(tables_of(**rows), 1, march(10))),
        1,
        march(10),
    )


def test_matching_few_requests_avoids_ranking_entire_pools(spark):
    members = spark.range(40_000, numPartitions=1).selectExpr(
        "id % 20 pool", "id DIV 20 member"
    )
    requests = spark.range(20).selectExpr(
        "id request", "id party", "id pool", "1 priority"
    )
    exclusions = requests.selectExpr("party", "pool", "party AS member")
    matches = []
    shuffled_row_count = rows_shuffled(
        spark,
        lambda: matches.extend(
            collect_rows(matching.match_by_priority(requests, members, exclusions, 1))
        ),
    )
    assert (
        len({member for request, member in matches if member != request})
        == len(matches)
        == 20
    )
    assert shuffled_row_count < 20_000


def test_oversubscribed_assignment_converges_in_few_rounds(tables_of, monkeypatch):
    rounds, original = [], matching._most_urgent
    monkeypatch.setattr(
        matching, "_most_urgent", lambda *args: rounds.append(1) or original(*args)
    )
    rows = skewed_school(peers=1000, waiting=3000)
    assignments = collect_rows(assign_reviewers(tables_of(**rows), 3, march(10)))
    assert_fair(rows, assignments, 3, march(10))
    assert 1000 < sum(row[-1] is not None for row in assignments) < 2000
    assert len(rounds) < 25


def test_long_study_paths_match_brute_force_subsequence_counts(tables_of):
    rng = random.Random(0)
    blocks = "ABCDEFGH"
    checks = []
    support = Counter()
    for peer in range(150):
        days = (
            base_day + rng.choice([0, 0, 0, 1, 3]) for base_day in range(len(blocks))
        )
        starts = sorted(zip(days, blocks))
        for day, block in starts:
            checks += [
                (f"p{peer}", f"{block}1", march(1) + timedelta(day + n)) for n in (0, 9)
            ]
        for size in range(1, len(blocks) + 1):
            increasing_paths = (
                p
                for p in combinations(starts, size)
                if len({day for day, _ in p}) == size
            )
            support.update(
                ">".join(block for _, block in path) for path in increasing_paths
            )

    tasks = [(f"{block}1", None, 1) for block in blocks]
    actual = collect_rows(
        common_study_paths(tables_of(tasks=tasks, checks=with_ids(checks)), 1, 2)
    )
    assert sorted(actual) == [
        (path, len(path) // 2 + 1, count, pytest.approx(count / support[path[:-2]]))
        for path, count in sorted(support.items())
        if ">" in path and count >= 3
    ]
    assert max(row[1] for row in actual) == len(blocks)
