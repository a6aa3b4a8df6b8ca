"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from peerlake import read_tables
from peerlake.sketches import estimates
from tests.comparing import collect_rows
from tests.datasets import EDGE_CASE_NAMES, march, with_ids


def test_approx_active_peers(tables_of):
    rng = random.Random(0)
    sample_sizes = {0: 30_000, 1: 25_000, 6: 10, 7: 2_000, 30: 1, 31: 40_000, 90: 0}
    peers_by_day = {
        day: {f"p{rng.randrange(80_000)}" for _ in range(size)} | set(EDGE_CASE_NAMES)
        for day, size in sample_sizes.items()
    }
    entries = [
        (peer, march(1) + timedelta(day), 0, 1)
        for day in peers_by_day
        for peer in peers_by_day[day]
    ]
    swipes = [*entries, *entries[:999], ("only leaves", march(4), 0, 2)]
    actual = collect_rows(
        estimates.approx_active_peers(tables_of(time_tracking=with_ids(swipes)))
    )
    assert sorted((day - march(1)).days for day, *_ in actual) == list(sample_sizes)
    for day, *counts in actual:
        end = (day - march(1)).days
        for days, count in zip((1, 7, 30), counts):
            exact = set().union(
                *(peers_by_day.get(n, ()) for n in range(end - days + 1, end + 1))
            )
            assert count == pytest.approx(len(exact), rel=0.03)


def test_approx_review_durations(tables_of):
    rng = random.Random(0)
    tasks = ["busy"] * 30_000 + ["few"] * 3 + ["one", "unfinished"]
    durations, events = defaultdict(list), []
    for check_id, task in enumerate(tasks, start=1):
        start = rng.randrange(86_400)
        duration = int(rng.expovariate(1 / 2000))
        events.append((check_id, "a", "Start", start))
        if task != "unfinished":
            events += [
                (check_id, "a", "Failure", (start + duration) % 86_400),
                (check_id, "a", None, 0),
            ]
            durations[task].append(duration)
    checks = with_ids(("b", task, march(1)) for task in tasks)
    tables = tables_of(checks=checks, p2p=with_ids(events))
    actual = collect_rows(estimates.approx_review_durations(tables))
    assert {task: count for task, count, *_ in actual} == {
        "busy": 30_000,
        "few": 3,
        "one": 1,
    }
    for task, count, *quantiles in actual:
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.002) * count)
            max_rank = math.ceil((q + 0.002) * count)
            assert value in sorted(durations[task])[max(min_rank - 1, 0) : max_rank]


def test_approx_busiest_reviewers(tables_of):
    exact = Counter({"mentor": 33_000, "": 500, "🦉": 700, "nearly": 399})
    exact.update(f"p{n}" for n in range(100_000 - exact.total()))
    names = random.Random(0).sample(list(exact.elements()), 100_000)
    events = [(1, name, "Start", 0) for name in names] + [
        (1, "closer", "Success", 0)
    ] * 9_000
    actual = dict(
        collect_rows(
            estimates.approx_busiest_reviewers(tables_of(p2p=with_ids(events)))
        )
    )
    assert actual == pytest.approx(
        {name: exact[name] for name in ("mentor", "", "🦉")}, abs=25
    )


def test_approx_block_overlap(tables_of):
    peers_by_block = {
        "A": range(60_000),
        "AB": range(45_000, 90_000),
        "a": range(3),
        "Z": range(-9, 0),
    }
    checks = [
        (f"p{n}", f"{block}1", march(1))
        for block, peers in peers_by_block.items()
        for n in peers
    ]
    tables = tables_of(
        tasks=[
            (f"{block}1", None, 1)
            for block in [*peers_by_block, "Untried", "no block "]
        ],
        checks=with_ids(
            [*checks, ("p1", "no block 1", march(1)), ("p1", "Unknown1", march(1))]
        ),
    )
    actual = sorted(collect_rows(estimates.approx_block_overlap(tables)))
    assert [row[:2] for row in actual] == list(combinations(sorted(peers_by_block), 2))
    for block_a, block_b, union_size, intersection_size in actual:
        a = set(peers_by_block[block_a])
        b = set(peers_by_block[block_b])
        assert [union_size, intersection_size] == pytest.approx(
            [len(a | b), len(a & b)], abs=0.03 * len(a | b)
        )


@pytest.mark.parametrize(
    "estimate",
    [
        estimates.approx_active_peers,
        estimates.approx_review_durations,
        estimates.approx_busiest_reviewers,
        estimates.approx_block_overlap,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, estimate):
    assert collect_rows(estimate(read_tables(spark, empty_dir))) == []
