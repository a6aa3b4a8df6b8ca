"""Test audit rules against hand-computed results, using synthetic data quality issues."""

from collections import Counter
from datetime import date
from peerlake.quality import queries
from tests.comparing import collect_multiset
from tests.datasets import march, with_ids, write_tables


def make_delivery_lines(**files: list[str]) -> list[tuple]:
    """Build data lines with IDs 1, 2, ... in input order, followed by a header for each file."""
    lines = [
        (1, f"{name}.csv", line_number, text)
        for name, texts in files.items()
        for line_number, text in enumerate(texts, start=2)
    ]
    return with_ids([*lines, *((1, f"{name}.csv", 1, "1;;") for name in files)])


def test_detects_duplicate_events_and_unpaired_swipes(spark, tmp_path):
    swipes = [(5, 2), (10, 1), (10, 1), (20, 2), (30, 1)]
    data_dir = write_tables(
        tmp_path,
        p2p=[(9, 1, "a", None, 5), (4, 1, "a", None, 5), (6, 1, "a", None, 6)],
        time_tracking=with_ids([("a", march(1), *swipe) for swipe in swipes]),
    )
    assert collect_multiset(queries.repeated_events(spark, data_dir)) == Counter(
        [("p2p", 9, 4), ("time_tracking", 3, 2)]
    )
    assert collect_multiset(
        queries.unpaired_swipes(spark, data_dir).select("id", "missing")
    ) == Counter([(1, "entry"), (2, "exit"), (5, "exit")])
