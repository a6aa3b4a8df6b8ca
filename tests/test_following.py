"""Tests for streaming from a warehouse during table merges, restores, repairs and erasures."""

from datetime import date
from fnmatch import fnmatch

import pytest

from peerlake import Warehouse
from peerlake.derived.attendance import daily_attendance
from peerlake.derived.ledger import PAIR_KEY, derive_point_transfers
from peerlake.schema import SCHEMAS
from peerlake.streaming import queries, reviews, sources
from peerlake.streaming.runner import Sink
from tests.datasets import frame, march

JULY = date(2024, 7, 1)

BATCH_QUERIES = {
    queries.stream_point_transfers: lambda t: derive_point_transfers(t.p2p, t.checks)
    .groupBy(PAIR_KEY)
    .count(),
    queries.stream_daily_attendance: daily_attendance,
}


def append_events(warehouse: Warehouse, row_id: int, reviewer: str = "dan") -> None:
    """Append a synthetic Start, over-limit XP award and swipe; a new id yields duplicate events."""
    rows = {
        "p2p": (1, reviewer, "Start", 5),
        "xp": (1, 999),
        "time_tracking": ("ann", march(3), 5, 1),
    }
    with warehouse.transaction() as transaction:
        for name, row in rows.items():
            transaction.append(
                name, frame(warehouse.spark, SCHEMAS[name], [(row_id, *row)])
            )


def test_running_stream_fails_when_source_is_rewritten(
    spark, school, warehouse, tmp_path
):
    warehouse.copy_from(school, ["checks", "p2p"])
    sink = Sink(Warehouse(spark, str(tmp_path / "sink")))
    (events,) = sink.follow(warehouse.root, "p2p", into=reviews.POINT_TOTALS)
    with warehouse.transaction() as transaction:
        transaction.clear("p2p")
    with pytest.raises(Exception, match="was rewritten"):
        reviews.stream_point_transfers(sink, school, events).awaitTermination()


@pytest.mark.parametrize("version", [0, 1, 9, 10, 99, 190, 909])
def test_version_globs_match_only_later_appends(version):
    globs = sources._version_globs_after(version)
    matched = [
        n for n in range(12_000) if any(fnmatch(f"added-{n}", glob) for glob in globs)
    ]
    assert matched == list(range(version + 1, 12_000))
