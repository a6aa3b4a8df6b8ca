"""Test that attendance days are deduplicated without shuffling one row per day."""

from datetime import date, timedelta

from peerlake.derived.attendance import days_present
from tests.comparing import collect_rows
from tests.datasets import with_ids
from tests.measuring import rows_shuffled


def test_days_present_deduplicates_with_few_shuffle_records(spark, tables_of):
    days = [None, *(date(1969, 1, 1) + timedelta(n) for n in range(0, 2000, 2))]
    visits = [(name, day) for name in ("ann", "bob", None) for day in days]
    tables = tables_of(time_tracking=with_ids((*visit, 1, 1) for visit in visits * 2))
    actual = []
    shuffle_records = rows_shuffled(
        spark, lambda: actual.extend(collect_rows(days_present(tables)))
    )
    assert len(actual) == len(visits) and set(actual) == set(visits)
    assert shuffle_records < len(visits) / 10
