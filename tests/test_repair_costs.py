"""Tests that a repair pre-filters the ledger and joins only candidate rows."""

import pytest

from peerlake.operators.membership import BitmapFilter
from tests.measuring import rows_shuffled


@pytest.mark.usefixtures("large_table_plans")
def test_bitmap_filter_reduces_join_shuffle_without_false_negatives(spark):
    df = spark.range(100_000).selectExpr("string(id) AS a", "string(id % 7) AS b")
    keys = df.where("a LIKE '%000'")
    bitmap_filter = BitmapFilter(keys, ["a", "b"])
    matches = bitmap_filter.passed(df).join(keys, ["a", "b"])
    assert rows_shuffled(spark, matches.collect) < 1_000
    assert sorted(matches.collect()) == sorted(keys.collect())
    assert (
        bitmap_filter.passed(df).count() + bitmap_filter.held_back(df).count()
        == 100_000
    )
