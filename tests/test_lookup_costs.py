"""Tests that a lookup with too many keys for predicate pushdown avoids a full ledger shuffle."""

import pytest

from peerlake.derived.ledger import PAIR_KEY
from peerlake.runtime.scratch import materialize
from peerlake.sources.tables import Tables
from peerlake.sources.warehouse import open_warehouse
from tests.measuring import rows_shuffled


@pytest.mark.usefixtures("large_table_plans")
def test_large_lookup_shuffle_scales_with_key_count(spark):
    ledger = spark.range(100_000).selectExpr(
        "id",
        "string(id) AS checking_peer",
        "string(id % 7) AS checked_peer",
        "1 AS points_amount",
    )
    warehouse = open_warehouse(spark)
    warehouse.copy_from(Tables.of(transferred_points=ledger), ["transferred_points"])
    lookup_keys = materialize(ledger.where("id % 40 = 0").select(PAIR_KEY))
    matches = warehouse.snapshot().lookup(
        "transferred_points", lookup_keys.union(lookup_keys)
    )
    assert rows_shuffled(spark, matches.collect) < 20_000
    assert sorted(row.id for row in matches.collect()) == list(range(0, 100_000, 40))
