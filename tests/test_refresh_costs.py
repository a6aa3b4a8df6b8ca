"""Tests that audits and reads of modified tables shuffle only a small fraction of the rows."""

import pytest

from peerlake.derived.reviews import unfinished_reviews
from peerlake.operators.membership import KeySet
from peerlake.runtime.scratch import materialize
from peerlake.sources.tables import Tables
from peerlake.sources.warehouse import open_warehouse
from tests.measuring import rows_shuffled

pytestmark = pytest.mark.usefixtures("large_table_plans")


def test_read_after_large_upsert_avoids_full_shuffle(spark):
    warehouse = open_warehouse(spark)
    awards = spark.range(-50_000, 50_000).selectExpr(
        "id", "id AS check_id", "1 AS xp_amount"
    )
    warehouse.copy_from(Tables.of(xp=awards), ["xp"])
    with warehouse.transaction() as transaction:
        changes = awards.where("id % 10 = 0").selectExpr(
            "id", "check_id", "3 AS xp_amount"
        )
        transaction.upsert("xp", changes, ["id"], keep="id % 20 = 0")
    totals = warehouse.snapshot().xp.selectExpr("count(*)", "sum(xp_amount)")
    assert rows_shuffled(spark, totals.collect) < 10_000
    assert totals.collect() == [(95_000, 105_000)]


def test_key_set_deduplicates_before_finding_missing_names(spark):
    names = materialize(spark.range(100_000).selectExpr("string(id % 100) AS peer"))
    known_names = materialize(spark.range(1, 100).selectExpr("string(id) AS nickname"))
    assert rows_shuffled(spark, lambda: KeySet.of(names, known_names)) < 5_000
    assert KeySet.of(names, known_names).matching(
        names, "peer"
    ).distinct().collect() == [("0",)]


def test_only_unfinished_reviews_are_shuffled(spark):
    events = spark.range(1, 100_000).selectExpr(
        "id DIV 2 AS check_id",
        "'b' AS checking_peer",
        "if(id % 2 = 1, 'Start', 'Success') state",
    )
    tables = Tables.of(
        p2p=events, checks=spark.range(50_000).selectExpr("id", "'a' AS peer")
    )
    actual = []
    assert (
        rows_shuffled(
            spark, lambda: actual.extend(unfinished_reviews(tables).collect())
        )
        < 5_000
    )
    assert actual == [(0, "b", "a")]
