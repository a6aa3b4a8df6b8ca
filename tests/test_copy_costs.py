"""Test that a temporary, single-job warehouse copies tables without sorting them."""

from peerlake.sources.tables import Tables
from peerlake.sources.warehouse import open_warehouse


def test_only_persistent_warehouse_sorts_on_copy(spark, tmp_path):
    def copy_and_read_ids(root):
        warehouse = open_warehouse(spark, root)
        warehouse.copy_from(Tables.of(xp=xp_df), ["xp"])
        return [row.id for row in warehouse.snapshot().xp.collect()]

    xp_df = spark.range(0, 3, 1, 1).selectExpr(
        "3 - id AS id", "id check_id", "1 xp_amount"
    )
    assert copy_and_read_ids(None) == [3, 2, 1]
    assert copy_and_read_ids(str(tmp_path)) == [1, 2, 3]
