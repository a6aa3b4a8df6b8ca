"""Entry points for running the write jobs on a data directory.

Jobs write to a working copy (see ``create_working_copy``) at ``warehouse_dir``, which defaults to a
temporary location in the cluster's shared directory. Reusing the same warehouse resumes or reruns
a job idempotently.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peerlake import defaults
from peerlake.changes import points
from peerlake.derived.ledger import ledger_by_pair
from peerlake.operators import numbering
from peerlake.sources.folders import read_tables, create_working_copy
from peerlake.sources.warehouse import Warehouse, open_warehouse

_DIMENSION_TABLES = ("peers", "tasks")
_REVIEW_TABLES = ("checks", "p2p", "transferred_points")


def apply_point_transfers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settled_before: date = defaults.LEDGER_SETTLED_BEFORE,
) -> DataFrame:
    """Apply transfers for reviews since the settlement cutoff and return the ledger by pair."""
    warehouse = create_working_copy(
        spark, data_dir, warehouse_dir, changed=["transferred_points"]
    )
    points.apply_point_transfers(
        warehouse, read_tables(spark, data_dir), settled_before
    )
    return ledger_by_pair(warehouse.snapshot().transferred_points)
