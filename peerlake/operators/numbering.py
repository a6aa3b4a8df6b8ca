"""Consecutive row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.functions.sql import exprs
from peerlake.runtime.scratch import materialize

# Spark documents the lower 33 bits of this id as the row's position in its partition.
_POSITION_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1}L) + 1"


def number_rows(df: DataFrame, order_by: Sequence[str], **counters: str) -> DataFrame:
    """Add one column per counter that numbers the rows matching its SQL condition, starting at 1.

    Other rows get null. ``order_by`` must be unique. Rows are numbered within range partitions of
    similar size, and only the counts, one row per shuffle partition, are collected to the driver.
    """
    partitioned = df.repartitionByRange(*order_by).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    for name, condition in counters.items():
        matches_first = F.expr(f"({condition}) IS NOT TRUE")
        partitioned = partitioned.sortWithinPartitions(
            matches_first, *order_by
        ).selectExpr("*", f"if({condition}, {_POSITION_IN_PARTITION}, NULL) AS {name}")
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = materialize(partitioned)
    count_exprs = exprs(*(f"count({name}) AS {name}" for name in counters))
    sizes = {
        row["_range"]: row
        for row in partitioned.groupBy("_range").agg(*count_exprs).collect()
    }

    def build_row_number_sql(name: str) -> str:
        preceding_sizes = (
            sizes[n][name] if n in sizes else 0 for n in range(max(sizes, default=0))
        )
        offsets = ", ".join(
            f"{offset}L" for offset in accumulate(preceding_sizes, initial=0)
        )
        return f"{name} + array({offsets})[_range] AS {name}"

    return partitioned.selectExpr(
        *(f"`{column}`" for column in df.columns), *map(build_row_number_sql, counters)
    )


def id_range(df: DataFrame, column: str = "id") -> tuple[int, ...]:
    """Return the minimum and maximum id, or an empty tuple if there are no ids."""
    min_id, max_id = df.agg(F.min(column), F.max(column)).first()
    return () if min_id is None else (min_id, max_id)


def assign_ids(
    existing: DataFrame | int, new_rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids to ``new_rows``, starting after the maximum id in ``existing``.

    ``existing`` may also be the maximum id itself, which ``Tables.last_id`` finds without a scan.
    """
    last_id = (
        existing if isinstance(existing, int) else max(id_range(existing), default=0)
    )
    numbered = number_rows(new_rows, order_by, _number="true")
    return numbered.withColumn("id", F.col("_number") + last_id).drop("_number")
