"""Skew-tolerant running aggregates over the preceding rows of ordered groups.

A window function sorts each group in one task. Here, groups too large for that are detected by
sampling and split into range partitions of similar size. Each range is windowed independently, and
one partial aggregate per range is carried forward to later ranges. Sampling affects only the
partitioning, never the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from peerlake.functions.sql import preceding_rows_window, exprs
from peerlake.runtime.scratch import materialize

HOT_GROUP_SETTING = "spark.peerlake.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Expected number of sampled rows for a group whose size is at the threshold.
_SAMPLED_ROWS = 100


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value``, defined by SQL templates.

    ``running`` computes it over a window frame, ``whole`` over a complete range, and ``merge``
    combines the partial aggregates of an earlier and a later range of rows.
    """

    value: str
    running: str
    whole: str
    merge: str


def latest(value: str) -> RunningAggregate:
    """Return a running aggregate for the last non-null ``value``."""
    return RunningAggregate(
        value,
        running="last({value}, true) OVER ({frame})",
        whole="max_by({value}, struct({order})) FILTER (WHERE ({value}) IS NOT NULL)",
        merge="coalesce({later}, {earlier})",
    )


def running_max(value: str) -> RunningAggregate:
    """Return a running aggregate for the maximum non-null ``value``."""
    return RunningAggregate(
        value,
        running="max({value}) OVER ({frame})",
        whole="max({value})",
        merge="greatest({earlier}, {later})",
    )


def total(value: str) -> RunningAggregate:
    """Return a running aggregate for the sum of ``value``, defaulting to 0."""
    return RunningAggregate(
        value,
        running="coalesce(sum({value}) OVER ({frame}), 0)",
        whole="sum({value})",
        merge="{earlier} + {later}",
    )


def look_back(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows of the same group.

    ``keys`` must not be null and ``order`` must be unique within a group. ``df`` is read more
    than once, so an expensive input should be materialized first.
    """
    return SampledGroups(df, keys).look_back(df, order, **aggregates)


class SampledGroups:
    """The hot groups of ``df``, sampled once for reuse on tables with a similar key distribution."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._hot = _find_hot_groups(df, keys)

    def look_back(
        self, df: DataFrame, order: Sequence[str], **aggregates: RunningAggregate
    ) -> DataFrame:
        if self._hot is None:
            return _apply_window(df, self._keys, order, aggregates)
        regular_rows = df.join(self._hot, self._keys, "left_anti")
        hot_rows = df.join(self._hot, self._keys, "left_semi")
        return (
            _apply_window(regular_rows, self._keys, order, aggregates)
            .unionByName(
                _apply_window_by_range(hot_rows, self._keys, order, aggregates)
            )
            .select(*df.columns, *aggregates)
        )


def _find_hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    spark = df.sparkSession
    threshold = int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    sample_counts = df.selectExpr(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_keys = sample_counts.where(f"count > {threshold * fraction}").drop("count")
    return None if hot_keys.isEmpty() else materialize(hot_keys)


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    frame = preceding_rows_window(keys, order)
    window_exprs = (
        f"{agg.running.format(value=agg.value, frame=frame)} AS {name}"
        for name, agg in aggregates.items()
    )
    return df.selectExpr("*", *window_exprs)


def _apply_window_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    range_key = [*keys, "_range"]
    partial_exprs = (
        f"{agg.whole.format(value=agg.value, order=', '.join(order))} AS {name}"
        for name, agg in aggregates.items()
    )
    preceding_aggregates = _apply_window(
        partitioned.groupBy(*range_key).agg(*exprs(*partial_exprs)),
        keys,
        ["_range"],
        {
            f"_carried_{name}": replace(agg, value=name)
            for name, agg in aggregates.items()
        },
    ).drop(*aggregates)
    merge_exprs = (
        f"{agg.merge.format(earlier=f'_carried_{name}', later=name)} AS {name}"
        for name, agg in aggregates.items()
    )
    return (
        _apply_window(partitioned, range_key, order, aggregates)
        .join(preceding_aggregates, range_key)
        .selectExpr(*df.columns, *merge_exprs)
    )
