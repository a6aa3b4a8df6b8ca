"""Unions and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if ``fill_missing``."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on the join key, to an aggregated ``lookup_df``.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle. After an aggregation or join on the same key, Spark reuses the existing partitioning
    instead, and the hot key ends up in one task. Adding a hash of the key as an extra join column
    leaves the result unchanged but forces a splittable shuffle on both sides. Spark still
    broadcasts a side if runtime statistics show it is small.
    """
    key_hash = f"hash({', '.join(on)}) AS _key_hash"
    return (
        df.selectExpr("*", key_hash)
        .join(lookup_df.selectExpr("*", key_hash), [*on, "_key_hash"], how)
        .drop("_key_hash")
    )


def flag_matches(
    df: DataFrame, keys: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where the ``on`` columns match ``keys``, which must be distinct."""
    flagged_keys = keys.toDF(*on).selectExpr("*", f"true AS {flag_col}")
    return lookup_join(df, flagged_keys, on).fillna({flag_col: False})
