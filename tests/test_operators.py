"""Tests for relational operators against brute-force results on skewed data."""

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from peerlake.operators.combine import lookup_join
from peerlake.operators.narrowing import KeyRanges
from peerlake.operators.numbering import assign_ids, number_rows
from peerlake.operators.ordered import (
    HOT_GROUP_SETTING,
    running_max,
    latest,
    look_back,
    total,
)
from tests.comparing import collect_multiset, collect_rows
from tests.datasets import frame


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("hot_rows", [1, 50, 100_000])
def test_look_back_is_independent_of_group_partitioning(spark, configure, hot_rows):
    configure({HOT_GROUP_SETTING: hot_rows})
    rng = random.Random(0)
    # The run of nulls spans entire range partitions, which must carry earlier aggregates forward.
    rows = [
        (rng.choice("aaaabcdefgh"), n, None if 100 < n < 400 else rng.randint(-9, 99))
        for n in range(500)
    ]
    expected = Counter()
    values_by_key = defaultdict(list)
    for key, position, value in rows:
        preceding = values_by_key[key]
        summary = (
            (preceding[-1], max(preceding), sum(preceding))
            if preceding
            else (None, None, 0)
        )
        expected[key, position, value, *summary] += 1
        if value is not None:
            preceding.append(value)
    rng.shuffle(rows)
    aggregates = {
        "last": latest("value"),
        "top": running_max("value"),
        "sum": total("value"),
    }
    df = frame(spark, "key string, position int, value int", rows)
    assert (
        collect_multiset(look_back(df, ["key"], ["position"], **aggregates)) == expected
    )


def test_look_back_splits_skewed_group_across_partitions(spark, configure):
    configure({HOT_GROUP_SETTING: 1_000})
    df = spark.range(20_000).selectExpr("string(id div 20000) AS key", "id")
    counts_df = look_back(df, ["key"], ["id"], before=total("1"))
    partition_sizes = collect_multiset(
        counts_df.selectExpr("spark_partition_id()", "before = id")
    )
    assert all(is_correct for _, is_correct in partition_sizes)
    assert max(partition_sizes.values()) < 10_000


def test_range_boundaries_are_stable_after_shuffle_output_loss(spark, configure):
    configure({HOT_GROUP_SETTING: 100})
    df = spark.range(3_000).selectExpr("string(id div 3000) AS key", "id")
    counts_df = look_back(
        number_rows(df, ["id"], nth="true"), ["key"], ["id"], before=total("1")
    )
    spark_env = spark.sparkContext._jsc.sc().env()
    for _ in range(2):
        assert sorted(collect_rows(counts_df)) == [
            ("0", n, n + 1, n) for n in range(3_000)
        ]
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_row_numbers_are_consecutive_over_sparse_and_clustered_keys(spark):
    keys = [*range(-5, 200), *(2**bits for bits in range(10, 63))]
    shuffled_keys = random.Random(0).sample(keys, len(keys))
    df = frame(spark, "key bigint", [(key,) for key in shuffled_keys])
    numbered_df = number_rows(
        df, ["key"], nth="true", nth_even="nullif(key % 2, 1) = 0"
    )
    even_keys = [key for key in keys if key % 2 == 0]
    assert sorted(collect_rows(numbered_df)) == [
        (key, row_num, even_keys.index(key) + 1 if key in even_keys else None)
        for row_num, key in enumerate(keys, 1)
    ]


@pytest.mark.parametrize(
    ("stored", "first"), [([], 1), ([3, 2**40], 2**40 + 1), ([-7], -6)]
)
def test_assign_ids_starts_after_max_existing_id(spark, stored, first):
    existing_df = frame(spark, "id bigint", [(row_id,) for row_id in stored])
    new_df = frame(spark, "name string", [("b",), ("a",)])
    assert sorted(collect_rows(assign_ids(existing_df, new_df, ["name"]))) == [
        ("a", first),
        ("b", first + 1),
    ]


def test_skew_optimization_applies_to_lookup_join_but_not_plain_join(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        }
    )
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "id"
    )
    lookup_df = (
        spark.range(90_000).selectExpr("id div 2 AS key", "id").groupBy("key").sum("id")
    )

    def uses_skew_join(joined_df) -> bool:
        joined_df.collect()
        joined_df.explain()
        return "skew=true" in capsys.readouterr().out

    assert not uses_skew_join(skewed_df.join(lookup_df, "key", "left"))
    assert uses_skew_join(lookup_join(skewed_df, lookup_df, ["key"]))


def test_late_and_unknown_keys_do_not_trigger_full_scan(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.enabled": False})

    def count_scanned_rows(history_size: int) -> int:
        path = str(tmp_path / f"{history_size}.parquet")
        pq.write_table(pa.table({"id": range(history_size)}), path, row_group_size=500)
        keys = [*range(history_size - 900, history_size, 3), 7, 10**12, None]
        key_ranges = KeyRanges(
            frame(spark, "id bigint", [(key,) for key in keys]), "id"
        )
        matches = key_ranges.matching(spark.read.parquet(path), "id")
        assert len(matches.collect()) == 301
        scan = matches._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(20_000) == count_scanned_rows(200_000) == 1500
