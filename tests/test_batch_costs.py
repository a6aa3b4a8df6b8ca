"""Test that logs are filtered by a large batch's keys at scan time, without being shuffled."""

from peerlake.operators.narrowing import KeyRanges
from tests.comparing import collect_rows
from tests.measuring import rows_shuffled


def test_large_batch_does_not_shuffle_log(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    log_df = spark.range(90_000).selectExpr("id", "id DIV 3 AS check_id")
    matched_df = KeyRanges(spark.range(0, 30_000, 2), "id").matching(log_df, "check_id")
    actual = []
    assert rows_shuffled(spark, lambda: actual.extend(collect_rows(matched_df))) < 1000
    assert sorted(actual) == [(n // 3, n) for n in range(90_000) if n // 3 % 2 == 0]
