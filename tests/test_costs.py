"""Tests that data read per call, load, micro-batch or daily report does not grow with history."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from peerlake import Tables, read_tables
from peerlake.schema import SCHEMAS
from peerlake.sources import parts
from peerlake.sources import warehouse as warehouse_module
from peerlake.streaming import reviews
from tests.comparing import collect_rows
from tests.datasets import march

SIZES = (30_000, 300_000)


def generate_history(spark, num_checks: int) -> dict:
    """Generate synthetic tables where each peer has passed one check, reviewed by the next peer."""
    ids = spark.range(1, num_checks + 1, numPartitions=1)
    peer, reviewer = "'p' || id", "'p' || (id + 1)"
    events = ids.selectExpr(
        "id", "posexplode(array('Start', 'Success')) AS (nth, state)"
    )
    table_dfs = {
        "peers": ids.selectExpr(peer, "DATE '2000-01-01'"),
        "tasks": ids.limit(1).selectExpr("'C1'", "string(NULL)", "100"),
        "checks": ids.selectExpr("id", peer, "'C1'", "DATE '2024-03-01'"),
        "p2p": events.selectExpr("2 * id + nth", "id", reviewer, "state", "nth"),
        "autograder": events.selectExpr("2 * id + nth", "id", "state", "nth"),
        "transferred_points": ids.selectExpr("id", reviewer, peer, "1"),
    }
    return {
        name: df.toDF(*(field.split()[0] for field in SCHEMAS[name].split(", ")))
        for name, df in table_dfs.items()
    }


def test_lookup_prunes_buckets_when_keys_exceed_pushdown_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(parts, "BUCKET_ROWS", 300)
    monkeypatch.setattr(warehouse_module, "MAX_LOOKUP_KEYS", 4)
    warehouse.copy_from(Tables.of(**generate_history(spark, 30_000)), ["peers"])
    # Changes go to a directory with fewer buckets. They delete p10 and update p5's birthday.
    changes = spark.range(5, 5000, 5).selectExpr(
        "'p' || id nickname", "DATE '2024-03-01' birthday"
    )
    with warehouse.transaction() as transaction:
        transaction.upsert("peers", changes, ["nickname"], keep="nickname <> 'p10'")

    snapshot = warehouse.snapshot()
    keys = spark.range(12).selectExpr("'p' || id AS nickname")
    assert dict(collect_rows(snapshot.lookup("peers", keys))) == {
        f"p{n}": march(1) if n == 5 else date(2000, 1, 1)
        for n in range(1, 12)
        if n != 10
    }
    assert len(snapshot.peers.inputFiles()) == 100 + 4
    assert len(snapshot.near("peers", keys).inputFiles()) <= 12 + 4


def test_last_id_handles_deletes_and_missing_statistics(
    spark, school, warehouse, tmp_path
):
    warehouse.copy_from(school, ["xp"])
    with warehouse.transaction() as transaction:
        transaction.upsert("xp", school.xp.where("id >= 5"), ["id"], keep="false")
    assert [warehouse.snapshot().last_id(name) for name in ("xp", "p2p")] == [4, 0]
    pq.write_table(
        pa.table({"id": [-9, -3]}), tmp_path / "xp.parquet", write_statistics=False
    )
    assert read_tables(spark, str(tmp_path)).last_id("xp") == -3
