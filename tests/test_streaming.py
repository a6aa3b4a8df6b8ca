"""Test that streaming matches batch results with out-of-order, incremental input and failures."""

import random
from pathlib import Path

import pytest

from peerlake import Warehouse
from peerlake.streaming import queries, reviews
from peerlake.streaming.runner import Sink
from peerlake.streaming.sources import stream_table
from tests.comparing import collect_rows
from tests.datasets import to_seconds, write_file


def remove_checkpoint_commit(warehouse_dir: Path, batch_id: int) -> None:
    """Simulate a crash between the warehouse commit and Spark's checkpoint commit."""
    (commits_dir,) = warehouse_dir.glob("_streams/*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink()


def test_late_arriving_verdict_within_deadline_retracts_overdue_review(
    spark, school, warehouse, tmp_path, power_cut
):
    def run_overdue_stream() -> list[tuple]:
        events_df = stream_table(spark, str(tmp_path), "p2p")
        reviews.stream_overdue_reviews(
            Sink(warehouse), school, events_df
        ).awaitTermination()
        overdue_df = warehouse.snapshot()[reviews.OVERDUE_REVIEWS]
        return sorted(collect_rows(overdue_df.select("check_id", "duration_s")))

    assert run_overdue_stream() == []
    starts = [(1, 1, "bob", "Start", to_seconds(23, 30)), (2, 2, "bob", "Start", 0)]
    write_file(tmp_path / "p2p.parquet/1.parquet", "p2p", starts)
    assert run_overdue_stream() == [(1, None), (2, None)]
    verdicts = [
        (3, 1, "bob", "Success", to_seconds(0, 30)),
        (4, 2, "bob", "Failure", 3601),
    ]
    write_file(tmp_path / "p2p.parquet/2.parquet", "p2p", verdicts)
    with power_cut():
        run_overdue_stream()
    assert run_overdue_stream() == [(2, 3601)]


def test_running_stream_sees_checks_committed_after_start(
    spark, school, warehouse, tmp_path
):
    source_warehouse = Warehouse(spark, str(tmp_path / "stored"))
    sink = Sink(warehouse, trigger={"processingTime": "100 milliseconds"})
    write_file(tmp_path / "p2p.parquet/1.parquet", "p2p", [(1, 99, "bob", "Start", 0)])
    events_df = stream_table(spark, str(tmp_path), "p2p")
    query = reviews.stream_point_transfers(sink, source_warehouse.snapshot(), events_df)
    try:
        query.processAllAvailable()
        source_warehouse.copy_from(school, ["checks"])
        write_file(tmp_path / "next.parquet", "p2p", [(2, 1, "bob", "Start", 0)])
        (tmp_path / "next.parquet").rename(tmp_path / "p2p.parquet/2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(warehouse.snapshot()[reviews.POINT_TOTALS]) == [
        ("bob", "ann", 1)
    ]


def test_missing_data_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="mistyped"):
        stream_table(spark, str(tmp_path / "mistyped"), "p2p")
