"""Entry points that run the streaming queries on a directory of tables.

Each processes the available files, stops, and returns its output table. The table is stored in
``warehouse_dir``, which defaults to a new path in the cluster's shared directory. Reusing a
warehouse resumes the stream with the rows added since the last run. For ``rebuild``, see ``Sink``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerlake import defaults
from peerlake.schema import STORED_TABLES
from peerlake.sources.folders import read_tables
from peerlake.sources.warehouse import Snapshot, open_warehouse
from peerlake.streaming import campus, ingest, reviews
from peerlake.streaming.runner import Sink


def _await_snapshot(sink: Sink, query: StreamingQuery) -> Snapshot:
    query.awaitTermination()
    return sink.warehouse.snapshot()


def stream_point_transfers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Return the total points transferred per pair of peers, from the review event stream."""
    sink = Sink(open_warehouse(spark, warehouse_dir), rebuild=rebuild)
    (p2p,) = sink.follow(data_dir, "p2p", into=reviews.POINT_TOTALS)
    query = reviews.stream_point_transfers(sink, read_tables(spark, data_dir), p2p)
    return _await_snapshot(sink, query)[reviews.POINT_TOTALS]


def stream_review_calls(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Return the state of each review, handling duplicate and out-of-order calls."""
    sink = Sink(open_warehouse(spark, warehouse_dir), rebuild=rebuild)
    (calls,) = sink.follow(data_dir, "review_calls", into=reviews.REVIEW_STATES)
    query = reviews.stream_review_calls(sink, read_tables(spark, data_dir), calls)
    return _await_snapshot(sink, query)[reviews.REVIEW_STATES]


def stream_check_outcomes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Return the outcome of each check, from the review and autograder streams."""
    sink = Sink(open_warehouse(spark, warehouse_dir), rebuild=rebuild)
    event_streams = sink.follow(
        data_dir, "p2p", "autograder", into=reviews.CHECK_OUTCOMES
    )
    query = reviews.stream_check_outcomes(
        sink, read_tables(spark, data_dir), *event_streams
    )
    return _await_snapshot(sink, query)[reviews.CHECK_OUTCOMES]


def stream_overdue_reviews(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Return the reviews that received no verdict within an hour."""
    sink = Sink(open_warehouse(spark, warehouse_dir), rebuild=rebuild)
    (p2p,) = sink.follow(data_dir, "p2p", into=reviews.OVERDUE_REVIEWS)
    query = reviews.stream_overdue_reviews(sink, read_tables(spark, data_dir), p2p)
    return _await_snapshot(sink, query)[reviews.OVERDUE_REVIEWS]


def stream_daily_attendance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Return entry, exit and break counts per peer and day, from the badge stream."""
    sink = Sink(open_warehouse(spark, warehouse_dir), rebuild=rebuild)
    (swipes,) = sink.follow(data_dir, "time_tracking", into=campus.DAILY_ATTENDANCE)
    query = campus.stream_daily_attendance(sink, swipes)
    return _await_snapshot(sink, query)[campus.DAILY_ATTENDANCE]


def stream_campus_traffic(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Return entry and exit counts in sliding one-hour windows over the badge stream."""
    sink = Sink(open_warehouse(spark, warehouse_dir), rebuild=rebuild)
    (swipes,) = sink.follow(data_dir, "time_tracking", into=campus.CAMPUS_TRAFFIC)
    query = campus.stream_campus_traffic(sink, swipes)
    return _await_snapshot(sink, query)[campus.CAMPUS_TRAFFIC]


def stream_campus_presence(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Return each peer's latest swipe and whether they are on campus."""
    sink = Sink(open_warehouse(spark, warehouse_dir), rebuild=rebuild)
    (swipes,) = sink.follow(data_dir, "time_tracking", into=campus.CAMPUS_PRESENCE)
    query = campus.stream_campus_presence(sink, swipes)
    return _await_snapshot(sink, query)[campus.CAMPUS_PRESENCE]
