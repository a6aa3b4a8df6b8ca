"""Entry points that run the network analyses on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from peerlake import defaults
from peerlake.network import circles, standing
from peerlake.sources.folders import read_tables


def friend_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each peer's triangle count and clustering coefficient in the friendship graph."""
    return circles.friend_triangles(read_tables(spark, data_dir))


def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group peers by connected component of the friendship graph."""
    return circles.friend_circles(read_tables(spark, data_dir))


def study_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the friendship graph."""
    return circles.study_groups(read_tables(spark, data_dir))


def nearest_helper(
    spark: SparkSession, data_dir: str, task: str = defaults.HELP_TASK
) -> DataFrame:
    """For each peer, find the nearest peer in the friendship graph who has completed a task."""
    return circles.nearest_helper(read_tables(spark, data_dir), task)


def reviewer_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score peers by PageRank on the recommendation graph."""
    return standing.reviewer_reputation(read_tables(spark, data_dir))


def point_trading_rings(
    spark: SparkSession, data_dir: str, regular_points: int = defaults.REGULAR_POINTS
) -> DataFrame:
    """Find rings of peers who regularly pay each other for reviews."""
    return standing.point_trading_rings(read_tables(spark, data_dir), regular_points)
