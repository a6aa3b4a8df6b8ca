"""Entry points that run the approximate queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from peerlake.sketches import estimates
from peerlake.sources.folders import read_tables


def approx_active_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly counts of distinct peers on campus."""
    return estimates.approx_active_peers(read_tables(spark, data_dir))


def approx_review_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 review duration for each task."""
    return estimates.approx_review_durations(read_tables(spark, data_dir))


def approx_busiest_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which reviewers account for at least 0.5% of all reviews."""
    return estimates.approx_busiest_reviewers(read_tables(spark, data_dir))


def approx_block_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of blocks, estimate how many peers started either and both."""
    return estimates.approx_block_overlap(read_tables(spark, data_dir))
