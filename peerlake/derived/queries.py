"""Standalone queries that compute derived tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from peerlake.derived import attendance, checks
from peerlake.sources.folders import read_tables


def check_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each check as success, failure or pending."""
    return checks.check_outcomes(read_tables(spark, data_dir))


def daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, exits and breaks per peer and day."""
    return attendance.daily_attendance(read_tables(spark, data_dir))
