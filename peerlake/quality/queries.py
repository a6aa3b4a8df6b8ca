"""Entry points for running the data quality checks on a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peerlake import defaults
from peerlake.quality import logs
from peerlake.sources.folders import read_tables


def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log rows that duplicate an earlier row's event."""
    return logs.repeated_events(read_tables(spark, data_dir))


def unpaired_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return badge swipes that have no matching entry or exit."""
    return logs.unpaired_swipes(read_tables(spark, data_dir))
