"""Entry points that run the models on a directory of tables. Predictors report holdout metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peerlake import defaults
from peerlake.models import campus, checks, dropout, ratings
from peerlake.sources.folders import read_tables

logger = logging.getLogger(__name__)


def attendance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster peers into early, midday and late attendance segments."""
    return campus.attendance_segments(read_tables(spark, data_dir))


def skill_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate peer skill, task difficulty and reviewer strictness."""
    return ratings.skill_ratings(read_tables(spark, data_dir))
