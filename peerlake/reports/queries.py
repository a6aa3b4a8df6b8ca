"""Entry points for running the standard reports on a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peerlake import defaults
from peerlake.schema import TimeOfDay
from peerlake.sources.folders import read_tables
