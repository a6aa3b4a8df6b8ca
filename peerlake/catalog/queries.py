"""Entry points for querying the raw catalog files in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from peerlake import defaults
from peerlake.catalog import routines
from peerlake.runtime.scratch import WorkingTable
from peerlake.sources.folders import read_tables

logger = logging.getLogger(__name__)


def search_routines(
    spark: SparkSession, data_dir: str, search_text: str = defaults.ROUTINE_SEARCH
) -> DataFrame:
    """Find procedures and scalar functions whose definition contains ``search_text``."""
    lines = read_tables(spark, data_dir).csv_lines
    catalog = routines.read_catalog(lines, "routines", defaults.DELIMITER)
    return routines.search_routines(catalog, search_text)
