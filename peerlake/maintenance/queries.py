"""Entry points that run maintenance jobs on a directory of tables without modifying it.

Output goes to the given directory, or by default to a temporary one in the cluster's shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peerlake import defaults
from peerlake.maintenance import pseudonyms
from peerlake.maintenance.monthly import MonthlyArchive
from peerlake.runtime.scratch import output_folder
from peerlake.schema import STORED_TABLES
from peerlake.sources.folders import read_tables, create_working_copy


def archive_by_month(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive checks, events, awards and swipes by month, and list each month's contents."""
    archive = MonthlyArchive(spark, archive_dir or output_folder(spark, "archive"))
    archive.write(read_tables(spark, data_dir))
    return archive.contents()


def pseudonymise_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = defaults.SAMPLE_RELEASE_KEY,
    min_group: int = 5,
) -> DataFrame:
    """Write a copy of the tables without names or birthdays, and list its pseudonyms."""
    tables = read_tables(spark, data_dir)
    output_dir = output_dir or output_folder(spark, "release")
    release = pseudonyms.pseudonymise_tables(tables, output_dir, key, min_group)
    return pseudonyms.pseudonym_census(release)
