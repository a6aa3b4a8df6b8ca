"""Entry points for running loads and exports on a directory of tables.

Loads unpack the archived ``csv_lines`` into a landing directory and ingest its files into a copy of
the stored tables made by ``create_working_copy``. Both are placed in ``work_dir``, or by default in
temporary directories under the cluster's shared directory. Reusing a directory resumes the run.
"""

from pyspark.sql import DataFrame, SparkSession

from peerlake import defaults
from peerlake.loading import conforming
from peerlake.runtime.scratch import output_folder
from peerlake.schema import stored_table
from peerlake.sources.csv_lines import is_file_of
from peerlake.sources.folders import read_tables
from peerlake.sources.warehouse import Warehouse


def conform(spark: SparkSession, data_dir: str, table: str = "p2p") -> DataFrame:
    """Return one table's parseable CSV lines as typed rows, before validation rules are applied."""
    lines = read_tables(spark, data_dir).csv_lines
    return conforming.conform(
        conforming.read_valid_lines(lines, table, defaults.DELIMITER), table
    )


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered field as a typed value, flagging whether it is valid for its type."""
    return conforming.conform_records(
        read_tables(spark, data_dir).csv_lines, defaults.DELIMITER
    )
