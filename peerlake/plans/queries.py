"""Entry points for running the multi-step pipelines on a directory of tables.

By default, output goes to a new directory under the cluster's shared directory. Pass the same
output directory again to resume an interrupted run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from peerlake.plans import publishing
from peerlake.runtime.scratch import output_folder
from peerlake.sources.folders import read_tables


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    names: Sequence[str] | None = None,
    parameters: publishing.Parameters | None = None,
) -> DataFrame:
    """Publish the standard reports as tables and return their row counts."""
    output_dir = output_dir or output_folder(spark, "reports")
    return publishing.publish_reports(
        read_tables(spark, data_dir), output_dir, names, parameters
    )
