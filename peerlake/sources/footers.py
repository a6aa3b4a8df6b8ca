"""Read Parquet footer statistics without scanning any rows."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from peerlake.operators.numbering import id_range

logger = logging.getLogger(__name__)

# Only the DataSource V2 Parquet reader supports aggregate pushdown.
_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def stored_id_range(
    spark: SparkSession, path: str, column: str = "id"
) -> tuple[int, ...]:
    """Return the ``id_range`` of a Parquet table using aggregate pushdown.

    Runs in a separate session to leave the caller's configuration unchanged. Falls back to scanning
    the id column if the files were written without statistics.
    """
    pushdown_session = spark.newSession()
    inherited_conf = pushdown_session.conf.getAll
    for key, value in (spark.conf.getAll | _PUSHDOWN_SETTINGS).items():
        if inherited_conf.get(key) != value:
            pushdown_session.conf.set(key, value)
    try:
        return id_range(
            pushdown_session.read.schema(f"{column} bigint").parquet(path), column
        )
    except (Py4JJavaError, PySparkException):
        logger.warning("no usable statistics for %s in %s; scanning it", column, path)
        return id_range(spark.read.schema(f"{column} bigint").parquet(path), column)
