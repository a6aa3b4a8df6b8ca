"""Staging tables for jobs with corpus-sized shuffles."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from peerlake.runtime.scratch import WorkingTable

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_writers_lock = Lock()
_active_writers: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


class StagedTable(WorkingTable):
    """A DataFrame written to the shared checkpoint directory, with ``metrics`` collected on write.

    Upstream shuffle files are never read again once the table is written. Spark is configured to
    delete them immediately, so a job only needs enough disk for its largest phase.
    """

    measured: dict[str, Any]

    def __init__(self, df: DataFrame, *metrics: str):
        super().__init__(df.sparkSession)
        with _shuffle_cleanup(df.sparkSession):
            self.measured = self.write(df, *metrics)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the setting when the session's last writer exits."""
    with _writers_lock:
        _original_settings.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP))
        _active_writers[spark] += 1
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _writers_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(_SHUFFLE_CLEANUP, _original_settings.pop(spark))
