"""Intermediate tables in the folder that the cluster names in ``spark.checkpoint.dir``.

Lineage is cut by writing Parquet there. Such a table survives the loss of any executor, and its
size is known, so Spark plans the next join on a measurement instead of an estimate.
"""

import logging
import re
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession

from peerlake.functions.sql import exprs
from peerlake.runtime.files import TemporaryFolder

logger = logging.getLogger(__name__)

# Compresses ids and names to just over half the size produced by Spark's default codec.
COMPRESSION = "zstd"

_scratch_lock = Lock()
_scratch_folders: dict[SparkContext, TemporaryFolder] = {}
_tables_in_scope: ContextVar[list["WorkingTable"]] = ContextVar("tables_in_scope")


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="peerlake-")


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return _local_folder()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique default output path for a job. It is deleted when the application exits."""
    output_dir = f"{_get_scratch_folder(spark).path}/{prefix}-{uuid4().hex}"
    logger.info("writing to %s", output_dir)
    return output_dir


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Return one scratch directory per application, since each micro-batch has its own session."""
    with _scratch_lock:
        if spark.sparkContext not in _scratch_folders:
            _scratch_folders[spark.sparkContext] = TemporaryFolder(
                spark, shared_folder(spark)
            )
        return _scratch_folders[spark.sparkContext]


def write_with_metrics(
    df: DataFrame,
    path: str,
    *metric_exprs: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    options: Mapping[str, Any] | None = None,
) -> dict[str, Any]:
    """Write ``df`` to a new Parquet directory and compute ``metric_exprs`` in the same pass."""
    observation = Observation()
    if metric_exprs:
        df = df.observe(observation, *exprs(*metric_exprs))
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.options(compression=COMPRESSION).options(**options or {})
    writer.partitionBy(*partition_by).parquet(path)
    return observation.get if metric_exprs else {}


class WorkingTable:
    """An intermediate table for iterative jobs. Only the latest version is retained on disk."""

    rows: DataFrame

    def __init__(self, spark: SparkSession, partition_by: Sequence[str] = ()):
        self._spark = spark
        self._partition_by = partition_by
        self._folder = _get_scratch_folder(spark)
        self._path: str | None = None
        _tables_in_scope.get([]).append(self)

    def write(self, df: DataFrame, *metric_exprs: str) -> dict[str, Any]:
        """Write ``df`` as the next version. It may be derived from the current version."""
        path = self._folder.new_path()
        metrics = write_with_metrics(
            df, path, *metric_exprs, partition_by=self._partition_by
        )
        self.release()
        self._path = path
        self.rows = self._spark.read.schema(df.schema).parquet(path)
        return metrics

    def release(self) -> None:
        """Delete the current version from disk. It must not be read afterwards."""
        if self._path:
            self._folder.release(self._path)
            self._path = None


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` and read it back to truncate its lineage. Partition columns move to the end."""
    table = WorkingTable(df.sparkSession, partition_by)
    table.write(df)
    return table.rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the block's intermediate tables on exit rather than at application shutdown."""
    tables: list[WorkingTable] = []
    token = _tables_in_scope.set(tables)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for table in tables:
            table.release()
