"""Open the tables in a data directory for reading or as a writable working copy."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from peerlake.schema import SCHEMAS
from peerlake.sources.footers import stored_id_range
from peerlake.sources.tables import Tables
from peerlake.sources.warehouse import Snapshot, Warehouse, open_warehouse


class DataFolder(Tables):
    """Tables stored as ``<table>.parquet`` files or directories, read with declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(self.path_of(name))
        )
        self._spark, self._path = spark, path

    def path_of(self, name: str) -> str:
        return f"{self._path}/{name}.parquet"

    def latest(self) -> "DataFolder":
        return DataFolder(self._spark, self._path)

    def id_range(self, name: str) -> tuple[int, ...]:
        return stored_id_range(self._spark, self.path_of(name), self[name].columns[0])


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the latest warehouse snapshot in ``data_dir``, falling back to plain Parquet."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    return snapshot if snapshot.version else DataFolder(spark, data_dir)


def create_working_copy(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    changed: Iterable[str] = (),
    read: Iterable[str] = (),
) -> Warehouse:
    """Return a warehouse with a job's ``changed`` and ``read`` tables, leaving ``data_dir`` intact.

    With a ``root``, the warehouse is persistent, so all of these tables are copied into it once.
    Otherwise it is temporary, and read-only plain Parquet tables are linked instead of copied.
    """
    tables = read_tables(spark, data_dir)
    warehouse = open_warehouse(spark, root)
    if root or isinstance(tables, Snapshot):
        warehouse.copy_from(tables, [*changed, *read])
        return warehouse
    with warehouse.transaction() as transaction:
        for name in changed:
            transaction.append(name, tables[name])
        for name in read:
            transaction.link(name, tables.path_of(name))
    return warehouse
