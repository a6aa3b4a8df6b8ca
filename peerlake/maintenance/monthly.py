"""An archive of checks, events, XP awards and swipes in self-contained monthly partitions.

Each write creates a new export with a Parquet directory per table and month, plus a manifest of the
partitions that now make up the archive. Readers use the manifest of the latest complete export.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.derived.checks import checks_with_check_id
from peerlake.functions.sql import exprs
from peerlake.operators.combine import union_all
from peerlake.runtime.concurrent import run_concurrently
from peerlake.runtime.files import Folder
from peerlake.schema import SCHEMAS, STORED_TABLES
from peerlake.sources.csv_export import current_export, new_export
from peerlake.sources.tables import Tables

ARCHIVED_TABLES = ("checks", "p2p", "autograder", "xp", "time_tracking")

# Partition value for events and awards whose check is missing.
UNKNOWN_MONTH = "unknown"

_FOLDER_MANIFEST = "_FOLDERS"


class MonthlyArchive:
    """A month-partitioned archive stored under ``path``. Months use the ``yyyy-MM`` format."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")

    def write(self, tables: Tables, months: Collection[str] | None = None) -> None:
        """Atomically overwrite the given months (all by default) with their rows in ``tables``.

        Events and awards are partitioned by the month of their check, even if they arrive late.
        """
        try:
            partitions = [
                partition
                for partition in self._folders()
                if not _is_in_months(partition, months)
            ]
        except FileNotFoundError:
            partitions = []
        with new_export(self._spark, self._path) as export_dir:
            jobs = [
                partial(_write_table, tables, name, months, export_dir)
                for name in ARCHIVED_TABLES
            ]
            for new_partitions in run_concurrently(self._spark, jobs):
                partitions += [
                    partition.removeprefix(f"{self._path}/")
                    for partition in new_partitions
                ]
            Folder(self._spark, export_dir).publish_text(
                _FOLDER_MANIFEST, "\n".join(partitions)
            )

    def read(self, name: str, months: Collection[str] | None = None) -> DataFrame:
        """Read a table with its ``year_month``, pruning other months before listing any files."""
        paths = [
            f"{self._path}/{partition}"
            for partition in self._folders()
            if partition.split("/")[1] == name and _is_in_months(partition, months)
        ]
        month_expr = "substring_index(split_part(_metadata.file_path, '/', -2), '=', -1) AS year_month"
        return (
            self._spark.read.schema(SCHEMAS[name])
            .parquet(*paths)
            .selectExpr("*", month_expr)
        )

    def contents(self) -> DataFrame:
        """Return the row count and id range for each table and month."""
        return (
            union_all(
                self.read(name).selectExpr(
                    f"'{name}' AS table_name", "year_month", "id"
                )
                for name in ARCHIVED_TABLES
            )
            .groupBy("table_name", "year_month")
            .agg(
                *exprs(
                    "count(*) AS row_count", "min(id) AS min_id", "max(id) AS max_id"
                )
            )
        )

    def _folders(self) -> list[str]:
        """List the current manifest's partitions as ``<export>/<table>/year_month=<month>``."""
        export_dir = Folder(self._spark, current_export(self._spark, self._path))
        return export_dir.read_text(_FOLDER_MANIFEST).splitlines()


def _is_in_months(partition: str, months: Collection[str] | None) -> bool:
    return months is None or partition.rpartition("=")[2] in months


def _write_table(
    tables: Tables, name: str, months: Collection[str] | None, export_dir: str
) -> list[str]:
    df, columns, path = (
        tables[name],
        STORED_TABLES[name].columns,
        f"{export_dir}/{name}",
    )
    if "check_id" in columns:
        df = df.join(
            checks_with_check_id(tables).select("check_id", "check_date"),
            "check_id",
            "left",
        )
    date_column = "visit_date" if "visit_date" in columns else "check_date"
    month_expr = f"coalesce(date_format({date_column}, 'yyyy-MM'), '{UNKNOWN_MONTH}') AS year_month"
    df = df.selectExpr(*columns, month_expr)
    if months is not None:
        df = df.where(F.col("year_month").isin(list(months)))
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    df.hint("rebalance", "year_month").write.partitionBy("year_month").parquet(path)
    return [
        f"{path}/{partition}"
        for partition in Folder(df.sparkSession, path).names("year_month=*")
    ]
