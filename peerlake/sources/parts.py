"""Parquet table layouts optimized for partition pruning and data skipping.

Logs queried by date are partitioned by day. Tables queried by key are sorted by key hash and
written with small pages, and are bucketed by that hash when a directory needs multiple files.
The bucket count scales with the directory, so a key lookup reads one page of one file at any size.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from peerlake.functions.sql import any_of
from peerlake.operators.combine import union_all
from peerlake.runtime.files import Folder
from peerlake.runtime.scratch import write_with_metrics

BUCKET_ROWS = 1 << 20
PAGE_ROWS = 256

# Generated code for a much longer filter would exceed the JVM method size limit.
_HASHES_PER_SCAN = 256


class Part(NamedTuple):
    """A Parquet directory with its row count and, if the first column is an id, its id range.

    ``buckets`` is the number of hash buckets, or 0 if unbucketed. Each bucket covers a contiguous
    hash range, so keys from other buckets match none of its pages.
    """

    folder: str
    rows: int
    low: int | None = None
    high: int | None = None
    removals: int = 0
    buckets: int = 0


class KeyProbe(NamedTuple):
    """Key hashes to look up: every hash if ``complete``, otherwise one per bucket to scan."""

    hashes: Collection[int]
    complete: bool = True


def bucket_of(hash_expr: str, buckets: int) -> str:
    """Build a SQL expression mapping a 64-bit hash to one of ``buckets`` equal-width ranges."""
    return f"(({hash_expr} >> 32) + {1 << 31}) * {buckets} >> 32"


@dataclass(frozen=True)
class Shape:
    """A table's schema and file layout, defined by a date partition column or a hash key.

    Without a hash key, rows are sorted by the first column if ``by_id`` and otherwise not sorted.
    """

    columns: dict[str, str]
    by_day: str | None = None
    by_hash: Sequence[str] = ()
    by_id: bool = True

    @property
    def key_hash(self) -> str:
        cast_exprs = (
            f"CAST(`{name}` AS {self.columns[name]})" for name in self.by_hash
        )
        return f"xxhash64({', '.join(cast_exprs)})"

    @property
    def of_changes(self) -> "Shape":
        """The shape of upsert and delete records, which adds a ``_removed`` tombstone flag."""
        return replace(self, columns=self.columns | {"_removed": "boolean"})

    def write(self, df: DataFrame, root: str, prefix: str) -> list[Part]:
        """Write ``df`` to a new directory under ``root``. Return its part, or ``[]`` if empty."""
        folder = f"{prefix}{uuid4().hex}"
        first_column = next(iter(self.columns))
        df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )
        metric_exprs = ["count(*) AS rows"]
        if self.columns[first_column] == "bigint":
            metric_exprs += [
                f"min(`{first_column}`) AS low",
                f"max(`{first_column}`) AS high",
            ]
        if "_removed" in self.columns:
            metric_exprs += ["count_if(_removed) AS removals"]
        if self.by_hash:
            df = df.selectExpr("*", f"{self.key_hash} AS _hash")
        part = Part(
            folder, **self._write(df, f"{root}/{folder}", self.by_day, metric_exprs)
        )
        if self.by_hash and _needs_buckets(
            Folder(df.sparkSession, f"{root}/{folder}"), part
        ):
            part = part._replace(
                folder=f"{folder}-buckets", buckets=-(-part.rows // BUCKET_ROWS)
            )
            unbucketed_df = df.sparkSession.read.schema(df.schema).parquet(
                f"{root}/{folder}"
            )
            bucket_expr = f"{bucket_of('_hash', part.buckets)} AS _bucket"
            self._write(
                unbucketed_df.selectExpr("*", bucket_expr),
                f"{root}/{part.folder}",
                "_bucket",
            )
        return [part] if part.rows else []

    def scan(
        self, spark: SparkSession, paths: Sequence[str], where: str = "true"
    ) -> DataFrame:
        """Read the given directories. A filter on ``by_day`` enables partition pruning."""
        reader = spark.read.schema(self._schema)
        if self.by_day:
            # Each directory is a separate partition root.
            reader = reader.option("ignoreInvalidPartitionPaths", True)
        elif self.by_hash:
            reader = reader.option("recursiveFileLookup", True)
        df = reader.parquet(*paths)
        if self.by_day or self.by_hash:
            df = df.where(where).selectExpr(*self._names)
        return df if paths else df.limit(0)

    def scan_hashes(
        self, spark: SparkSession, root: str, parts: Sequence[Part], probe: KeyProbe
    ) -> DataFrame:
        """Read the rows or whole buckets matching ``probe`` without listing other buckets."""
        hashes = sorted(set(probe.hashes))
        if probe.complete and len(hashes) > _HASHES_PER_SCAN:
            halves = hashes[: len(hashes) // 2], hashes[len(hashes) // 2 :]
            return union_all(
                self.scan_hashes(spark, root, parts, KeyProbe(half)) for half in halves
            )
        bucket_folders = {
            f"{part.folder}/_bucket={((key_hash >> 32) + (1 << 31)) * part.buckets >> 32}"
            for part in parts
            if part.buckets
            for key_hash in hashes
        }
        folders = [part.folder for part in parts if not part.buckets]
        folders += filter(Folder(spark, root).has, sorted(bucket_folders))
        # Parquet skips pages per equality predicate, but only by overall min/max for an IN list.
        predicate = (
            any_of([f"_hash = {key_hash}L" for key_hash in hashes])
            if probe.complete
            else "true"
        )
        return self.scan(spark, [f"{root}/{folder}" for folder in folders], predicate)

    def stream(self, reader: DataStreamReader, path_glob: str) -> DataFrame:
        """Stream rows from existing and new directories matching ``path_glob``."""
        df = (
            reader.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(path_glob)
        )
        day_expr = "try_cast(substring_index(split_part(_metadata.file_path, '/', -2), '=', -1) AS date)"
        return df.selectExpr(
            *(
                f"{day_expr} AS {name}" if name == f"`{self.by_day}`" else name
                for name in self._names
            )
        )

    @property
    def _names(self) -> list[str]:
        return [f"`{name}`" for name in self.columns]

    @property
    def _schema(self) -> str:
        columns = self.columns | ({"_hash": "bigint"} if self.by_hash else {})
        return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())

    def _write(
        self,
        df: DataFrame,
        path: str,
        partition_column: str | None,
        metric_exprs: Sequence[str] = (),
    ) -> dict:
        """Write ``df``, sorted by hash or first column if configured, to enable min/max pruning."""
        partition_by = [partition_column] if partition_column else []
        sort_columns = (
            ["_hash"] if self.by_hash else self._names[:1] if self.by_id else []
        )
        if partition_column:
            # Rebalancing coalesces a small partition into one file and splits a large one.
            df = df.hint("rebalance", partition_column)
            if self.by_hash:
                # Hashes do not compress, so recompute them instead of shuffling them.
                df = df.withColumn("_hash", F.expr(self.key_hash))
        return write_with_metrics(
            df,
            path,
            *metric_exprs,
            partition_by=partition_by,
            sort_by=[*partition_by, *sort_columns],
            options={"parquet.page.row.count.limit": PAGE_ROWS} if self.by_hash else {},
        )


def _needs_buckets(folder: Folder, part: Part) -> bool:
    """Return whether a part exceeds one bucket, or exceeds one page and spans multiple files."""
    return (
        part.rows > BUCKET_ROWS
        or part.rows > PAGE_ROWS
        and len(folder.names("part-*")) > 1
    )
