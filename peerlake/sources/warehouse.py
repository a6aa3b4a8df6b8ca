"""Versioned Parquet tables with atomic multi-table commits.

Jobs only ever write new Parquet directories. A small versioned manifest lists the directories of
each table, and publishing the next manifest commits them. A job that fails before that has no
visible effect, and readers keep the snapshot that they opened. Only one writer is supported at a
time; a commit based on a stale version fails.

Appended rows are moved to ``<table>/added-<version>`` only after they are committed. Streams and
incremental jobs consume a table through those directories.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peerlake.functions.sql import exprs, single_row_df
from peerlake.operators.combine import lookup_join, union_all
from peerlake.operators.membership import (
    WORD_BYTES,
    KeySet,
    BitmapFilter,
    to_bitmap_words,
)
from peerlake.operators.narrowing import MIN_KEYS_TO_PACK, KeyRanges
from peerlake.runtime.concurrent import run_concurrently
from peerlake.runtime.files import Folder
from peerlake.runtime.scratch import output_folder
from peerlake.schema import STORED_TABLES
from peerlake.sources.footers import stored_id_range
from peerlake.sources.parts import PAGE_ROWS, Part, KeyProbe, Shape, bucket_of
from peerlake.sources.tables import Tables

# Maximum change sets merged on read. One more triggers compaction of the most recent sets.
MAX_CHANGE_SETS = 8

# Maximum parts listed on read. One more triggers compaction of the smaller half.
MAX_PARTS = 64

# Maximum keys a lookup pushes down to the scan. Above this, it reads their entire buckets.
MAX_LOOKUP_KEYS = 2048

# Above this many keys per bucket, bucket pruning skips almost nothing.
_KEYS_TO_HIT_A_BUCKET = 4

# Lookups on tables with at least this many rows apply a bitmap filter before joining the keys.
BITMAP_FILTER_MIN_ROWS = 1 << 16

ADDED_PREFIX = "added-"


@dataclass(frozen=True)
class _Layout:
    """Table metadata: the schema, file layout and data directories, oldest first.

    Rows in ``changes`` update or delete older rows with the same ``key``. In a ``summed`` table,
    rows with the same key are summed instead. ``revised`` is the last version that replaced rows,
    and ``appended`` the last that appended any. ``base`` is an external Parquet table that holds
    the oldest rows.
    """

    shape: Shape
    parts: list[Part] = field(default_factory=list)
    changes: list[Part] = field(default_factory=list)
    key: Sequence[str] = ()
    summed: bool = False
    revised: int = 0
    appended: int = 0
    base: str | None = None

    @classmethod
    def parse(cls, shape: dict, parts: list, changes: list, **kwargs) -> "_Layout":
        return cls(
            Shape(**shape),
            [*map(Part._make, parts)],
            [*map(Part._make, changes)],
            **kwargs,
        )

    @property
    def has_rows(self) -> bool:
        return bool(self.base or self.parts)


class Snapshot(Tables):
    """A view of the warehouse at one version. Stored tables that were never written are empty.

    ``marks`` records the progress of each rerunnable job.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        super().__init__(lambda name: self._read(self._layouts[name]))
        self.spark = spark
        self.root = root
        self.version: int = manifest["version"]
        self.marks: dict[str, int] = manifest["marks"]
        self._layouts = {
            name: _Layout.parse(**table) for name, table in manifest["tables"].items()
        }

    def latest(self) -> "Snapshot":
        return Warehouse(self.spark, self.root, known_version=self.version).snapshot()

    def has_table(self, name: str) -> bool:
        return name in self._layouts

    def has_rows(self, name: str) -> bool:
        """Return whether the table exists and has had rows written to it."""
        return self.has_table(name) and self._layouts[name].has_rows

    def require(self, *names: str) -> None:
        """Raise unless the warehouse exists and the given tables were loaded, even if empty."""
        if not self.version:
            raise FileNotFoundError(f"no warehouse at {self.root}")
        for name in names:
            layout = self._layouts[name]
            if not (
                layout.has_rows or layout.revised or f"copied/{name}" in self.marks
            ):
                raise FileNotFoundError(
                    f"the warehouse at {self.root} has no table {name}"
                )

    def id_range(self, name: str) -> tuple[int, ...]:
        """Return the min and max id from statistics. Scan only if a delete may affect a bound."""
        layout = self._layouts[name]
        parts = layout.parts + layout.changes
        ids = [
            bound
            for part in parts
            for bound in (part.low, part.high)
            if bound is not None
        ]
        if layout.base:
            ids += stored_id_range(self.spark, layout.base)
        bounds = (min(ids), max(ids)) if ids else ()
        if any(
            part.removals and (part.low in bounds or part.high in bounds)
            for part in parts
        ):
            return super().id_range(name)
        return bounds

    def near(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a table, pruning pages or buckets if it is hashed on the columns of ``keys``."""
        layout = self._layouts[name]
        parts = layout.parts + layout.changes
        num_pages = _row_count(parts) // PAGE_ROWS
        if num_pages <= 1 or sorted(layout.shape.by_hash) != sorted(keys.columns):
            return self[name]
        hashes_df = keys.selectExpr(f"{layout.shape.key_hash} AS hash")
        max_keys = min(num_pages, MAX_LOOKUP_KEYS)
        hashes = [row.hash for row in hashes_df.take(max_keys + 1)]
        if len(hashes) <= max_keys:
            return self._read(layout, KeyProbe(hashes))
        bucket_counts = {part.buckets for part in parts}
        if max(bucket_counts) * _KEYS_TO_HIT_A_BUCKET < MAX_LOOKUP_KEYS:
            return self[name]
        # Collect at most one row per table bucket, regardless of the number of keys.
        buckets = exprs(*(bucket_of("hash", count) for count in bucket_counts))
        samples = hashes_df.groupBy(*buckets).agg(F.min("hash").alias("hash")).collect()
        return self._read(
            layout, KeyProbe([row.hash for row in samples], complete=False)
        )

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, prefiltering large tables to reduce the shuffle."""
        layout = self._layouts[name]
        join_keys = keys.columns
        if _row_count(layout.parts + layout.changes) < BITMAP_FILTER_MIN_ROWS:
            return super().lookup(name, keys)
        typed_keys = keys.select(
            *(F.col(col).cast(layout.shape.columns[col]) for col in join_keys)
        )
        candidates_df = BitmapFilter(typed_keys, join_keys).passed(
            self.near(name, keys)
        )
        return lookup_join(candidates_df, keys.distinct(), join_keys, "inner")

    def find(self, name: str, **key: object) -> DataFrame:
        """Return the rows for one value of the table's hash key, without starting a Spark job."""
        layout = self._layouts[name]
        hashes = (
            single_row_df(self.spark, **key).selectExpr(layout.shape.key_hash).first()
        )
        df = self._read(layout, KeyProbe(hashes))
        for column, value in key.items():
            df = df.where(F.col(column) == value)
        return df

    def not_in(self, name: str, df: DataFrame, id_col: str) -> DataFrame:
        """Anti-join ``df`` to a table on ``id_col``. Keep all rows if the table is missing."""
        if not self.has_rows(name):
            return df
        existing_df = KeyRanges(df, id_col).nearby(self[name], id_col)
        return df.join(existing_df.select(id_col), id_col, "left_anti")

    def appended_since(self, name: str, version: int) -> DataFrame:
        """Return the rows appended to a table after ``version``."""
        layout = self._layouts[name]
        folders = (
            f"{name}/{ADDED_PREFIX}{v + 1}" for v in range(version, layout.appended)
        )
        existing = filter(Folder(self.spark, self.root).has, folders)
        return layout.shape.scan(
            self.spark, [f"{self.root}/{folder}" for folder in existing]
        )

    def revised_since(self, name: str, version: int) -> bool:
        """Return whether a table had an upsert or overwrite after ``version``."""
        return self.has_table(name) and self._layouts[name].revised > version

    def changed_since(self, name: str, version: int) -> bool:
        """Return whether a table had an upsert, overwrite or append after ``version``."""
        return (
            self.revised_since(name, version) or self._layouts[name].appended > version
        )

    def shape(self, name: str) -> Shape:
        """Return a table's schema and file layout."""
        return self._layouts[name].shape

    def plain_folders(self, name: str) -> list[str] | None:
        """List the data directories in ``<root>/<name>``, or None if a plain scan is not enough."""
        layout = self._layouts[name]
        if layout.base or layout.changes or layout.summed:
            return None
        return [part.folder.removeprefix(f"{name}/") for part in layout.parts]

    def _scan(
        self, shape: Shape, parts: Sequence[Part], probe: KeyProbe | None = None
    ) -> DataFrame:
        if probe is None:
            return shape.scan(
                self.spark, [f"{self.root}/{part.folder}" for part in parts]
            )
        return shape.scan_hashes(self.spark, self.root, parts, probe)

    def _linked(self, layout: _Layout) -> DataFrame:
        return Shape(layout.shape.columns).scan(self.spark, [layout.base])

    def _read(self, layout: _Layout, probe: KeyProbe | None = None) -> DataFrame:
        shape = layout.shape
        dfs = [self._linked(layout)] if layout.base else []
        if layout.parts or not dfs:
            dfs.append(self._scan(shape, layout.parts, probe))
        df = union_all(dfs)
        if layout.summed:
            sums = (
                f"sum({name}) AS {name}"
                for name in shape.columns
                if name not in layout.key
            )
            return df.groupBy(*layout.key).agg(*exprs(*sums))
        if not layout.changes:
            return df
        change_sets = [
            self._scan(shape.of_changes, [part], probe) for part in layout.changes
        ]
        changes_df = _get_latest_changes(change_sets, layout.key)
        if probe is None and (changed_ids := _pack_changed_ids(layout, change_sets)):
            unchanged_df = changed_ids.others(df, layout.key[0])
        else:
            unchanged_df = df.join(changes_df, list(layout.key), "left_anti")
        return (
            changes_df.where("NOT _removed").drop("_removed").unionByName(unchanged_df)
        )


def _pack_changed_ids(
    layout: _Layout, change_sets: Sequence[DataFrame]
) -> KeySet | None:
    """Pack the keys of large change sets into a bitmap, if they are ids and it can be broadcast."""
    parts = layout.changes
    first_col = next(iter(layout.shape.columns))
    has_ids = list(layout.key) == [first_col] and all(
        part.low is not None for part in parts
    )
    if not has_ids or _row_count(parts) < MIN_KEYS_TO_PACK:
        return None
    word_span = (
        max(part.high >> 6 for part in parts) - min(part.low >> 6 for part in parts) + 1
    )
    size_bytes = min(word_span, _row_count(parts)) * WORD_BYTES
    ids = KeySet(to_bitmap_words(union_all(change_sets).select(first_col)), size_bytes)
    return ids if ids.is_small else None


def _get_latest_changes(
    change_sets: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Deduplicate changes by key, keeping the row from the most recent change set."""
    if len(change_sets) == 1:
        return change_sets[0]
    changes_df = union_all(
        df.selectExpr("*", f"{i} AS _set") for i, df in enumerate(change_sets)
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY _set DESC) AS _age"
    )
    return changes_df.selectExpr("*", rank_expr).where("_age = 1").drop("_set", "_age")


def _row_count(parts: Iterable[Part]) -> int:
    return sum(part.rows for part in parts)


class Transaction(Snapshot):
    """A snapshot that stages writes for the next version, at most one per table."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        super().__init__(spark, root, manifest)
        self._writes: dict[str, Callable[[], _Layout]] = {}
        self._moves: dict[str, str] = {}

    def create(self, name: str, schema: str, by_hash: Sequence[str] = ()) -> None:
        """Create an empty table if it does not exist.

        ``by_hash`` lists the lookup key columns that its rows are hashed on.
        """
        if not self.has_table(name):
            types = {
                col.name: col.dataType.simpleString()
                for col in StructType.fromDDL(schema)
            }
            self._layouts[name] = _Layout(Shape(types, by_hash=by_hash))

    def link(self, name: str, path: str) -> None:
        """Point a stored table at the external Parquet table in ``path``, without copying it.

        The external table is never written to, and must not change while the warehouse is in use.
        """
        self._plan(name, lambda: replace(self._emptied(self._layouts[name]), base=path))

    def clear(self, name: str) -> None:
        """Truncate a table if it has any rows."""
        if self.has_rows(name):
            self._plan(name, lambda: self._emptied(self._layouts[name]))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` without modifying existing rows."""
        self._plan(name, lambda: self._append(name, self._layout_for(name, df), df))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        layout = self._emptied(self._layout_for(name, df))
        self._plan(name, lambda: self._add_part(name, layout, df))

    def increment(self, name: str, deltas_df: DataFrame, key: Sequence[str]) -> None:
        """Upsert by adding ``deltas_df`` to the totals for each key, without reading the table."""
        layout = replace(self._layout_for(name, deltas_df), key=key, summed=True)
        self._plan(name, lambda: self._add_part(name, layout, deltas_df))

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], keep: str = "true"
    ) -> None:
        """Insert or update rows by ``key``, which must be unique in ``df``.

        A row that fails the SQL predicate ``keep`` deletes its key instead. Both updates and
        deletes must match the existing row in the table's partitioning and clustering columns.
        """
        layout = replace(self._layout_for(name, df), key=key)

        def write() -> _Layout:
            if layout.has_rows:
                changes = df.selectExpr(
                    *layout.shape.columns, f"({keep}) IS NOT TRUE _removed"
                )
                new_layout = self._add_changes(name, layout, changes)
            else:
                new_layout = self._add_part(name, layout, df.where(keep))
            return (
                layout
                if new_layout == layout
                else replace(new_layout, revised=self.version + 1)
            )

        self._plan(name, write)

    def _layout_for(self, name: str, df: DataFrame) -> _Layout:
        return self._layouts.get(name) or _Layout(Shape(dict(df.dtypes)))

    def _emptied(self, layout: _Layout) -> _Layout:
        return _Layout(layout.shape, revised=self.version + 1)

    def _plan(self, name: str, write: Callable[[], _Layout]) -> None:
        if name in self._writes:
            raise ValueError(f"this transaction already changes {name}")
        self._writes[name] = write

    def _write(self, name: str, shape: Shape, df: DataFrame) -> list[Part]:
        return shape.write(df, self.root, f"{name}/{self.version + 1}-")

    def _append(self, name: str, layout: _Layout, df: DataFrame) -> _Layout:
        new_parts = self._write(name, layout.shape, df)
        if not new_parts:
            return layout
        (staged_part,) = new_parts
        self._moves[staged_part.folder] = folder = (
            f"{name}/{ADDED_PREFIX}{self.version + 1}"
        )
        layout = replace(layout, appended=self.version + 1)
        if layout.changes:
            # Write a change set so these rows apply after any earlier deletes of their keys.
            changes = self._scan(layout.shape, new_parts).selectExpr(
                "*", "false AS _removed"
            )
            return self._add_changes(name, layout, changes)
        appended_part = staged_part._replace(folder=folder)
        return replace(layout, parts=[*self._few_parts(name, layout), appended_part])

    def _add_part(self, name: str, layout: _Layout, df: DataFrame) -> _Layout:
        new_parts = self._write(name, layout.shape, df)
        return replace(layout, parts=self._few_parts(name, layout) + new_parts)

    def _few_parts(self, name: str, layout: _Layout) -> list[Part]:
        """Return the table's parts, compacting the smaller half once ``MAX_PARTS`` is reached."""
        if len(layout.parts) < MAX_PARTS:
            return layout.parts
        small_parts = sorted(layout.parts, key=lambda part: part.rows)[
            : len(layout.parts) // 2
        ]
        compacted_df = self._read(
            replace(layout, parts=small_parts, changes=[], base=None)
        )
        large_parts = [part for part in layout.parts if part not in small_parts]
        return large_parts + self._write(name, layout.shape, compacted_df)

    def _add_changes(self, name: str, layout: _Layout, changes: DataFrame) -> _Layout:
        """Write a change set. Rewrite the full table only once the changes have outgrown it."""
        shape = layout.shape.of_changes
        parts = layout.changes + self._write(name, shape, changes)
        if len(parts) <= MAX_CHANGE_SETS:
            return replace(layout, changes=parts)
        # Compact a change set only with later ones of similar size, so small upserts stay cheap.
        start = len(parts) - 2
        while start and parts[start - 1].rows <= 2 * _row_count(parts[start:]):
            start -= 1
        compacted_df = _get_latest_changes(
            [self._scan(shape, [part]) for part in parts[start:]], layout.key
        )
        layout = replace(
            layout, changes=parts[:start] + self._write(name, shape, compacted_df)
        )
        base_row_count = self._linked(layout).count() if layout.base else 0
        if _row_count(layout.changes) < base_row_count + _row_count(layout.parts):
            return layout
        empty_layout = replace(layout, parts=[], changes=[], base=None)
        return self._add_part(name, empty_layout, self._read(layout))

    def write_tables(self) -> dict:
        """Run the staged writes and return the manifest that commits them once published."""
        updated = dict(
            zip(self._writes, run_concurrently(self.spark, self._writes.values()))
        )
        tables = {
            name: asdict(layout) for name, layout in (self._layouts | updated).items()
        }
        return {
            "version": self.version + 1,
            "marks": self.marks,
            "tables": tables,
            "moves": self._moves,
        }


class Warehouse:
    """Versioned tables under a root directory, which need not exist yet.

    A new warehouse partitions its badge log by day if ``by_day`` is set, and sorts the files of
    its stored tables by id if ``by_id`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        known_version: int = 0,
        by_day: bool = True,
        by_id: bool = True,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._folder = Folder(spark, self.root)
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._known_version = known_version
        self._by_day = by_day
        self._by_id = by_id

    def _first_manifest(self) -> dict:
        tables = {}
        for name, spec in STORED_TABLES.items():
            columns = {column.name: column.spark_type for column in spec.fields}
            shape = Shape(
                columns,
                spec.by_day if self._by_day else None,
                spec.by_hash,
                self._by_id,
            )
            tables[name] = asdict(_Layout(shape))
        return {"version": 0, "marks": {}, "tables": tables}

    def _manifest(self, version: int) -> dict:
        if not version:
            return self._first_manifest()
        return json.loads(self._manifests.read_text(_manifest_name(version)))

    def _latest_manifest(self) -> dict:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids listing."""
        version, step = self._known_version, 1
        while step:
            if self._manifests.has(_manifest_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        manifest = self._manifest(version)
        if version != self._known_version:
            self._finish_commit(manifest)
        return manifest

    def _finish_commit(self, manifest: dict) -> None:
        """Move staged appends into place. If the writer fails first, the next reader does it."""
        for staging_dir, target_dir in manifest.get("moves", {}).items():
            if self._folder.has(staging_dir):
                with suppress(FileExistsError):
                    self._folder.rename(staging_dir, target_dir)
        self._known_version = manifest["version"]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest), isolated from later commits."""
        manifest = (
            self._latest_manifest() if version is None else self._manifest(version)
        )
        return Snapshot(self.spark, self.root, manifest)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit the changes made in the ``with`` block, unless it raises."""
        transaction = Transaction(self.spark, self.root, self._latest_manifest())
        yield transaction
        manifest = transaction.write_tables()
        self._manifests.publish_text(
            _manifest_name(manifest["version"]), json.dumps(manifest)
        )
        self._finish_commit(manifest)

    def copy_from(
        self, source: Tables, names: Iterable[str] = tuple(STORED_TABLES)
    ) -> None:
        """Copy tables from ``source``. Skip those already copied, preserving later changes."""
        marks = self.snapshot().marks
        missing = [name for name in names if f"copied/{name}" not in marks]
        if missing:
            with self.transaction() as transaction:
                for name in missing:
                    transaction.append(name, source[name])
                    transaction.marks[f"copied/{name}"] = 1

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by older versions or by jobs that never committed.

        They are safe to delete once no writer and no reader of an older version is running, and
        all downstream streams, calls and nightly runs have caught up.
        """
        tables = self._latest_manifest()["tables"]
        used = {
            part[0]
            for table in tables.values()
            for part in table["parts"] + table["changes"]
        }
        return [
            f"{self.root}/{name}/{child}"
            for name in tables
            for child in Folder(self.spark, f"{self.root}/{name}").names()
            if f"{name}/{child}" not in used
        ]


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def open_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """Open the warehouse at ``root``, or a temporary one in the cluster's shared directory.

    A temporary warehouse serves a single job, so partitioning the badge log by day and sorting
    every table are not worth the cost.
    """
    folder = root or output_folder(spark, "warehouse")
    is_persistent = bool(root)
    return Warehouse(spark, folder, by_day=is_persistent, by_id=is_persistent)
