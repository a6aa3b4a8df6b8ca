"""Exactly-once Structured Streaming sink backed by a warehouse."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerlake.operators.narrowing import KeyRanges
from peerlake.runtime.scratch import WorkingTable, scratch_scope
from peerlake.sources.warehouse import Snapshot, Transaction, Warehouse
from peerlake.streaming.sources import stream_from_snapshot, stream_table


class SourceRewrittenError(RuntimeError):
    """Rows that a stream already processed were updated or deleted, so its output is stale."""


class _SourceVersion(NamedTuple):
    """The starting snapshot of a stream and the source ``tables`` it reads."""

    snapshot: Snapshot
    tables: Sequence[str]

    def rewritten(self) -> list[str]:
        latest = self.snapshot.latest()
        return [
            name
            for name in self.tables
            if latest.revised_since(name, self.snapshot.version)
        ]

    def require_intact(self) -> None:
        if names := self.rewritten():
            raise SourceRewrittenError(
                f"{', '.join(names)} at {self.snapshot.root} was rewritten after this stream began;"
                " start it with rebuild=True to replace what it has kept"
            )


@dataclass(frozen=True)
class Sink:
    """The target warehouse of a stream. Concurrent streams each need their own.

    ``trigger`` holds the arguments of ``DataStreamWriter.trigger``. By default, a stream stops
    after processing all available data. If its source was rewritten (e.g. by a restore, repair or
    erasure), it fails unless ``rebuild`` is set, which truncates its output tables and restarts it.
    """

    warehouse: Warehouse
    trigger: Mapping[str, Any] = field(default_factory=lambda: {"availableNow": True})
    rebuild: bool = False
    _origins: dict[str, _SourceVersion] = field(
        default_factory=dict, init=False, repr=False
    )

    def follow(self, data_dir: str, *tables: str, into: str) -> list[DataFrame]:
        """Stream ``tables`` from a data directory or warehouse as sources for table ``into``.

        A new stream starts from the warehouse's latest version. A resumed stream reuses its
        original starting version, even if the source files have since been compacted.
        """
        source = Warehouse(self.warehouse.spark, data_dir)
        latest = source.snapshot()
        version_key = f"origin/{into}"
        if not latest.version:
            return [stream_table(source.spark, data_dir, name) for name in tables]

        marks = self.warehouse.snapshot().marks
        origin = _SourceVersion(
            source.snapshot(marks[version_key]) if version_key in marks else latest,
            tables,
        )
        needs_rebuild = self.rebuild and origin.rewritten()
        if needs_rebuild or version_key not in marks:
            origin = _SourceVersion(latest, tables)
            with self.warehouse.transaction() as transaction:
                transaction.marks[version_key] = latest.version
                if needs_rebuild:
                    transaction.marks[f"rebuilds/{into}"] = (
                        marks.get(f"rebuilds/{into}", 0) + 1
                    )
                    transaction.marks.pop(f"stream/{into}", None)
        origin.require_intact()
        self._origins[into] = origin
        staging_dir = f"{self.warehouse.root}/_origins/{into}-{origin.snapshot.version}"
        return [
            stream_from_snapshot(origin.snapshot, name, f"{staging_dir}/{name}")
            for name in tables
        ]

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], None],
        name: str,
        schema: str,
        extra_tables: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start or resume the query that writes table ``name``, with one commit per micro-batch.

        Each commit records the batch ID, so replaying a batch after a restart is idempotent.
        The table is created empty up front and can be read before the first batch.
        """
        batch_id_key = f"stream/{name}"
        marks = self.warehouse.snapshot().marks
        rebuild_count = marks.get(f"rebuilds/{name}")
        if batch_id_key not in marks:
            with self.warehouse.transaction() as init_transaction:
                init_transaction.create(name, schema)
                init_transaction.marks[batch_id_key] = -1
                for stale_table in [name, *extra_tables] if rebuild_count else []:
                    init_transaction.clear(stale_table)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= self.warehouse.snapshot().marks[batch_id_key]:
                # Spark only rebuilds its state store if the replayed batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            if name in self._origins:
                self._origins[name].require_intact()
            with scratch_scope(), self.warehouse.transaction() as transaction:
                process_batch(transaction, batch_df)
                transaction.marks[batch_id_key] = batch_id

        checkpoint = f"{name}-{rebuild_count}" if rebuild_count else name
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/_streams/{checkpoint}"
            )
            .trigger(**self.trigger)
            .start()
        )


class MicroBatch(KeyRanges):
    """A micro-batch materialized as ``rows``, with the key ranges of one column.

    New events mostly refer to recent checks and dates. Pruning a large table to the matching key
    ranges keeps the processing cost proportional to the batch size.
    """

    def __init__(self, spark: SparkSession, batch_df: DataFrame, key_column: str):
        table = WorkingTable(spark)
        table.write(batch_df)
        self.rows = table.rows
        super().__init__(self.rows, key_column)
