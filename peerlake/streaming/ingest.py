"""Streaming ingestion of checks from CSV files in the landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerlake.loading.loaders import QUARANTINE
from peerlake.loading.screening import LINE, Screening, stage_lines
from peerlake.operators.combine import lookup_join
from peerlake.operators.narrowing import KeyRanges
from peerlake.runtime.scratch import materialize
from peerlake.schema import STORED_TABLES
from peerlake.sources.csv_lines import IS_DATA_LINE, is_file_of, table_rows
from peerlake.sources.landing import Landing
from peerlake.sources.tables import Tables
from peerlake.sources.warehouse import Transaction
from peerlake.streaming.runner import Sink
from peerlake.streaming.sources import FILE_SOURCE_OPTIONS

NEW_CHECKS = "new_checks"

_CHECKS = STORED_TABLES["checks"]

# Source lineage of each check, used to resolve duplicate ids in later batches.
_LINEAGE_SCHEMA = (
    "line_id bigint, delivery_id bigint, table_name string, path string, line_no bigint, "
    "line_text string, wave bigint"
)


def stream_csv_ingest(
    sink: Sink, tables: Tables, landing: Landing, sep: str = ";"
) -> StreamingQuery:
    """Ingest valid lines of all ``checks.csv`` files into the sink's ``checks``, one per id.

    A line is valid if it is parseable and complete, its peer and task exist, and its id is new.
    Deduplication keeps the earliest valid line per id, even if it is read in a later batch. All
    other lines are quarantined, and ``new_checks`` records the source line of each check.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        staged_df = stage_lines(landing.number_lines(batch_df), [_CHECKS], sep)
        id_ranges = KeyRanges(table_rows(staged_df, _CHECKS), "id")
        snapshot = tables.latest()
        ingested_df = id_ranges.nearby(transaction[NEW_CHECKS], "id")
        # Checks ingested by this stream are deduplicated below, so they do not count as existing.
        checks = id_ranges.nearby(snapshot.checks, "id").join(
            ingested_df, "id", "left_anti"
        )
        nicknames = (
            table_rows(staged_df, _CHECKS).selectExpr("peer AS nickname").distinct()
        )
        ref_tables = Tables.of(
            peers=snapshot.near("peers", nicknames), tasks=snapshot.tasks, checks=checks
        )
        validator = Screening(ref_tables, staged_df, [_CHECKS])
        errors_df = validator.against_stored().select("line_id", "reason")
        # Unpacked lines already carry their arrival order. Other files are numbered per batch.
        batch_seq = 0 if landing.is_unpacked else transaction.version
        lines = (
            staged_df.where(IS_DATA_LINE)
            .drop("reason")
            .join(errors_df, "line_id", "left")
        )
        validated_df = materialize(
            table_rows(
                lines, _CHECKS, *LINE, "line_text", f"{batch_seq}L AS wave", "reason"
            )
        )
        valid_df = validated_df.where("reason IS NULL").drop("reason")
        deduplicated_df, duplicates_df = _deduplicate_lines(valid_df, ingested_df)
        rejected_df = validated_df.where("reason IS NOT NULL").unionByName(
            duplicates_df.selectExpr("*", "'duplicate_key' AS reason")
        )
        if landing.is_unpacked:
            transaction.upsert("checks", deduplicated_df, ["id"])
        else:
            transaction.append("checks", deduplicated_df.where(f"wave = {batch_seq}"))
        transaction.upsert(NEW_CHECKS, deduplicated_df, ["id"])
        transaction.append(QUARANTINE, rejected_df.select(*LINE, "line_text", "reason"))

    files = landing.watch(is_file_of([_CHECKS]), **FILE_SOURCE_OPTIONS)
    return sink.start(
        files, process_batch, NEW_CHECKS, f"{_CHECKS.ddl}, {_LINEAGE_SCHEMA}"
    )


def _deduplicate_lines(
    df: DataFrame, ingested_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` plus ingested lines with the same ids into (earliest per id, duplicates)."""
    df = df.unionByName(ingested_df.join(df.select("id").distinct(), "id", "left_semi"))
    earliest_df = df.groupBy("id").agg(F.expr("min(struct(wave, line_id)) AS earliest"))
    joined_df = materialize(lookup_join(df, earliest_df, ["id"], "inner"))
    is_first = F.expr("struct(wave, line_id) = earliest")
    return joined_df.where(is_first).drop("earliest"), joined_df.where(~is_first).drop(
        "earliest"
    )
