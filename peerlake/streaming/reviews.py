"""Streaming queries over review events, autograder events, calls and awards.

``tables`` holds the static side of the joins and is refreshed for every micro-batch. A check must
be stored before its events arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerlake.changes.awards import (
    REJECTED_AWARDS,
    REJECTED_AWARDS_SCHEMA,
    admit_awards,
)
from peerlake.changes.increments import of_checks
from peerlake.changes.reviews import calls_of_stage, screen_review_calls
from peerlake.derived.checks import aggregate_check_logs, checks_with_check_id
from peerlake.derived.ledger import PAIR_KEY, derive_point_transfers
from peerlake.derived.reviews import REVIEW_KEY, aggregate_reviews
from peerlake.functions.events import IS_START
from peerlake.functions.sql import exprs
from peerlake.operators.narrowing import KeyRanges
from peerlake.operators.ordered import latest, look_back
from peerlake.runtime.scratch import materialize
from peerlake.sources.tables import Tables
from peerlake.sources.warehouse import Transaction
from peerlake.streaming.runner import MicroBatch, Sink

POINT_TOTALS = "point_totals"
CHECK_OUTCOMES = "check_outcomes"
OVERDUE_REVIEWS = "overdue_reviews"
REVIEW_STATES = "review_states"
VALID_CALLS = "valid_calls"
DROPPED_CALLS = "dropped_calls"
CALL_SUMMARIES = "call_summaries"

# Calls are pre-aggregated per review in blocks of this many consecutive ``seq`` values.
SEQ_BLOCK = 4096


def stream_point_transfers(
    sink: Sink, tables: Tables, p2p: DataFrame
) -> StreamingQuery:
    """Maintain ``point_totals``: points transferred per pair of peers since the stream started."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch = MicroBatch(transaction.spark, batch_df, "check_id")
        transfers = derive_point_transfers(
            batch.rows, batch.nearby(tables.latest().checks, "id")
        )
        points = transfers.groupBy(*PAIR_KEY).agg(F.expr("count(*) AS points_amount"))
        transaction.increment(POINT_TOTALS, points, PAIR_KEY)

    schema = "checking_peer string, checked_peer string, points_amount bigint"
    return sink.start(p2p.where(IS_START), process_batch, POINT_TOTALS, schema)


def stream_validate_xp(sink: Sink, tables: Tables, awards: DataFrame) -> StreamingQuery:
    """Append valid awards to ``xp``, and invalid ones with a reason to ``rejected_xp``."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch = MicroBatch(transaction.spark, batch_df, "check_id")
        admit_awards(transaction, of_checks(tables.latest(), batch), batch.rows)

    return sink.start(
        awards, process_batch, REJECTED_AWARDS, REJECTED_AWARDS_SCHEMA, ["xp"]
    )


def _join_checks(tables: Tables, updates_df: DataFrame) -> DataFrame:
    """Join checks after the streaming aggregation, which reduces even a hot key to one row."""
    checks = checks_with_check_id(tables.latest())
    batch = MicroBatch(checks.sparkSession, updates_df, "check_id")
    return batch.rows.join(batch.nearby(checks, "check_id"), "check_id")


def stream_check_outcomes(
    sink: Sink, tables: Tables, p2p: DataFrame, autograder: DataFrame
) -> StreamingQuery:
    """Upsert each check's current outcome into ``check_outcomes`` as its events arrive."""

    def process_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        outcomes = _join_checks(tables, updates_df).select(
            "check_id", "peer", "task", "outcome"
        )
        transaction.upsert(CHECK_OUTCOMES, outcomes, ["check_id"])

    outcomes = aggregate_check_logs(p2p, autograder).select("check_id", "outcome")
    schema = "check_id bigint, peer string, task string, outcome string"
    return sink.start(outcomes, process_batch, CHECK_OUTCOMES, schema)


def stream_overdue_reviews(
    sink: Sink, tables: Tables, p2p: DataFrame, limit_s: int = 3600
) -> StreamingQuery:
    """Maintain ``overdue_reviews``: reviews that have no verdict or took longer than ``limit_s``.

    A row is deleted when a verdict given within the limit arrives, however late it is delivered.
    """
    review_cols = ("checking_peer", "start_time_s", "duration_s")
    is_overdue = f"duration_s IS NULL OR duration_s > {limit_s:d}"

    def process_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        started_df = _join_checks(tables, updates_df.where("start_time_s IS NOT NULL"))
        reviews_df = started_df.select("check_id", "check_date", *review_cols)
        transaction.upsert(OVERDUE_REVIEWS, reviews_df, ["check_id"], keep=is_overdue)

    schema = "check_id bigint, check_date date, checking_peer string, start_time_s int, duration_s int"
    return sink.start(
        aggregate_reviews(p2p).select("check_id", *review_cols),
        process_batch,
        OVERDUE_REVIEWS,
        schema,
    )


def stream_review_calls(sink: Sink, tables: Tables, calls: DataFrame) -> StreamingQuery:
    """Maintain ``review_states`` from the calls for each checked peer, task and checking peer.

    A late call can change the outcome of subsequent calls, so valid calls are persisted. Each batch
    recomputes only the ``seq`` blocks that it adds to, and merges their summaries with the stored
    summaries looked up for the same reviews. Invalid calls go to ``dropped_calls``.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch = MicroBatch(transaction.spark, calls_of_stage(batch_df, "p2p"), "seq")
        new_calls = batch.rows
        for name in (VALID_CALLS, DROPPED_CALLS):
            if transaction.has_rows(name):
                new_calls = new_calls.join(
                    batch.nearby(transaction[name], "seq"), "seq", "left_anti"
                )
        validated_df = materialize(screen_review_calls(tables.latest(), new_calls))
        block_expr = f"seq div {SEQ_BLOCK} AS block"
        valid_df = validated_df.where("valid").selectExpr(
            "seq", block_expr, *REVIEW_KEY, "state"
        )
        summaries = updates_df = materialize(
            _summarise_calls(_union_stored_calls(transaction, valid_df))
        )
        summary_key = [*REVIEW_KEY, "block"]
        transaction.create(
            CALL_SUMMARIES, updates_df.schema.toDDL(), by_hash=REVIEW_KEY
        )
        if transaction.has_rows(CALL_SUMMARIES):
            stored_df = transaction.lookup(
                CALL_SUMMARIES, updates_df.select(REVIEW_KEY).distinct()
            )
            summaries = materialize(
                updates_df.unionByName(
                    stored_df.join(updates_df, summary_key, "left_anti")
                )
            )
        transaction.append(VALID_CALLS, valid_df)
        transaction.append(DROPPED_CALLS, validated_df.where("NOT valid").drop("valid"))
        transaction.upsert(CALL_SUMMARIES, updates_df, summary_key)
        transaction.upsert(REVIEW_STATES, _compute_review_states(summaries), REVIEW_KEY)

    schema = (
        "checked_peer string, task string, checking_peer string, "
        "opened bigint, closed bigint, rejected bigint, open_seq bigint"
    )
    state_tables = [VALID_CALLS, DROPPED_CALLS, CALL_SUMMARIES]
    return sink.start(calls, process_batch, REVIEW_STATES, schema, state_tables)


def _union_stored_calls(transaction: Transaction, calls: DataFrame) -> DataFrame:
    """Union new ``calls`` with the stored calls for the same review and block."""
    if not transaction.has_rows(VALID_CALLS):
        return calls
    stored_df = KeyRanges(calls, "block").nearby(transaction[VALID_CALLS], "block")
    return calls.unionByName(stored_df.join(calls, ["block", *REVIEW_KEY], "left_semi"))


def _summarise_calls(calls: DataFrame) -> DataFrame:
    """Aggregate calls per review and block, assuming each block starts with no open review."""
    key_sql = ", ".join(REVIEW_KEY)
    was_open = (
        f"lag({IS_START}, 1, false) OVER (PARTITION BY {key_sql}, block ORDER BY seq)"
    )
    return (
        calls.selectExpr("*", f"{IS_START} AS starts", f"{was_open} AS was_open")
        .groupBy(*REVIEW_KEY, "block")
        .agg(
            *exprs(
                "count(*) AS calls",
                "count_if(starts AND NOT was_open) AS opened",
                "count_if(was_open AND NOT starts) AS closed",
                "max(if(starts AND NOT was_open, seq, NULL)) AS last_opened",
                "min_by(starts, seq) AS starts_first",
            )
        )
    )


def _compute_review_states(summaries: DataFrame) -> DataFrame:
    """Merge block summaries by review. A review left open affects only the next block's first call."""
    return (
        look_back(summaries, REVIEW_KEY, ["block"], was_open=latest("opened > closed"))
        .withColumn("opened", F.expr("opened - if(was_open AND starts_first, 1, 0)"))
        .withColumn(
            "closed", F.expr("closed + if(was_open AND NOT starts_first, 1, 0)")
        )
        .groupBy(*REVIEW_KEY)
        .agg(
            *exprs(
                *(f"sum({name}) AS {name}" for name in ("opened", "closed", "calls")),
                "max(if(opened > 0, last_opened, NULL)) AS last_opened",
            )
        )
        .selectExpr(
            *REVIEW_KEY,
            "opened",
            "closed",
            "calls - opened - closed AS rejected",
            "if(opened > closed, last_opened, NULL) AS open_seq",
        )
    )
