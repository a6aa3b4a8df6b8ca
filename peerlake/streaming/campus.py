"""Streaming queries over badge swipes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from peerlake.derived.attendance import aggregate_swipes
from peerlake.functions.events import IS_ENTRY, IS_EXIT
from peerlake.functions.sql import exprs
from peerlake.schema import SECONDS_PER_DAY
from peerlake.sources.warehouse import Transaction
from peerlake.streaming.runner import MicroBatch, Sink

DAILY_ATTENDANCE = "daily_attendance"
CAMPUS_PRESENCE = "campus_presence"
CAMPUS_TRAFFIC = "campus_traffic"
COUNTED_SWIPES = "counted_swipes"

_WINDOW_S = 3600
_SLIDE_S = 900

_SWIPE_KEY = ["visit_date", "peer", "time_s", "state"]
_WINDOW_KEY = ["window_date", "window_start_s"]


def stream_daily_attendance(sink: Sink, swipes: DataFrame) -> StreamingQuery:
    """Maintain ``daily_attendance``. A late swipe updates the row for its visit date."""

    def process_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        transaction.upsert(DAILY_ATTENDANCE, updates_df, ["peer", "visit_date"])

    schema = "peer string, visit_date date, entries bigint, exits bigint, breaks bigint"
    return sink.start(aggregate_swipes(swipes), process_batch, DAILY_ATTENDANCE, schema)


def stream_campus_presence(sink: Sink, swipes: DataFrame) -> StreamingQuery:
    """Maintain ``campus_presence`` with each peer's latest swipe and whether it was an entry."""

    def process_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        transaction.upsert(CAMPUS_PRESENCE, updates_df, ["peer"])

    presence_df = (
        swipes.groupBy("peer")
        .agg(
            F.expr(f"max(struct(visit_date, time_s, id, {IS_ENTRY} AS inside)) AS last")
        )
        .selectExpr(
            "peer",
            "last.visit_date AS last_date",
            "last.time_s AS last_time_s",
            "last.inside",
        )
    )
    schema = "peer string, last_date date, last_time_s int, inside boolean"
    return sink.start(presence_df, process_batch, CAMPUS_PRESENCE, schema)


def stream_campus_traffic(sink: Sink, swipes: DataFrame) -> StreamingQuery:
    """Maintain ``campus_traffic``: entries and exits in one-hour windows sliding by 15 minutes.

    Swipes are deduplicated. Without a watermark, ``dropDuplicates`` would grow the state store
    without bound, so processed swipes go to a Parquet table instead. Each batch reads that table
    only for the dates in the batch.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch = MicroBatch(transaction.spark, batch_df.distinct(), "visit_date")
        new_swipes = batch.rows
        if transaction.has_rows(COUNTED_SWIPES):
            counted_swipes = batch.nearby(transaction[COUNTED_SWIPES], "visit_date")
            new_swipes = new_swipes.join(counted_swipes, _SWIPE_KEY, "left_anti")
        transaction.append(COUNTED_SWIPES, new_swipes)
        transaction.increment(CAMPUS_TRAFFIC, _count_by_window(new_swipes), _WINDOW_KEY)

    schema = "window_date date, window_start_s int, entries bigint, exits bigint"
    return sink.start(
        swipes.select(*_SWIPE_KEY),
        process_batch,
        CAMPUS_TRAFFIC,
        schema,
        [COUNTED_SWIPES],
    )


def _count_by_window(swipes: DataFrame) -> DataFrame:
    """Count entries and exits per window, indexed arithmetically as swipes have no time zone."""
    slots_per_day = SECONDS_PER_DAY // _SLIDE_S
    last_slot = f"unix_date(visit_date) * {slots_per_day}L + time_s div {_SLIDE_S}"
    first_slot = f"{last_slot} - {_WINDOW_S // _SLIDE_S - 1}"
    return (
        swipes.selectExpr(
            "state", f"explode(sequence({first_slot}, {last_slot})) AS slot"
        )
        .groupBy("slot")
        .agg(
            *exprs(f"count_if({IS_ENTRY}) AS entries", f"count_if({IS_EXIT}) AS exits")
        )
        .selectExpr(
            f"date_from_unix_date(int(floor(slot / {slots_per_day}))) AS window_date",
            f"int(pmod(slot, {slots_per_day}) * {_SLIDE_S}) AS window_start_s",
            "entries",
            "exits",
        )
    )
