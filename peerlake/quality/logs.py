"""Find the individual log rows that violate the data model, so that they can be corrected."""

from pyspark.sql import DataFrame

from peerlake.derived.attendance import PEER_DAY_KEY, with_previous_swipe
from peerlake.functions.events import IS_ENTRY, IS_EXIT
from peerlake.functions.numbers import composite_sort_key
from peerlake.functions.sql import exprs, row_hash
from peerlake.operators.combine import lookup_join, union_all
from peerlake.operators.membership import KeySet
from peerlake.runtime.scratch import materialize
from peerlake.schema import STORED_TABLES
from peerlake.sources.tables import Tables

LOGS = ("p2p", "autograder", "xp", "time_tracking")


def repeated_events(tables: Tables) -> DataFrame:
    """Return ``(table_name, row_id, first_id)`` for each log row duplicating one with a lower id.

    These duplicates double-count a point transfer, an XP award or a swipe.
    """
    return union_all(find_duplicate_events(tables[name], name) for name in LOGS)


def find_duplicate_events(df: DataFrame, table_name: str) -> DataFrame:
    """Return the ``repeated_events`` of one log. Only events sharing a hash are compared in full."""
    event_cols = STORED_TABLES[table_name].columns[1:]
    hashed = df.selectExpr("*", f"{row_hash(event_cols)} AS event_hash")
    duplicate_hashes = KeySet.of(
        hashed.groupBy("event_hash").count().where("count > 1").drop("count")
    )
    candidates = materialize(
        duplicate_hashes.matching(hashed, "event_hash").select("id", *event_cols)
    )
    # Wrap the columns in a struct for null-safe equality.
    events = candidates.selectExpr("id", f"struct({', '.join(event_cols)}) AS event")
    duplicates = (
        events.groupBy("event")
        .agg(*exprs("min(id) AS first_id", "count(*) AS copies"))
        .where("copies > 1")
    )
    return (
        lookup_join(events, duplicates, ["event"], "inner")
        .where("id > first_id")
        .selectExpr(f"'{table_name}' AS table_name", "id AS row_id", "first_id")
    )


def unpaired_swipes(tables: Tables) -> DataFrame:
    """Return unpaired swipes, with ``missing`` indicating whether the entry or exit is absent."""
    swipes = with_previous_swipe(tables)
    # An entry while already inside means that the previous entry has no exit.
    out_of_sequence = swipes.where(f"({IS_ENTRY}) = (was_inside IS TRUE)").selectExpr(
        f"if({IS_EXIT}, id, previous_id) AS id",
        *PEER_DAY_KEY,
        f"if({IS_EXIT}, time_s, previous_s) AS time_s",
        f"if({IS_EXIT}, 'entry', 'exit') AS missing",
    )
    last_swipe_exprs = (
        f"max_by({name}, {composite_sort_key('time_s', 'id')}) AS {name}"
        for name in ("id", "state")
    )
    trailing_entries = (
        tables.time_tracking.groupBy(*PEER_DAY_KEY)
        .agg(*exprs(*last_swipe_exprs, "max(time_s) AS time_s"))
        .where(IS_ENTRY)
        .selectExpr("id", *PEER_DAY_KEY, "time_s", "'exit' AS missing")
    )
    return out_of_sequence.unionByName(trailing_entries)
