"""Record single events at a cost that is independent of the history size.

Each call runs its key lookups concurrently and writes only the rows it produces. The rules are the
same as for a batch of calls. The first call builds the warehouse's lookup tables, unless
``keep_lookups`` has already been run.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Row
from pyspark.sql import functions as F

from peerlake.changes import lookups
from peerlake.changes.calls import CALL_RESULTS, REJECTED_CALLS, create_call_logs
from peerlake.changes.points import get_first_ledger_row, upsert_single_transfer
from peerlake.functions.events import time_of_day
from peerlake.functions.sql import single_row_df
from peerlake.runtime.concurrent import run_concurrently
from peerlake.schema import SECONDS_PER_DAY, STAGE_STATES, TimeOfDay
from peerlake.sources.warehouse import Transaction, Warehouse


class _ReviewCall(NamedTuple):
    """A row of ``review_calls`` without its ``seq``."""

    stage: str
    checked_peer: str | None
    checking_peer: str | None
    task: str | None
    state: str | None
    call_date: date
    time_s: int | None

    @property
    def attempt(self) -> dict[str, str | None]:
        return {"checked_peer": self.checked_peer, "task": self.task}

    @property
    def is_well_formed(self) -> bool:
        is_valid_event = self.state in STAGE_STATES and self.time_s in range(
            SECONDS_PER_DAY
        )
        return is_valid_event and None not in self.attempt.values()


class _CallResult(NamedTuple):
    result: str
    check_id: int | None = None
    new_id: int | None = None


def record_review_event(
    warehouse: Warehouse,
    checked_peer: str,
    checking_peer: str,
    task: str,
    state: str,
    time: str | TimeOfDay,
    day: date | None = None,
) -> Row:
    """Record one review event at ``time`` (e.g. ``17:50``) on ``day``, which defaults to today.

    The check, event and point transfer are committed atomically. Returns the call's
    ``call_results`` row, whose ``new_id`` is null if the event was rejected.
    """
    call = _ReviewCall(
        "p2p", checked_peer, checking_peer, task, state, *_resolve_event_time(time, day)
    )
    with lookups.call_transaction(warehouse, required=True) as transaction:
        return _log_call_result(
            transaction, call, _apply_review_call(transaction, call)
        )


def record_autograder_event(
    warehouse: Warehouse,
    checked_peer: str,
    task: str,
    state: str,
    time: str | TimeOfDay,
    day: date | None = None,
) -> Row:
    """Record one autograder event, and return its result as ``record_review_event`` does."""
    call = _ReviewCall(
        "autograder", checked_peer, None, task, state, *_resolve_event_time(time, day)
    )
    with lookups.call_transaction(warehouse, required=True) as transaction:
        return _log_call_result(
            transaction, call, _apply_autograder_call(transaction, call)
        )


def _resolve_event_time(time: str | TimeOfDay, day: date | None) -> tuple[date, int]:
    return day or date.today(), time_of_day(time) if isinstance(time, str) else time


def _apply_review_call(transaction: Transaction, call: _ReviewCall) -> _CallResult:
    if not call.is_well_formed or call.checking_peer in (None, call.checked_peer):
        return _CallResult("invalid")
    open_reviews = transaction.find(lookups.OPEN_REVIEWS, **call.attempt)
    lookup_dfs = [
        open_reviews.where(F.col("checking_peer") == call.checking_peer).orderBy(
            F.desc("check_id")
        ),
        transaction.find("peers", nickname=call.checked_peer),
        transaction.find("peers", nickname=call.checking_peer),
        transaction.tasks.where(F.col("title") == call.task),
    ]
    review, *referenced_rows = run_concurrently(
        transaction.spark, [df.first for df in lookup_dfs]
    )
    if not all(referenced_rows):
        return _CallResult("invalid")
    if call.state == "Start":
        return (
            _CallResult("already_open") if review else _open_review(transaction, call)
        )
    return (
        _close_review(transaction, call, review)
        if review
        else _CallResult("nothing_open")
    )


def _open_review(transaction: Transaction, call: _ReviewCall) -> _CallResult:
    spark = transaction.spark
    check_id = transaction.last_id("checks") + 1
    pair = {"checking_peer": call.checking_peer, "checked_peer": call.checked_peer}
    claimed_ids = transaction.find(lookups.CLAIMED_CHECK_IDS, check_id=check_id)
    claimed_row, ledger_row = run_concurrently(
        spark, [claimed_ids.first, lambda: get_first_ledger_row(transaction, **pair)]
    )
    review = single_row_df(
        spark, **pair, task=call.task, check_id=check_id, check_date=call.call_date
    )
    transaction.append(
        "checks", review.selectExpr("*", "check_id AS id", "checked_peer AS peer")
    )
    event_id = _append_event(transaction, call, check_id)
    upsert_single_transfer(transaction, event_id, ledger_row, **pair)
    # If stored events reference this id, the check may have a verdict. The next refresh handles it.
    if not claimed_row:
        lookups.note_reviews(transaction, review, are_open="true")
        lookups.mark_current(transaction)
    return _CallResult("opened", check_id, event_id)


def _close_review(
    transaction: Transaction, call: _ReviewCall, review: Row
) -> _CallResult:
    event_id = _append_event(transaction, call, review.check_id)
    # The verdict also closes any reviews that other peers started on this check.
    open_reviews = transaction.find(lookups.OPEN_REVIEWS, **call.attempt)
    closed_reviews = open_reviews.where(F.col("check_id") == review.check_id)
    lookups.note_reviews(transaction, closed_reviews, are_open="false")
    if call.state == "Success":
        new_pass = single_row_df(
            transaction.spark, **review.asDict(), time_s=call.time_s, id=event_id
        )
        existing_passes = transaction.find(lookups.LATEST_PASSES, **call.attempt)
        lookups.note_passes(transaction, new_pass, existing_passes)
    lookups.mark_current(transaction)
    return _CallResult("closed", review.check_id, event_id)


def _apply_autograder_call(transaction: Transaction, call: _ReviewCall) -> _CallResult:
    if not call.is_well_formed:
        return _CallResult("invalid")
    latest_pass = transaction.find(lookups.LATEST_PASSES, **call.attempt).first()
    if not latest_pass:
        return _CallResult("no_successful_review")
    return _CallResult(
        "added",
        latest_pass.check_id,
        _append_event(transaction, call, latest_pass.check_id),
    )


def _append_event(transaction: Transaction, call: _ReviewCall, check_id: int) -> int:
    event_id = transaction.last_id(call.stage) + 1
    event_df = single_row_df(
        transaction.spark, id=event_id, check_id=check_id, **call._asdict()
    )
    transaction.append(call.stage, event_df)
    return event_id


def _log_call_result(
    transaction: Transaction, call: _ReviewCall, outcome: _CallResult
) -> Row:
    """Log the result. ``seq`` counts down from -1 to avoid collisions with batch calls."""
    create_call_logs(transaction)
    seq = min([0, *transaction.id_range(CALL_RESULTS)]) - 1
    result_df = single_row_df(
        transaction.spark, seq=seq, **call._asdict(), **outcome._asdict()
    )
    transaction.append(CALL_RESULTS, result_df)
    if outcome.new_id is None:
        transaction.append(
            REJECTED_CALLS, result_df.withColumnRenamed("result", "reason")
        )
    return Row(seq=seq, stage=call.stage, **outcome._asdict())
