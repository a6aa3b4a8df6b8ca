"""Event predicates and time helpers for the review, autograder and badge logs."""

from datetime import time

from peerlake.schema import ENTRY, EXIT, SECONDS_PER_DAY, TimeOfDay

IS_START = "state = 'Start'"
IS_SUCCESS = "state = 'Success'"
IS_FAILURE = "state = 'Failure'"
IS_VERDICT = "state IN ('Success', 'Failure')"

IS_ENTRY = f"state = {ENTRY}"
IS_EXIT = f"state = {EXIT}"


def elapsed_seconds(start: str, end: str) -> str:
    """Compute the seconds between two times of day; an earlier ``end`` falls on the next day."""
    return f"({end} - {start} + if({end} < {start}, {SECONDS_PER_DAY}, 0))"


def time_of_day(text: str) -> TimeOfDay:
    """Parse ``HH:mm``, ``HH:mm:ss`` or a number of seconds since midnight."""
    if text.isdigit():
        return TimeOfDay(int(text))
    parsed = time.fromisoformat(text)
    return TimeOfDay(3600 * parsed.hour + 60 * parsed.minute + parsed.second)
