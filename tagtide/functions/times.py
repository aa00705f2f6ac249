"""Parse and bucket the feed's timestamps, such as ``Tue Mar 05 08:15:00 +0530 2024``.

Each string yields a *UTC timestamp*, with its offset applied, and a *local timestamp*, as written.
The functions take column names, and none depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTE = 60
HOUR = 3600
DAY = 86400

# The feed's timestamp format. The weekday is ignored because the date determines it.
_TIMESTAMP_PATTERN = (
    r"\A[A-Za-z]{3} [A-Z][a-z]{2} \d\d? \d\d:\d\d:\d\d [+-]\d{4} \d{4}\z"
)
_FORMAT_AFTER_WEEKDAY = "MMM d HH:mm:ss Z yyyy"

# The names used in day labels.
_WEEKDAYS = (
    "'MONDAY', 'TUESDAY', 'WEDNESDAY', 'THURSDAY', 'FRIDAY', 'SATURDAY', 'SUNDAY'"
)
_MONTHS = (
    "'JANUARY', 'FEBRUARY', 'MARCH', 'APRIL', 'MAY', 'JUNE', "
    "'JULY', 'AUGUST', 'SEPTEMBER', 'OCTOBER', 'NOVEMBER', 'DECEMBER'"
)


def parse_timestamp(created_at: str) -> Column:
    """Parse a timestamp string, returning null if it is malformed or not a valid date and time."""
    return expr(
        f"CASE WHEN {created_at} RLIKE r'{_TIMESTAMP_PATTERN}' "
        f"THEN try_to_timestamp(substring({created_at}, 5), '{_FORMAT_AFTER_WEEKDAY}') END"
    )


def to_local_timestamp(created_at: str, ts: str) -> Column:
    """Derive the local timestamp from ``ts`` and the UTC offset, avoiding a second parse."""
    offset = f"try_cast(substring({created_at}, -10, 5) AS int)"
    seconds = f"unix_seconds({ts}) + ({offset} div 100) * {HOUR} + ({offset} % 100) * {MINUTE}"
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + CAST({seconds} AS INTERVAL SECOND)"
    )


def minute_of_day(local_ts: str) -> Column:
    """Return the minutes since midnight, 0 to 1439."""
    return expr(f"hour({local_ts}) * 60 + minute({local_ts})")


def day_label(local_ts: str) -> Column:
    """Weekday and month in capitals, such as ``THURSDAY FEBRUARY``."""
    return expr(
        f"concat(elt(weekday({local_ts}) + 1, {_WEEKDAYS}), ' ', elt(month({local_ts}), {_MONTHS}))"
    )


def to_time_slot(ts: str, slot_seconds: int) -> Column:
    """Return the index of the fixed-length slot containing ``ts``, counted from the Unix epoch."""
    return expr(f"floor(unix_seconds({ts}) / {slot_seconds:d})")


def slot_start(slot: str, slot_seconds: int) -> Column:
    """Return the start timestamp for a time slot index."""
    return expr(f"timestamp_seconds({slot} * {slot_seconds:d})")
