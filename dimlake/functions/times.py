"""Helpers for UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert these values through the session
time zone, which shifts them around DST transitions. These helpers avoid that by using interval
arithmetic.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimlake.functions.numbers import lenient_cast, integer_divide

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch millisecond bounds for the years 1 to 9999, after truncating toward zero to whole seconds.
_MIN_EPOCH_MS = -62_135_596_800_999
_MAX_EPOCH_MS = 253_402_300_799_999
_MAX_LONG = 2**63 - 1


def time_literal(value: date | datetime) -> Column:
    """Convert a UTC date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole seconds since the Unix epoch to a timestamp."""
    return time_literal(date(1970, 1, 1)) + seconds.cast("interval second")


def epoch_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(time_literal(date(1970, 1, 1)), time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def epoch_ms_to_time(text: Column) -> Column:
    """Parse an epoch millisecond string as a timestamp, truncated toward zero to whole seconds.

    Returns null if the string is not an integer or the timestamp is outside the years 1 to 9999.
    """
    # Spark would re-parse the string for each bounds comparison. Shifting the value to each end of
    # the 64-bit range and back parses it once, and overflows to null exactly when out of bounds.
    upper_shift = _MAX_LONG - _MAX_EPOCH_MS
    lower_shift = _MAX_LONG + 1 + _MIN_EPOCH_MS
    upper_checked_ms = (
        F.try_add(lenient_cast(text, "bigint"), F.lit(upper_shift)) - upper_shift
    )
    milliseconds = F.try_subtract(upper_checked_ms, F.lit(lower_shift)) + lower_shift
    return from_epoch_seconds(integer_divide(milliseconds, 1000))


def time_bucket_index(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from the epoch."""
    return F.floor(epoch_seconds(time) / bucket_seconds)


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return from_epoch_seconds(
        time_bucket_index(time, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def day_of(time: Column) -> Column:
    """Return the date of ``time``."""
    return time.cast("date")


def week_start(time: Column) -> Column:
    """Return the Monday of the week containing ``time``."""
    return F.trunc(day_of(time), "week")


def month_start(time: Column) -> Column:
    """Return the first day of the month containing ``time``."""
    return F.trunc(day_of(time), "month")


def calendar_parts(time: Column) -> dict[str, Column]:
    """Return hour, day of month, weekday (1 = Sunday), ISO week, month and calendar year by name."""
    return {
        "hour": F.hour(time),
        "day": F.dayofmonth(time),
        "weekday": F.dayofweek(time),
        "week": F.weekofyear(time),
        "month": F.month(time),
        "year": F.year(time),
    }
