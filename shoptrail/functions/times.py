"""Strict date and timestamp parsing, and time arithmetic.

All functions are independent of the session time zone: wall-clock times are ``timestamp_ntz``
values interpreted as UTC, and bucketing uses integer offsets from the epoch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.numbers import floor_div

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# The only accepted formats are yyyy-MM-dd and yyyy-MM-dd HH:mm:ss, with year 0001 or later.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_day(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd`` as a date; null if invalid."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``; null if invalid."""
    return F.when(
        text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_seconds(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds."""
    return (time - _epoch()).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return _epoch() + seconds.cast("interval second")


def day_of_ms(epoch_ms: Column, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to the calendar date in ``zone``."""
    if zone == "UTC":
        return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))
    utc_timestamp = from_epoch_seconds(floor_div(epoch_ms, SECOND_MS))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp).cast("date")
