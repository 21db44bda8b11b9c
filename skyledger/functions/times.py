"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``unix_micros`` convert NTZ values through the session time zone, which shifts
readings that fall in a daylight-saving gap. The expressions here avoid that conversion.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO 8601 down to the minute, then optional seconds, fraction and zone. Group 1 omits the zone.
TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)"
    r"(?:Z|[+-]\d\d:\d\d)?\z"
)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def timestamp_literal(text: str) -> Column:
    """Create an NTZ timestamp literal from a string such as ``2024-04-01 00:00``."""
    return F.lit(text).cast("timestamp_ntz")


def to_utc_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to an NTZ timestamp in UTC."""
    return _epoch() + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(instant)


def utc_now() -> Column:
    """Return the query start time as an NTZ timestamp in UTC."""
    return to_utc_ntz(F.current_timestamp())


def parse_timestamp(text: Column) -> Column:
    """Parse ``text`` as an NTZ timestamp, dropping any zone offset. Return null if invalid."""
    return F.regexp_extract(text, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def hours_interval(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr("INTERVAL 1 HOUR") * count


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.unix_date(date_of(timestamp)).cast("long") * 24 + F.hour(timestamp)


def from_epoch_hour(hour: ColumnOrName) -> Column:
    """Convert an ``epoch_hour`` value to the timestamp at the start of that hour."""
    return _epoch() + hours_interval(as_column(hour))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return from_epoch_hour(epoch_hour(timestamp))


def hourly_sequence(start: Column, end: Column) -> Column:
    """Return an array of hourly timestamps from ``start`` to ``end``, inclusive."""
    return F.sequence(start, end, hours_interval(1))


def micros_of_day(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since midnight."""
    since_midnight = as_column(timestamp) - date_of(timestamp).cast("timestamp_ntz")
    return (since_midnight * MICROS_PER_SECOND).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return F.unix_date(date_of(timestamp)).cast(
        "long"
    ) * MICROS_PER_DAY + micros_of_day(timestamp)


def cyclical_hour_features(timestamp: ColumnOrName) -> dict[str, Column]:
    """Encode the hour of day as ``hour_sin`` and ``hour_cos``, so 23:00 is adjacent to midnight."""
    angle = F.hour(timestamp) * math.tau / 24
    return {"hour_sin": F.sin(angle), "hour_cos": F.cos(angle)}
