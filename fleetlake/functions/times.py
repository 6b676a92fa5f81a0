"""Time buckets and time ranges.

All calculations use integer arithmetic on epoch microseconds. Results are exact, aligned to UTC
regardless of the session time zone, and also correct for timestamps before 1970.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from fleetlake.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def now() -> datetime:
    """Return the current UTC time. A job reads it once and passes it to each step as ``as_of``."""
    return datetime.now(timezone.utc)


def micros(length: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return length // MICROSECOND


def format_interval(length: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{micros(length)} microseconds"


def floor_timestamp(timestamp: datetime, width: timedelta) -> datetime:
    """Return the last bucket boundary at or before ``timestamp``."""
    return timestamp - (timestamp - EPOCH) % width


def ceil_timestamp(timestamp: datetime, width: timedelta) -> datetime:
    """Return the first bucket boundary at or after ``timestamp``."""
    return timestamp + (EPOCH - timestamp) % width


def _width_micros(width: timedelta) -> int:
    if width <= timedelta(0):
        raise ValueError(f"a bucket width must be positive, not {width}")
    return micros(width)


def time_bucket(width: timedelta, timestamp: Column | str) -> Column:
    """Return the start of the half-open bucket of ``width`` containing ``timestamp``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(_width_micros(width)))
    )


def bucket_number(width: timedelta, timestamp: Column | str) -> Column:
    """Return the index of the bucket containing ``timestamp``; bucket 0 starts at the epoch."""
    return floor_div(unix_micros(timestamp), _width_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(bucket_number(DAY, timestamp).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(bucket_number(HOUR, timestamp), lit(24)).cast("int")


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift ``timestamp`` by a fixed duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / micros(SECOND)


def is_within_duration(
    length: timedelta, start: Column | str, end: Column | str
) -> Column:
    """Check whether ``end`` is at most ``length`` after ``start``."""
    return micros_between(start, end) <= micros(length)


def since(column: str, as_of: datetime, lookback: timedelta) -> Column:
    """Check ``column > as_of - lookback``. There is no upper bound, so future timestamps match."""
    return col(column) > lit(as_of - lookback)


def in_closed_range(column: str, start: datetime, end: datetime) -> Column:
    """Check ``start <= column <= end``, the inclusive time range used by dashboards."""
    return col(column).between(lit(start), lit(end))


def in_half_open_range(
    column: str, start: datetime | None, end: datetime | None
) -> Column:
    """Check ``start <= column < end``, where ``None`` leaves a side unbounded."""
    start_condition = lit(True) if start is None else col(column) >= lit(start)
    return (
        start_condition if end is None else start_condition & (col(column) < lit(end))
    )
