"""Valid sensor ranges, alert thresholds and tie-breaking rules for readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    negative,
    pmod,
    rint,
    struct,
    unix_micros,
)

from fleetlake.functions.times import MINUTE, micros, is_within_duration

# Valid range of each sensor. Anything outside it is an error code or noise.
SENSOR_RANGES = {
    "speed_kph": (0.0, 120.0),
    "fuel_pct": (0.0, 100.0),
    "engine_temp": (70.0, 120.0),
}

LOW_FUEL_PCT = 15.0
FUEL_JUMP_PCT = 5.0
OVERHEAT_CELSIUS = 105.0
SPEEDING_KPH = 100.0
CLOCK_TOLERANCE = MINUTE

# Readings with the same vehicle and timestamp sort by these measures, ascending with nulls last.
TIE_BREAKERS = ("fuel_pct", "speed_kph", "engine_temp", "latitude", "longitude")

_MILLION, _BILLION = 10**6, 10**9


def plausible(measure: str) -> Column:
    """Check whether ``measure`` is within its sensor's valid range; null for null input."""
    return col(measure).between(*SENSOR_RANGES[measure])


def is_future_dated() -> Column:
    """Check whether event time is ahead of arrival time by more than the clock drift tolerance."""
    return ~is_within_duration(CLOCK_TOLERANCE, "received_at", "time")


def tie_breaker_sort_keys() -> list[Column]:
    """Return sort keys that order readings with the same timestamp deterministically."""
    return [asc_nulls_last(measure) for measure in TIE_BREAKERS]


def latest_reading_key(*measures: str) -> Column:
    """Build a struct that is greatest for the latest reading and, on ties, the lowest ``measures``.

    Its ``max`` selects a reading in a plain aggregation. Read values back with ``extract_measure``.
    """
    return struct("time", *(negative(measure).alias(measure) for measure in measures))


def extract_measure(reading_key: Column, measure: str) -> Column:
    """Extract the original value of ``measure`` from a ``latest_reading_key`` struct."""
    return negative(reading_key[measure]).alias(measure)


def first_last_in_minute(measure: str) -> tuple[Column, Column]:
    """Return aggregates for a minute's first and last plausible ``measure``, to six decimals.

    Ties resolve to the minimum and maximum value respectively. Time and value are packed into one
    number so that Spark uses a hash aggregate; aggregating structs would require sorting all rows.
    """
    offset_micros = pmod(unix_micros("time"), lit(micros(MINUTE)))
    packed = offset_micros * _BILLION + rint(col(measure) * _MILLION).cast("bigint")
    return F.min(packed) % _BILLION / _MILLION, F.max(packed) % _BILLION / _MILLION
