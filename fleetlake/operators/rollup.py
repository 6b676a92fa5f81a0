"""Per-vehicle aggregates over time buckets.

A *summary* is a partial aggregate of sums and counts, so summaries of the same bucket can be
merged. ``finish`` converts summaries into the averages shown on dashboards.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, try_divide, when

from fleetlake.functions.numbers import ceil_div, floor_div
from fleetlake.functions.times import MINUTE, micros, micros_between, time_bucket
from fleetlake.policies import RefreshPolicy

ROLLUP_KEY = ["bucket", "vehicle_id"]
MEAN_TOLERANCE = 1e-9


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions of a summary. All but ``reading_count`` ignore nulls."""
    return [
        F.sum("speed_kph").alias("speed_sum"),
        count("speed_kph").alias("speed_count"),
        F.max("speed_kph").alias("max_speed"),
        F.sum("engine_temp").alias("temp_sum"),
        count("engine_temp").alias("temp_count"),
        F.min("fuel_pct").alias("min_fuel_pct"),
        count("*").alias("reading_count"),
    ]


def summarise(readings: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Aggregate readings into one summary per bucket and vehicle."""
    bucket = time_bucket(width, "time").alias("bucket")
    return readings.groupBy(bucket, "vehicle_id").agg(*summary_aggregates())


def add_up(summaries: DataFrame, *keep: str) -> DataFrame:
    """Merge summaries by bucket, vehicle and any additional grouping columns in ``keep``."""
    return summaries.groupBy(*ROLLUP_KEY, *keep).agg(
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_count").alias("speed_count"),
        F.max("max_speed").alias("max_speed"),
        F.sum("temp_sum").alias("temp_sum"),
        F.sum("temp_count").alias("temp_count"),
        F.min("min_fuel_pct").alias("min_fuel_pct"),
        F.sum("reading_count").alias("reading_count"),
    )


def finish(summaries: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project summaries to the user-facing rollup schema, followed by any ``extra_cols``."""
    return summaries.select(
        *ROLLUP_KEY,
        try_divide("speed_sum", "speed_count").alias("avg_speed"),
        "max_speed",
        try_divide("temp_sum", "temp_count").alias("avg_engine_temp"),
        "min_fuel_pct",
        "reading_count",
        *extra_cols,
    )


def rollup_readings(readings: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Compute avg/max speed, avg engine temperature, min fuel and count per bucket and vehicle."""
    return finish(summarise(readings, width))


def refresh_read_count(
    as_of: datetime, policy: RefreshPolicy, interval: timedelta = MINUTE
) -> Column:
    """Count the refreshes that scanned a reading, given one per ``interval`` ending at ``as_of``.

    A reading is scanned once it has arrived and its minute is in the refresh window, until the
    window moves past the start of that minute. The rollup contains exactly the readings scanned
    at least once, so the full refresh history can be derived from ``time`` and ``received_at``.
    """
    as_of_col = lit(as_of)
    bucket_age = micros_between(time_bucket(MINUTE, "time"), as_of_col)
    max_run_age = micros_between("received_at", as_of_col)
    min_run_age = lit(0)
    if policy.end_offset is not None:
        max_run_age = least(
            max_run_age, bucket_age - micros(MINUTE + policy.end_offset)
        )
    if policy.start_offset is not None:
        min_run_age = greatest(min_run_age, bucket_age - micros(policy.start_offset))
    run_count = (
        floor_div(max_run_age, micros(interval))
        - ceil_div(min_run_age, micros(interval))
        + 1
    )
    return greatest(run_count, lit(0))


def reconcile(readings: DataFrame, rollup: DataFrame) -> DataFrame:
    """Reconcile a finalized minute rollup against its source readings.

    Each bucket and vehicle gets a status: ``match``, ``stale``, ``missing`` from the rollup, or
    ``rollup_only``. To check part of the table, filter both inputs to the same whole minutes.
    """

    def column_pair(name: str) -> tuple[Column, Column]:
        return col(f"raw.{name}"), col(f"stored.{name}")

    is_match = lit(True)
    for raw, stored in map(column_pair, ("reading_count", "max_speed", "min_fuel_pct")):
        is_match &= raw.eqNullSafe(stored)
    for raw, stored in map(column_pair, ("avg_speed", "avg_engine_temp")):
        tolerance = MEAN_TOLERANCE * greatest(F.abs(raw), F.abs(stored))
        is_match &= raw.eqNullSafe(stored) | (F.abs(raw - stored) <= tolerance)

    raw_count, rollup_count = column_pair("reading_count")
    status = (
        when(rollup_count.isNull(), "missing")
        .when(raw_count.isNull(), "rollup_only")
        .when(is_match, "match")
        .otherwise("stale")
    )
    joined = (
        rollup_readings(readings)
        .alias("raw")
        .join(rollup.alias("stored"), ROLLUP_KEY, "full")
    )
    return joined.select(
        *ROLLUP_KEY,
        status.alias("status"),
        raw_count.alias("raw_count"),
        rollup_count.alias("rollup_count"),
    )
