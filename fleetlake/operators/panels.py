"""The fleet dashboard's four panels, and the last hour's speed from raw rows or from the rollup.

``rollup`` is always the finalized minute rollup. Results are left unordered to avoid a sort on
write.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from fleetlake.functions.sensors import (
    LOW_FUEL_PCT,
    extract_measure,
    latest_reading_key,
)
from fleetlake.functions.times import HOUR, MINUTE, in_closed_range, since, time_bucket
from fleetlake.operators.refresh import read_rollup
from fleetlake.operators.retention import get_retention_watermark, is_intact
from fleetlake.storage.tables import PANELS, READINGS
from fleetlake.storage.transaction import Transaction

DEFAULT_RANGE = HOUR
RECENT_LOOKBACK = 5 * MINUTE

_LOW_FUEL_WATERMARK_KEY = "panels/searched_until"


def speed_by_vehicle(rollup: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return each vehicle's mean speed per minute, as a time series labelled by vehicle ID."""
    return rollup.filter(in_closed_range("bucket", start, end)).select(
        col("bucket").alias("time"),
        col("vehicle_id").cast("string").alias("metric"),
        "avg_speed",
    )


def max_avg_engine_temp(rollup: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the maximum per-vehicle mean temperature for each minute, not the peak reading."""
    return (
        rollup.filter(in_closed_range("bucket", start, end))
        .groupBy(col("bucket").alias("time"))
        .agg(F.max("avg_engine_temp").alias("max_engine_temp"))
    )


def recent_count(
    readings: DataFrame, as_of: datetime, lookback: timedelta = RECENT_LOOKBACK
) -> DataFrame:
    """Return one row with the ``count`` of readings timestamped after ``as_of - lookback``."""
    return readings.filter(since("time", as_of, lookback)).agg(
        count("*").alias("count")
    )


def latest_low_fuel_readings(
    readings: DataFrame, threshold: float = LOW_FUEL_PCT
) -> DataFrame:
    """Return each vehicle's latest reading below ``threshold``, even if it has since refuelled."""
    latest = col("newest")
    return (
        readings.filter(col("fuel_pct") < threshold)
        .groupBy("vehicle_id")
        .agg(F.max(latest_reading_key("fuel_pct")).alias("newest"))
        .select(
            "vehicle_id",
            latest["time"].alias("time"),
            extract_measure(latest, "fuel_pct"),
        )
    )


def recent_speed_from_raw(
    readings: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Compute mean speed per minute and vehicle from raw rows. The first minute may be partial."""
    return (
        readings.filter(since("time", as_of, lookback))
        .groupBy(time_bucket(MINUTE, "time").alias("bucket"), "vehicle_id")
        .agg(avg("speed_kph").alias("avg_speed"))
    )


def recent_speed_from_rollup(
    rollup: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return the pre-aggregated mean speed per minute and vehicle, for whole minutes only."""
    recent = rollup.filter(since("bucket", as_of, lookback))
    return recent.select("bucket", "vehicle_id", "avg_speed")


def refresh_panels(tx: Transaction, as_of: datetime) -> None:
    """Overwrite the ``panels`` table with the four panels computed at ``as_of``.

    The cost does not grow with the history: it reads an hour of the rollup, five minutes of
    readings, and the readings written since the last refresh.
    """
    start = as_of - DEFAULT_RANGE
    rollup = read_rollup(tx, start, as_of + MINUTE)
    recent = recent_count(tx.read(READINGS, as_of - RECENT_LOOKBACK), as_of)
    low_fuel = latest_low_fuel_readings(_low_fuel_candidates(tx))

    fleet_label = lit("fleet")
    vehicle_label = col("vehicle_id").cast("string")
    panels = {
        "speed": speed_by_vehicle(rollup, start, as_of),
        "engine_temp": max_avg_engine_temp(rollup, start, as_of).select(
            "time", fleet_label, "max_engine_temp"
        ),
        "recent_count": recent.select(
            lit(as_of), fleet_label, col("count").cast("double")
        ),
        "low_fuel": low_fuel.select("time", vehicle_label, "fuel_pct"),
    }
    panel_dfs = (
        df.select(lit(name), "*").toDF(*PANELS.columns) for name, df in panels.items()
    )
    tx.overwrite(PANELS, reduce(DataFrame.union, panel_dfs))
    tx.set_mark(_LOW_FUEL_WATERMARK_KEY, tx.manifest.writes)


def reset_low_fuel_panel(tx: Transaction) -> None:
    """Reset the watermark after stored readings change, forcing a full scan on the next refresh."""
    tx.set_mark(_LOW_FUEL_WATERMARK_KEY, 0)


def _low_fuel_candidates(tx: Transaction) -> DataFrame:
    """Return the panel's readings that are still within retention, plus unprocessed readings."""
    watermark = tx.mark(_LOW_FUEL_WATERMARK_KEY, 0)
    segments_to_scan = [
        segment
        for segment in tx.segments(READINGS)
        if segment.serial > watermark or not is_intact(tx, segment)
    ]
    panel_rows = tx.read(PANELS).filter((col("panel") == "low_fuel") & (watermark > 0))
    if retention_watermark := get_retention_watermark(tx):
        panel_rows = panel_rows.filter(col("time") >= lit(retention_watermark))
    return (
        tx.scan(READINGS, segments_to_scan)
        .select("vehicle_id", "time", "fuel_pct")
        .union(panel_rows.select(col("metric").try_cast("bigint"), "time", "value"))
    )
