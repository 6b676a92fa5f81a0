"""Latest readings per vehicle, and deduplication by vehicle and timestamp."""

from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when

from fleetlake.functions.sensors import (
    LOW_FUEL_PCT,
    extract_measure,
    latest_reading_key,
    plausible,
    tie_breaker_sort_keys,
)
from fleetlake.functions.times import DAY, MINUTE
from fleetlake.operators.conform import enforce_schema
from fleetlake.schemas import MEASURES, READING, TIMESTAMP, schema
from fleetlake.storage.segments import group_segments
from fleetlake.storage.snapshot import Snapshot
from fleetlake.storage.tables import READINGS, Table
from fleetlake.storage.transaction import Transaction

SILENT_AFTER = 5 * MINUTE

CURRENT_READINGS = Table(
    "current_readings",
    schema(READING, received_at=TIMESTAMP),
    "time",
    DAY,
    key=("time", "vehicle_id"),
)


def get_latest_readings(
    readings: DataFrame, count: int, vehicle_id: int | None = None
) -> DataFrame:
    """Return the latest ``count`` readings of each vehicle, or one, ranked by ``recency`` from 1.

    Spark applies the limit in every scan task before the shuffle, so high-volume vehicles do not
    skew the shuffle.
    """
    if count < 1:
        raise ValueError(f"count must be at least 1, not {count}")
    newest_first = [desc("time"), *tie_breaker_sort_keys()]
    if vehicle_id is not None:
        vehicle_readings = readings.filter(col("vehicle_id") == vehicle_id)
        readings = vehicle_readings.orderBy(newest_first).limit(count)
    recency = row_number().over(Window.partitionBy("vehicle_id").orderBy(newest_first))
    ranked = readings.select("vehicle_id", recency.alias("recency"), "time", *MEASURES)
    return ranked.filter(col("recency") <= count)


def read_latest_readings(snapshot: Snapshot, vehicle_id: int, count: int) -> DataFrame:
    """Run ``get_latest_readings`` for one vehicle, scanning only as many recent chunks as needed.

    Each attempt that finds too few readings widens the scan to eight times as many chunks. In
    compacted chunks the scan skips the files and pages of other vehicles.
    """
    chunks = list(group_segments(snapshot.segments(READINGS)).values())
    lookback_chunks = 2
    while True:
        readings = snapshot.scan(
            READINGS, chain.from_iterable(chunks[-lookback_chunks:])
        )
        vehicle_readings = readings.filter(col("vehicle_id") == vehicle_id)
        if lookback_chunks >= len(chunks) or vehicle_readings.count() >= count:
            return get_latest_readings(readings, count, vehicle_id)
        lookback_chunks *= 8


def fleet_status(
    readings: DataFrame, as_of: datetime, silent_after: timedelta = SILENT_AFTER
) -> DataFrame:
    """Return each vehicle's last report time, ``silent`` flag and latest plausible fuel level."""
    fuel = col("fuel")
    return (
        readings.filter(col("time") <= lit(as_of))
        .groupBy("vehicle_id")
        .agg(
            F.max("time").alias("last_seen"),
            F.max(when(plausible("fuel_pct"), latest_reading_key("fuel_pct"))).alias(
                "fuel"
            ),
        )
        .select(
            "vehicle_id",
            "last_seen",
            (col("last_seen") <= lit(as_of - silent_after)).alias("silent"),
            extract_measure(fuel, "fuel_pct"),
            fuel["time"].alias("fuel_time"),
        )
        .withColumn("low_now", coalesce(col("fuel_pct") < LOW_FUEL_PCT, lit(False)))
    )


def last_received(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by vehicle and timestamp, keeping the last version received."""
    version_window = Window.partitionBy(*CURRENT_READINGS.key).orderBy(
        desc("received_at"), *tie_breaker_sort_keys()
    )
    ranked = readings.withColumn("version", row_number().over(version_window))
    return ranked.filter(col("version") == 1).select(CURRENT_READINGS.columns)


def upsert_current_readings(tx: Transaction, delivery: DataFrame) -> None:
    """Upsert resent and corrected readings into ``current_readings``.

    Conflicts are resolved from row values alone, so the upsert is idempotent and order-independent.
    """
    incoming = last_received(enforce_schema(delivery))
    tx.upsert(
        CURRENT_READINGS, incoming, resolve=last_received, newest_by="received_at"
    )
