"""Feed and sensor monitoring jobs: throughput, lag, data quality and fleet-wide statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetlake.functions.times import DAY, HOUR
from fleetlake.operators import arrivals, quality, sketches
from fleetlake.plans.steps import POLICIES
from fleetlake.sources.exports import read_telemetry
from fleetlake.storage.store import Store


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, rows per second and running total for each arrival minute."""
    return arrivals.compute_throughput(read_telemetry(spark, data_dir))


def arrival_lag_report(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after: timedelta = POLICIES.refresh.start_offset
) -> DataFrame:
    """Return hourly arrival lag statistics to check whether the refresh window is wide enough."""
    return arrivals.compute_arrival_lag_stats(
        read_telemetry(spark, data_dir), late_after
    )


def chatty_vehicles_approx(
    spark: SparkSession, data_dir: str, *, min_percent: float = 2.0
) -> DataFrame:
    """Find heavy hitters: vehicles with at least ``min_percent`` percent of a day's arrivals."""
    return arrivals.find_heavy_hitters(read_telemetry(spark, data_dir), min_percent)


def sensor_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls, out-of-range values and invalid positions per vehicle and day."""
    return quality.daily_quality(read_telemetry(spark, data_dir))


def reporting_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    longer_than: timedelta = quality.REPORTING_GAP
) -> DataFrame:
    """Find the gaps between a vehicle's consecutive readings that exceed ``longer_than``."""
    return quality.find_reporting_gaps(read_telemetry(spark, data_dir), longer_than)


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, *, at_least: timedelta = quality.STUCK_AFTER
) -> DataFrame:
    """Find the intervals in which an engine temperature sensor reported a constant value."""
    return quality.find_stuck_temperature_runs(
        read_telemetry(spark, data_dir), at_least
    )


def active_vehicles_approx(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Estimate distinct active vehicle counts per hour and day from stored hourly sketches."""
    store = Store(spark, root)
    with store.transaction() as tx:
        activity = sketches.hourly_activity(read_telemetry(spark, data_dir))
        tx.upsert(sketches.HOURLY_ACTIVITY, activity)
    stored_sketches = store.read(sketches.HOURLY_ACTIVITY)
    hourly_counts, daily_counts = (
        sketches.active_vehicles(stored_sketches, width).select(
            lit(level).alias("level"), "*"
        )
        for level, width in (("hour", HOUR), ("day", DAY))
    )
    return hourly_counts.union(daily_counts)


def sensor_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly fleet speed, fuel and temperature percentiles to tune alert thresholds."""
    return sketches.hourly_percentiles(read_telemetry(spark, data_dir))
