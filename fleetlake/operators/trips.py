"""Vehicle movement analytics: trips, daily usage and traffic by grid cell."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, struct, when

from fleetlake.functions.geo import (
    great_circle_km,
    grid_cell_columns,
    is_valid_position,
)
from fleetlake.functions.sensors import SPEEDING_KPH, plausible
from fleetlake.functions.times import (
    HOUR,
    MINUTE,
    bucket_number,
    seconds_between,
    utc_date,
    utc_hour,
    is_within_duration,
)
from fleetlake.operators.quality import REPORTING_GAP
from fleetlake.operators.runs import find_runs, aggregate_to_points

TRIP_GAP = 5 * MINUTE
# Legs faster than this are treated as GPS jumps and excluded from the distance driven.
MAX_LEG_KPH = 250.0
TRAFFIC_CELLS_PER_DEGREE = 100

_SECONDS_PER_HOUR = HOUR.total_seconds()


def position_points(readings: DataFrame) -> DataFrame:
    """Deduplicate valid positions per vehicle and timestamp, keeping the smallest (lat, lon)."""
    min_position = F.min(struct("latitude", "longitude"))
    return aggregate_to_points(
        readings.filter(is_valid_position()),
        min_position["latitude"].alias("latitude"),
        min_position["longitude"].alias("longitude"),
    )


def trip_extents(readings: DataFrame) -> DataFrame:
    """Return each trip's ``first`` and ``last`` point and its ``readings`` count.

    A slot of width ``TRIP_GAP`` cannot span two trips, so only one row per slot is shuffled.
    """
    point = struct("time", "latitude", "longitude")
    slots = (
        readings.filter(is_valid_position())
        .groupBy("vehicle_id", bucket_number(TRIP_GAP, "time").alias("slot"))
        .agg(
            F.min(point).alias("first"),
            F.max(point).alias("last"),
            count("*").alias("rows"),
        )
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("slot")
    is_after_gap = ~is_within_duration(
        TRIP_GAP, lag("last.time").over(vehicle_window), "first.time"
    )
    return (
        slots.withColumn("after_silence", is_after_gap)
        .withColumn("trip", count_if("after_silence").over(vehicle_window))
        .groupBy("vehicle_id", "trip")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("rows").alias("readings"),
        )
        .drop("trip")
    )


def trips(readings: DataFrame, gap: timedelta = TRIP_GAP) -> DataFrame:
    """Return each vehicle's trips with endpoints and distance, split at time gaps over ``gap``."""

    def is_same_trip(point: Column, next_point: Column) -> Column:
        return is_within_duration(gap, point["time"], next_point["time"])

    def leg_distance_km(point: Column, next_point: Column) -> Column:
        km = great_circle_km(point, next_point)
        hours = seconds_between(point["time"], next_point["time"]) / _SECONDS_PER_HOUR
        return km * (km <= MAX_LEG_KPH * hours).cast("int")

    return find_runs(
        position_points(readings), is_same_trip, legs={"distance_km": leg_distance_km}
    ).select(
        "vehicle_id",
        col("first.time").alias("start_time"),
        col("last.time").alias("end_time"),
        col("first.latitude").alias("start_latitude"),
        col("first.longitude").alias("start_longitude"),
        col("last.latitude").alias("end_latitude"),
        col("last.longitude").alias("end_longitude"),
        "points",
        "distance_km",
    )


def daily_usage(readings: DataFrame) -> DataFrame:
    """Return the distance and the seconds spent moving, idling and speeding per vehicle and day.

    Each speed is carried forward to the vehicle's next point, except across a reporting gap.
    Weighting by that duration keeps the metrics independent of the reporting frequency.
    """
    rates = {
        "moving_seconds": lambda speed: (speed > 0).cast("int"),
        "idle_seconds": lambda speed: (speed == 0).cast("int"),
        "speeding_seconds": lambda speed: (speed > SPEEDING_KPH).cast("int"),
        "distance_km": lambda speed: speed / _SECONDS_PER_HOUR,
    }

    def leg_usage(name: str, point: Column, next_point: Column) -> Column:
        start, end = point["time"], next_point["time"]
        duration = when(
            is_within_duration(REPORTING_GAP, start, end), seconds_between(start, end)
        ).otherwise(0.0)
        return duration * rates[name](point["speed_kph"])

    def is_same_day(point: Column, next_point: Column) -> Column:
        return utc_date(point["time"]) == utc_date(next_point["time"])

    valid_readings = readings.filter(plausible("speed_kph"))
    points = aggregate_to_points(valid_readings, F.max("speed_kph").alias("speed_kph"))
    daily_runs = find_runs(
        points, is_same_day, legs={name: partial(leg_usage, name) for name in rates}
    )
    midnight_leg = {name: leg_usage(name, col("last"), col("next")) for name in rates}
    return daily_runs.select(
        "vehicle_id",
        utc_date("first.time").alias("day"),
        *((col(name) + midnight_leg[name]).alias(name) for name in rates),
    )


def aggregate_traffic(
    readings: DataFrame, cells_per_degree: int = TRAFFIC_CELLS_PER_DEGREE
) -> DataFrame:
    """Return reading count, vehicle count and average speed per grid cell and hour of day.

    ``avg_speed`` is the mean of the per-vehicle mean speeds.
    """
    return (
        readings.filter(plausible("speed_kph") & is_valid_position())
        .groupBy(
            *grid_cell_columns(cells_per_degree),
            utc_hour("time").alias("hour_of_day"),
            "vehicle_id",
        )
        .agg(count("*").alias("readings"), avg("speed_kph").alias("avg_speed"))
        .groupBy("cell_y", "cell_x", "hour_of_day")
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("vehicles"),
            avg("avg_speed").alias("avg_speed"),
        )
    )
