"""Data quality checks for missing values, reporting gaps and stuck sensors."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lag,
    least,
)

from fleetlake.functions.geo import is_valid_position
from fleetlake.functions.sensors import SENSOR_RANGES, plausible
from fleetlake.functions.times import (
    MINUTE,
    bucket_number,
    micros,
    micros_between,
    seconds_between,
    utc_date,
    is_within_duration,
)
from fleetlake.operators.runs import find_runs, aggregate_to_points

# Maximum interval between consecutive readings from an actively reporting vehicle.
REPORTING_GAP = MINUTE
STUCK_AFTER = 2 * MINUTE


def daily_quality(readings: DataFrame) -> DataFrame:
    """Count duplicates, nulls, out-of-range rows and invalid positions per vehicle and day."""
    all_plausible = least(*map(plausible, SENSOR_RANGES))
    return readings.groupBy("vehicle_id", utc_date("time").alias("day")).agg(
        count("*").alias("readings"),
        (count("*") - count_distinct("time")).alias("repeats"),
        count_if(isnull("speed_kph")).alias("null_speed"),
        count_if(isnull("fuel_pct")).alias("null_fuel"),
        count_if(isnull("engine_temp")).alias("null_temp"),
        count_if(~all_plausible).alias("out_of_range"),
        count_if(~is_valid_position()).alias("bad_position"),
    )


def find_reporting_gaps(
    readings: DataFrame, threshold: timedelta = REPORTING_GAP
) -> DataFrame:
    """Find gaps longer than ``threshold`` between a vehicle's consecutive readings.

    No such gap fits inside a slot of that length, so only each slot's first and last timestamps
    matter. A vehicle's window partition then has one row per slot, regardless of reporting rate.
    """
    slots = readings.groupBy("vehicle_id", bucket_number(threshold, "time")).agg(
        F.min("time").alias("gap_end"), F.max("time").alias("last_time")
    )
    previous_time = lag("last_time").over(
        Window.partitionBy("vehicle_id").orderBy("gap_end")
    )
    return (
        slots.select("vehicle_id", previous_time.alias("gap_start"), "gap_end")
        .filter(~is_within_duration(threshold, "gap_start", "gap_end"))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def find_stuck_temperature_runs(
    readings: DataFrame, min_duration: timedelta = STUCK_AFTER
) -> DataFrame:
    """Find runs of constant engine temperature that last at least ``min_duration``."""

    def is_same_run(point: Column, next_point: Column) -> Column:
        same_temp = point["engine_temp"] == next_point["engine_temp"]
        return same_temp & is_within_duration(
            REPORTING_GAP, point["time"], next_point["time"]
        )

    non_null_readings = readings.filter(col("engine_temp").isNotNull())
    points = aggregate_to_points(
        non_null_readings, F.max("engine_temp").alias("engine_temp")
    )
    meets_min_duration = micros_between("first.time", "last.time") >= micros(
        min_duration
    )
    return find_runs(points, is_same_run, keep=meets_min_duration).select(
        "vehicle_id",
        col("first.time").alias("start_time"),
        col("last.time").alias("end_time"),
        "first.engine_temp",
        "points",
    )
