"""Incident detection for fleet operators: overheating, refuelling and sudden fuel loss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from fleetlake.functions.sensors import FUEL_JUMP_PCT, OVERHEAT_CELSIUS, plausible
from fleetlake.functions.times import bucket_number, is_within_duration
from fleetlake.operators.quality import REPORTING_GAP
from fleetlake.operators.runs import (
    SLICE,
    find_runs,
    readings_in_slots,
    aggregate_to_points,
)


def find_overheat_episodes(
    readings: DataFrame, threshold: float = OVERHEAT_CELSIUS
) -> DataFrame:
    """Find episodes of engine temperatures above ``threshold``.

    An episode ends at a reporting gap or at a temperature at or below the threshold.
    """

    def is_same_run(point: Column, next_point: Column) -> Column:
        same_state = (point["engine_temp"] > threshold) == (
            next_point["engine_temp"] > threshold
        )
        return same_state & is_within_duration(
            REPORTING_GAP, point["time"], next_point["time"]
        )

    valid_readings = readings.filter(plausible("engine_temp"))
    # Overheating points close enough to share an episode fall in the same or adjacent slots, as do
    # all readings between them, so the other slots can be skipped.
    slot = bucket_number(REPORTING_GAP, "time").alias("slot")
    overheat_slots = (
        valid_readings.filter(col("engine_temp") > threshold)
        .select("vehicle_id", slot)
        .distinct()
    )
    candidates = readings_in_slots(valid_readings, overheat_slots, REPORTING_GAP)
    points = aggregate_to_points(candidates, F.max("engine_temp").alias("engine_temp"))
    episodes = find_runs(
        points,
        is_same_run,
        peaks={"peak_temp": "engine_temp"},
        keep=col("peak_temp") > threshold,
    )
    return episodes.select(
        "vehicle_id",
        col("first.time").alias("start_time"),
        col("last.time").alias("end_time"),
        "points",
        "peak_temp",
    )


def fuel_points(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the minimum plausible fuel level and any ``aggregates`` per vehicle and timestamp."""
    valid_readings = readings.filter(plausible("fuel_pct"))
    return aggregate_to_points(
        valid_readings, F.min("fuel_pct").alias("fuel_pct"), *aggregates
    )


def find_fuel_jumps(
    readings: DataFrame, min_change: float = FUEL_JUMP_PCT
) -> DataFrame:
    """Find each ``refuel`` or ``loss`` of at least ``min_change`` between consecutive levels."""

    def is_same_run(point: Column, next_point: Column) -> Column:
        is_consecutive = next_point["slots_skipped"] == point["slots_skipped"]
        return ~is_consecutive | (
            F.abs(next_point["fuel_pct"] - point["fuel_pct"]) < min_change
        )

    valid_readings = readings.filter(plausible("fuel_pct"))
    candidates = readings_in_slots(
        valid_readings,
        _find_fuel_jump_candidate_slots(valid_readings, min_change),
        SLICE,
    )
    points = fuel_points(candidates, F.max("slots_skipped").alias("slots_skipped"))
    fuel_before = col("last.fuel_pct")
    fuel_after = col("next.fuel_pct")
    return find_runs(points, is_same_run, keep=col("next").isNotNull()).select(
        "vehicle_id",
        col("next.time").alias("time"),
        col("last.time").alias("previous_time"),
        fuel_before.alias("fuel_before"),
        fuel_after.alias("fuel_after"),
        when(fuel_after > fuel_before, "refuel").otherwise("loss").alias("kind"),
    )


def _find_fuel_jump_candidate_slots(
    valid_readings: DataFrame, min_change: float
) -> DataFrame:
    """Return slots whose fuel range, with the previous and next slot, is at least ``min_change``.

    ``slots_skipped`` counts the vehicle's earlier slots that were filtered out.
    """
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("slot")
    rolling_window = vehicle_window.rowsBetween(-1, 1)
    return (
        valid_readings.groupBy("vehicle_id", bucket_number(SLICE, "time").alias("slot"))
        .agg(F.min("fuel_pct").alias("low"), F.max("fuel_pct").alias("high"))
        .withColumn(
            "steady",
            F.max("high").over(rolling_window) - F.min("low").over(rolling_window)
            < min_change,
        )
        .withColumn("slots_skipped", count_if("steady").over(vehicle_window))
        .filter(~col("steady"))
        .select("vehicle_id", "slot", "slots_skipped")
    )
