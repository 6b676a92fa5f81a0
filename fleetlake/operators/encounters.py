"""Find vehicles that were in the same place at the same time."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    cos,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lag,
    least,
    posexplode,
    radians,
    sequence,
    sin,
    struct,
)

from fleetlake.functions.geo import EARTH_RADIUS_KM, great_circle_km, is_valid_position
from fleetlake.functions.times import MINUTE, SECOND, time_bucket, is_within_duration
from fleetlake.session import file_bytes
from fleetlake.storage.scratch import materialize

SLOT = 10 * SECOND
CLOSE_METRES = 250.0
MAX_PAUSE = MINUTE
# Each task sorts its positions by grid cell, which needs about 10x the readings' Parquet size.
TASK_BYTES = 8 * 1024**2

_AXES = ("x", "y", "z")
_PAIR = ["vehicle_a", "vehicle_b"]
# Grid cell width as a multiple of the search radius. A position maps to about two such cells.
_CUBE_WIDTH = 4


def find_encounters(
    readings: DataFrame,
    radius_m: float = CLOSE_METRES,
    slot: timedelta = SLOT,
    max_gap: timedelta = MAX_PAUSE,
) -> DataFrame:
    """Return one row per run of time slots in which two vehicles were within ``radius_m`` metres.

    Each vehicle's earliest position in a slot is used. Positions are compared only within the same
    slot and cell of a 3D grid, which avoids a discontinuity at the date line and skew at the poles.
    Data is deduplicated to one row per vehicle and slot, then partitioned by slot. The result is
    materialized to avoid recomputation on reuse.
    """
    first_position = F.min(struct("time", "latitude", "longitude")).alias("at")
    positions = (
        readings.filter(
            is_valid_position() & isnotnull("vehicle_id") & isnotnull("time")
        )
        .groupBy("vehicle_id", time_bucket(slot, "time").alias("slot"))
        .agg(first_position)
        .select("vehicle_id", "slot", "at.latitude", "at.longitude")
        .repartition(_estimate_partition_count(readings), "slot")
    )
    pair_window = Window.partitionBy(_PAIR).orderBy("slot")
    return materialize(
        _find_nearby_pairs(positions, radius_m)
        .withColumn(
            "after_pause",
            ~is_within_duration(max_gap, lag("slot").over(pair_window), "slot"),
        )
        .withColumn("encounter", count_if("after_pause").over(pair_window))
        .groupBy(*_PAIR, "encounter")
        .agg(
            F.min("slot").alias("start_time"),
            F.max("slot").alias("end_time"),
            count("*").alias("slots"),
            F.min("metres").alias("min_distance_m"),
        )
        .drop("encounter")
    )


def _estimate_partition_count(readings: DataFrame) -> int:
    """Estimate partitions from input file size, with ``spark.sql.shuffle.partitions`` as a floor."""
    shuffle_partitions = int(
        readings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(shuffle_partitions, math.ceil(file_bytes(readings) / TASK_BYTES))


def _find_nearby_pairs(positions: DataFrame, radius_m: float) -> DataFrame:
    """Find the vehicle pairs at most ``radius_m`` metres apart in each slot.

    No shuffle is needed if ``positions`` is already partitioned by slot.

    Each position is assigned to its own grid cell and replicated to those up to ``radius_m`` ahead
    on each axis, so nearby positions share a cell. Pairs that share several are deduplicated by
    keeping the first: the cell where, on every axis, at least one position has a step of zero.
    """
    position = struct("latitude", "longitude")
    step_cols = [f"{axis}_step" for axis in _AXES]
    with_cells = positions
    for axis, step_col, coord in zip(
        _AXES, step_cols, _to_cartesian(position), strict=True
    ):
        first_cell, last_cell = (
            floor((coord + offset) / (_CUBE_WIDTH * radius_m))
            for offset in (0, radius_m)
        )
        with_cells = with_cells.select(
            "*", posexplode(sequence(first_cell, last_cell)).alias(step_col, axis)
        )

    cell_window = Window.partitionBy("slot", *_AXES).orderBy("vehicle_id")
    preceding_frame = cell_window.rowsBetween(Window.unboundedPreceding, -1)
    candidates = collect_list(
        struct("vehicle_id", "latitude", "longitude", *step_cols)
    ).over(preceding_frame)
    pairs = with_cells.withColumn("others", candidates).withColumn(
        "other", explode("others")
    )
    for step_col in step_cols:
        pairs = pairs.filter(least(step_col, f"other.{step_col}") == 0)
    return pairs.select(
        col("other.vehicle_id").alias("vehicle_a"),
        col("vehicle_id").alias("vehicle_b"),
        "slot",
        (1000 * great_circle_km(col("other"), position)).alias("metres"),
    ).filter(col("metres") <= radius_m)


def _to_cartesian(position: Column) -> list[Column]:
    """Convert a position to Earth-centred Cartesian coordinates in metres.

    Two positions never differ on any axis by more than their great-circle distance.
    """
    lat = radians(position["latitude"])
    lon = radians(position["longitude"])
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return [1000 * EARTH_RADIUS_KM * component for component in unit_vector]
