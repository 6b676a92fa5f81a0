"""Ingestion metrics for readings: throughput, arrival lag and heavy hitters."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from fleetlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    micros,
    micros_between,
    time_bucket,
    utc_date,
)
from fleetlake.operators.joins import skew_safe_lookup_join
from fleetlake.operators.quantiles import exact_percentiles
from fleetlake.operators.running import running_sum
from fleetlake.storage.scratch import materialize


def compute_throughput(readings: DataFrame) -> DataFrame:
    """Compute row and vehicle counts, rows per second and cumulative rows per arrival minute."""
    minute_stats = (
        readings.groupBy(time_bucket(MINUTE, "received_at").alias("arrival_minute"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("vehicle_id").alias("vehicles"),
        )
        .withColumn("rows_per_second", col("row_count") / MINUTE.total_seconds())
        .withColumn("total_rows", col("row_count"))
    )
    day = time_bucket(DAY, "arrival_minute")
    return running_sum(
        materialize(minute_stats), ["total_rows"], ["arrival_minute"], day
    )


def compute_arrival_lag_stats(
    readings: DataFrame, late_threshold: timedelta
) -> DataFrame:
    """Compute late and early counts and exact lag percentiles in seconds per arrival hour."""
    lags = readings.select(
        time_bucket(HOUR, "received_at").alias("arrival_hour"),
        micros_between("time", "received_at").alias("lag"),
    )
    percentiles = {"p50_lag": 50, "p99_lag": 99, "max_lag": 100}
    lag = col("lag")
    count_conditions = {
        "late_readings": lag > micros(late_threshold),
        "early_readings": lag < 0,
    }
    return exact_percentiles(
        lags, ["arrival_hour"], "lag", percentiles, count_conditions
    ).select(
        "arrival_hour",
        col("count").alias("readings"),
        *count_conditions,
        *((col(name) / micros(SECOND)).alias(name) for name in percentiles),
    )


def find_heavy_hitters(readings: DataFrame, min_percent: float) -> DataFrame:
    """Return the vehicles that sent at least ``min_percent`` of the readings received in a day.

    Counts per day and vehicle are aggregated map-side and are small relative to the input.
    A frequency sketch would save little, so exact counts are used.
    """
    vehicle_counts = readings.groupBy(
        utc_date("received_at").alias("day"), "vehicle_id"
    ).agg(count("*").alias("readings"))
    daily_totals = vehicle_counts.groupBy("day").agg(
        F.sum("readings").alias("day_readings")
    )
    is_heavy_hitter = col("readings") * 100 >= col("day_readings") * min_percent
    return skew_safe_lookup_join(vehicle_counts, daily_totals, ["day"]).filter(
        is_heavy_hitter
    )
