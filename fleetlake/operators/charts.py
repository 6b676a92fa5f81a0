"""Time series transformations for charts: gap filling, downsampling, smoothing and ranking."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    negative,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from fleetlake.functions.sensors import plausible
from fleetlake.functions.times import (
    EPOCH,
    HOUR,
    MINUTE,
    bucket_number,
    ceil_timestamp,
    floor_timestamp,
    in_half_open_range,
    micros,
    time_bucket,
)
from fleetlake.operators.running import with_minute_window_columns


def gapfilled_speed(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the gap-filled mean speed per vehicle for every minute starting in ``[start, end]``.

    Only vehicles with a speed reading in one of those minutes are included. ``source`` is
    ``observed``, ``interpolated`` between the nearest observed minutes, or ``none`` before the
    first observation and after the last.
    """
    grid_start = ceil_timestamp(start, MINUTE)
    grid_end = floor_timestamp(end, MINUTE) + MINUTE
    predicate = col("speed_kph").isNotNull() & in_half_open_range(
        "time", grid_start, grid_end
    )
    observed = (
        readings.filter(predicate)
        .groupBy("vehicle_id", bucket_number(MINUTE, "time").alias("known"))
        .agg(avg("speed_kph").alias("speed"))
    )

    # Explode each observed minute up to the next one; the first also covers the leading gap.
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("known")
    obs_minute = col("known")
    speed = col("speed")
    minute = col("minute")
    next_obs_minute = col("next.known")
    next_speed = col("next.speed")
    fill_start = when(col("is_first"), (grid_start - EPOCH) // MINUTE).otherwise(
        obs_minute
    )
    fill_end = coalesce(next_obs_minute, lit((grid_end - EPOCH) // MINUTE))
    grid = (
        observed.withColumn("is_first", row_number().over(vehicle_window) == 1)
        .withColumn("next", lead(struct("known", "speed")).over(vehicle_window))
        .withColumn("minute", explode(sequence(fill_start, fill_end - 1)))
    )

    is_observed = minute == obs_minute
    is_gap = (minute > obs_minute) & next_obs_minute.isNotNull()
    interpolated = speed + (next_speed - speed) * (minute - obs_minute) / (
        next_obs_minute - obs_minute
    )
    return grid.select(
        "vehicle_id",
        timestamp_micros(minute * micros(MINUTE)).alias("bucket"),
        when(is_observed, speed).when(is_gap, interpolated).alias("avg_speed"),
        when(is_observed, "observed")
        .when(is_gap, "interpolated")
        .otherwise("none")
        .alias("source"),
    )


def _earliest_peak(measure: str) -> Column:
    """Aggregate to a struct of the maximum ``measure`` and the earliest ``time`` it occurs."""
    return F.min(struct(negative(measure).alias("rank"), "time", measure))


def downsample_speed_m4(readings: DataFrame, bucket_width: timedelta) -> DataFrame:
    """Downsample to the first, last, minimum and maximum speed per vehicle and time bucket (M4).

    When a bucket is one pixel wide, these four points render like the full series, so no peak
    is lost.
    """
    m4_aggs = {
        ("first_time", "first_speed"): F.min(
            struct("time", negative("speed_kph").alias("rank"), "speed_kph")
        ),
        ("last_time", "last_speed"): F.max(struct("time", "speed_kph")),
        ("min_speed_time", "min_speed"): F.min(struct("speed_kph", "time")),
        ("max_speed_time", "max_speed"): _earliest_peak("speed_kph"),
    }
    columns = [
        agg_expr[field].alias(name)
        for names, agg_expr in m4_aggs.items()
        for field, name in zip(("time", "speed_kph"), names, strict=True)
    ]
    bucket = time_bucket(bucket_width, "time").alias("slot_start")
    return (
        readings.filter(plausible("speed_kph"))
        .groupBy("vehicle_id", bucket)
        .agg(*columns)
    )


def rolling_temperature_stats(readings: DataFrame, window_minutes: int) -> DataFrame:
    """Compute each minute's mean temperature and the mean and max over a trailing time window."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rangeBetween(1 - window_minutes, 0)
        return {
            "avg_engine_temp": col("total") / col("count"),
            "moving_avg": F.sum("total").over(frame) / F.sum("count").over(frame),
            "moving_max": F.max("peak").over(frame),
            "window_readings": F.sum("count").over(frame),
        }

    minute_stats = (
        readings.filter(plausible("engine_temp"))
        .groupBy("vehicle_id", time_bucket(MINUTE, "time").alias("bucket"))
        .agg(
            F.sum("engine_temp").alias("total"),
            count("*").alias("count"),
            F.max("engine_temp").alias("peak"),
        )
    )
    return with_minute_window_columns(
        minute_stats, build_rolling_columns, window_minutes - 1
    ).drop("total", "count", "peak")


def top_vehicles_by_temperature(
    readings: DataFrame, top_n: int, bucket_width: timedelta = HOUR
) -> DataFrame:
    """Return the ``top_n`` vehicles by peak temperature per bucket, ranked by ``place`` from 1."""
    peak = _earliest_peak("engine_temp")
    peaks = (
        readings.filter(plausible("engine_temp"))
        .groupBy("vehicle_id", time_bucket(bucket_width, "time").alias("bucket"))
        .agg(peak["engine_temp"].alias("peak_temp"), peak["time"].alias("peak_time"))
    )
    rank_window = Window.partitionBy("bucket").orderBy(desc("peak_temp"), "vehicle_id")
    rank = row_number().over(rank_window).alias("place")
    ranked = peaks.select("bucket", rank, "vehicle_id", "peak_temp", "peak_time")
    return ranked.filter(col("place") <= top_n)
