"""Jobs that serve the fleet dashboard's panels and logged user requests."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fleetlake.functions.sensors import LOW_FUEL_PCT
from fleetlake.functions.times import HOUR, MINUTE
from fleetlake.operators import charts, latest, panels, requests
from fleetlake.operators.panels import DEFAULT_RANGE
from fleetlake.operators.refresh import read_rollup
from fleetlake.plans.steps import AS_OF, init_rollup_store
from fleetlake.sources.exports import read_table, read_telemetry


def speed_series(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    lookback: timedelta = DEFAULT_RANGE,
) -> DataFrame:
    """Return each vehicle's mean speed per minute from the stored rollup, oldest first."""
    store = init_rollup_store(read_telemetry(spark, data_dir), root)
    rollup = read_rollup(store.snapshot(), as_of - lookback, as_of + MINUTE)
    return panels.speed_by_vehicle(rollup, as_of - lookback, as_of).orderBy("time")


def fleet_max_engine_temp(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    lookback: timedelta = DEFAULT_RANGE,
) -> DataFrame:
    """Return the highest per-vehicle mean engine temperature per minute from the stored rollup."""
    store = init_rollup_store(read_telemetry(spark, data_dir), root)
    rollup = read_rollup(store.snapshot(), as_of - lookback, as_of + MINUTE)
    return panels.max_avg_engine_temp(rollup, as_of - lookback, as_of).orderBy("time")


def readings_last_5m(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the readings from the last five minutes."""
    return panels.recent_count(read_telemetry(spark, data_dir), as_of)


def low_fuel_alert(
    spark: SparkSession, data_dir: str, *, threshold: float = LOW_FUEL_PCT
) -> DataFrame:
    """Return each vehicle's latest reading with fuel below ``threshold``, ordered by vehicle."""
    return panels.latest_low_fuel_readings(
        read_telemetry(spark, data_dir), threshold
    ).orderBy("vehicle_id")


def avg_speed_last_hour_raw(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last hour's mean speed per minute and vehicle from raw readings, newest first."""
    readings = read_telemetry(spark, data_dir)
    return panels.recent_speed_from_raw(readings, as_of).orderBy(desc("bucket"))


def avg_speed_last_hour_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the last hour's mean speed per minute and vehicle from the rollup, newest first."""
    store = init_rollup_store(read_telemetry(spark, data_dir), root)
    rollup = read_rollup(store.snapshot(), as_of - HOUR)
    return panels.recent_speed_from_rollup(rollup, as_of).orderBy(desc("bucket"))


def latest_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    vehicle_id: int | None = None,
) -> DataFrame:
    """Return the latest ``count`` readings per vehicle, optionally filtered to ``vehicle_id``."""
    return latest.get_latest_readings(
        read_telemetry(spark, data_dir), count, vehicle_id
    )


def fleet_status_now(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each vehicle's last-seen time, with inactivity and low-fuel flags at ``as_of``."""
    return latest.fleet_status(read_telemetry(spark, data_dir), as_of)


def speed_series_gapfill(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    lookback: timedelta = DEFAULT_RANGE,
) -> DataFrame:
    """Resample the speed series to one-minute intervals, interpolating missing minutes."""
    return charts.gapfilled_speed(
        read_telemetry(spark, data_dir), as_of - lookback, as_of
    )


def speed_chart_downsample(
    spark: SparkSession, data_dir: str, *, slot_width: timedelta = 15 * MINUTE
) -> DataFrame:
    """Downsample each vehicle's speed to the first, last, min and max reading per slot (M4)."""
    return charts.downsample_speed_m4(read_telemetry(spark, data_dir), slot_width)


def engine_temp_moving_stats(
    spark: SparkSession, data_dir: str, *, window_minutes: int = 15
) -> DataFrame:
    """Return each vehicle's engine temperature per minute with its trailing mean and maximum."""
    return charts.rolling_temperature_stats(
        read_telemetry(spark, data_dir), window_minutes
    )


def hottest_vehicles_per_hour(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Return the top ``places`` vehicles by peak engine temperature in each hour."""
    ranked = charts.top_vehicles_by_temperature(
        read_telemetry(spark, data_dir), places, HOUR
    )
    return ranked.withColumnRenamed("bucket", "hour_start")


def panel_request_answers(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Evaluate every logged dashboard range request against the stored rollup."""
    rollup = read_rollup(
        init_rollup_store(read_telemetry(spark, data_dir), root).snapshot()
    )
    return requests.answer_requests(
        read_table(spark, data_dir, "panel_requests"), rollup
    )


def reading_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its vehicle's latest reading available at request time (as-of join)."""
    panel_requests = read_table(spark, data_dir, "panel_requests")
    return requests.join_readings_as_of_request(
        panel_requests, read_telemetry(spark, data_dir)
    )
