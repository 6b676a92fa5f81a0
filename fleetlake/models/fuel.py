"""Fleet-wide fuel consumption as a function of speed, and per-vehicle fuel depletion forecasts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    negative,
    regr_slope,
    when,
)

from fleetlake.functions.numbers import clamp
from fleetlake.functions.sensors import FUEL_JUMP_PCT, LOW_FUEL_PCT, plausible
from fleetlake.functions.times import (
    HOUR,
    MINUTE,
    micros,
    micros_between,
    since,
    time_bucket,
)
from fleetlake.models.linear import fit_least_squares, linear_score
from fleetlake.models.registry import Parameters
from fleetlake.operators.incidents import fuel_points
from fleetlake.operators.running import with_minute_window_columns
from fleetlake.operators.runs import attach_runs, find_runs

# A larger drop in one minute indicates fuel loss or a sensor fault rather than consumption.
MAX_BURN_PER_MINUTE = 1.0
MIN_BURN_PER_HOUR = 0.01


def build_burn_examples(readings: DataFrame) -> DataFrame:
    """Compute mean ``speed`` and fuel ``burn`` since the previous minute, per vehicle and minute."""

    def compute_burn(window: WindowSpec) -> dict[str, Column]:
        return {"burn": F.min("fuel").over(window.rangeBetween(-1, -1)) - col("fuel")}

    minute_stats = (
        readings.filter(plausible("speed_kph") & plausible("fuel_pct"))
        .groupBy("vehicle_id", time_bucket(MINUTE, "time").alias("bucket"))
        .agg(avg("speed_kph").alias("speed"), F.min("fuel_pct").alias("fuel"))
    )
    speed_squared = (col("speed") * col("speed")).alias("speed_squared")
    return (
        with_minute_window_columns(minute_stats, compute_burn, before=1)
        .filter(col("burn").between(0.0, MAX_BURN_PER_MINUTE))
        .select("vehicle_id", "speed", speed_squared, "burn")
    )


def fit_burn_model(examples: DataFrame) -> Parameters:
    """Fit fleet-wide fuel burn per minute as a quadratic function of speed."""
    return fit_least_squares(examples, ["speed", "speed_squared"], "burn")


def compare_burn_to_model(examples: DataFrame, model: Parameters) -> DataFrame:
    """Return each vehicle's actual fuel burn and the burn predicted from its speeds."""
    return examples.groupBy("vehicle_id").agg(
        count("*").alias("minutes"),
        F.sum("burn").alias("actual_burn"),
        F.sum(linear_score(model)).alias("expected_burn"),
    )


def forecast_fuel_depletion(
    readings: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Forecast each vehicle's hours to low fuel and to empty from its trend since the last refuel.

    Vehicles with fewer than three distinct fuel levels are excluded. The forecasts are null unless
    the fuel level is decreasing.
    """

    def has_no_refuel(point: Column, next_point: Column) -> Column:
        return next_point["fuel_pct"] - point["fuel_pct"] < FUEL_JUMP_PCT

    recent_readings = readings.filter(
        since("time", as_of, lookback) & (col("time") <= lit(as_of))
    )
    points = fuel_points(recent_readings)
    latest_runs = find_runs(points, has_no_refuel, keep=col("next").isNull())

    hours = micros_between("last.time", "time") / micros(HOUR)
    fuel_level = col("fuel_pct")
    burn_rate = col("burn_per_hour")
    depletion_rate = when(burn_rate > MIN_BURN_PER_HOUR, burn_rate)
    return (
        attach_runs(points, latest_runs)
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("points"),
            F.max("last.fuel_pct").alias("fuel_pct"),
            negative(regr_slope("fuel_pct", hours)).alias("burn_per_hour"),
            count_distinct("fuel_pct").alias("levels"),
        )
        .filter(col("levels") >= 3)
        .withColumn(
            "hours_to_low", clamp((fuel_level - LOW_FUEL_PCT) / depletion_rate, low=0.0)
        )
        .withColumn("hours_to_empty", fuel_level / depletion_rate)
        .drop("levels")
    )
