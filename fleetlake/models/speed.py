"""Forecast each vehicle's mean speed one minute ahead."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt

from fleetlake.functions.numbers import clamp
from fleetlake.functions.sensors import SENSOR_RANGES, first_last_in_minute, plausible
from fleetlake.functions.times import MINUTE, time_bucket
from fleetlake.models.linear import fit_least_squares, linear_score
from fleetlake.models.registry import Parameters
from fleetlake.operators.running import with_minute_window_columns

FEATURES = (
    "previous_speed",
    "opening_speed",
    "closing_speed",
    "top_speed",
    "speed_before_that",
)


def speed_examples(readings: DataFrame) -> DataFrame:
    """Return each minute's ``avg_speed`` with lagged ``FEATURES`` from the previous two minutes.

    A minute is dropped if the immediately preceding minute has no speed reading.
    """

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        def lag(column: str, minutes: int = 1) -> Column:
            return F.max(column).over(window.rangeBetween(-minutes, -minutes))

        return {
            "previous_speed": lag("avg_speed"),
            "opening_speed": lag("first"),
            "closing_speed": lag("last"),
            "top_speed": lag("top"),
            "speed_before_that": coalesce(lag("avg_speed", 2), lag("avg_speed")),
        }

    first, last = first_last_in_minute("speed_kph")
    minute_stats = (
        readings.filter(plausible("speed_kph"))
        .groupBy("vehicle_id", time_bucket(MINUTE, "time").alias("bucket"))
        .agg(
            avg("speed_kph").alias("avg_speed"),
            F.max("speed_kph").alias("top"),
            first.alias("first"),
            last.alias("last"),
        )
    )
    return (
        with_minute_window_columns(minute_stats, build_lag_features, before=2)
        .filter(col("previous_speed").isNotNull())
        .select("vehicle_id", "bucket", "avg_speed", *FEATURES)
    )


def fit_speed(examples: DataFrame, train_before: datetime) -> Parameters:
    """Fit on the speed delta, so that a model with no training data predicts no change."""
    training = examples.filter(col("bucket") <= lit(train_before - MINUTE))
    labelled = training.withColumn("change", col("avg_speed") - col("previous_speed"))
    return fit_least_squares(labelled, FEATURES, "change")


def forecast_speed(examples: DataFrame, model: Parameters) -> DataFrame:
    """Return the previous, actual and forecast speed for each example."""
    forecast = clamp(
        col("previous_speed") + linear_score(model), *SENSOR_RANGES["speed_kph"]
    )
    return examples.select(
        "vehicle_id",
        "bucket",
        "previous_speed",
        "avg_speed",
        forecast.alias("forecast_speed"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the example count, the forecast RMSE and the RMSE of a no-change baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("avg_speed"), 2)))

    metrics = forecasts.agg(
        count("*").alias("examples"),
        rmse("forecast_speed").alias("rmse"),
        rmse("previous_speed").alias("rmse_of_no_change"),
    )
    return metrics.first().asDict()
