"""Jobs that train and apply the fleet's models. Parameters are saved to the ``models`` table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetlake.functions.times import DAY, floor_timestamp
from fleetlake.models import anomalies, fuel, overheat, speed, styles
from fleetlake.models.registry import save_model
from fleetlake.operators.rollup import rollup_readings
from fleetlake.plans.steps import AS_OF
from fleetlake.sources.exports import read_telemetry
from fleetlake.storage.scratch import materialize
from fleetlake.storage.store import Store

# The AS_OF day and the day before it are held out from training.
HELD_OUT_FROM = floor_timestamp(AS_OF, DAY) - DAY


def fuel_burn_model(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Regress fuel burn on speed and compare actual with expected burn for each vehicle."""
    examples = materialize(fuel.build_burn_examples(read_telemetry(spark, data_dir)))
    model = fuel.fit_burn_model(examples)
    save_model(Store(spark, root), "fuel_burn", model)
    return fuel.compare_burn_to_model(examples, model)


def fuel_runout_forecast(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast how long each vehicle can drive until the low-fuel alert and until empty."""
    return fuel.forecast_fuel_depletion(read_telemetry(spark, data_dir), as_of)


def overheat_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    train_before: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Train a model to predict overheating five minutes ahead, and score the holdout set."""
    examples = materialize(overheat.overheat_examples(read_telemetry(spark, data_dir)))
    model = overheat.fit_overheat(examples, train_before)
    scores = overheat.overheat_risk(
        examples.filter(col("bucket") >= lit(train_before)), model
    )
    save_model(
        Store(spark, root),
        "overheat_risk",
        model,
        overheat.evaluate_risk_scores(scores),
    )
    return scores


def speed_forecast_model(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    train_before: datetime = HELD_OUT_FROM,
) -> DataFrame:
    """Train a model to predict mean speed one minute ahead, and return its holdout forecasts."""
    examples = materialize(speed.speed_examples(read_telemetry(spark, data_dir)))
    model = speed.fit_speed(examples, train_before)
    forecasts = speed.forecast_speed(
        examples.filter(col("bucket") >= lit(train_before)), model
    )
    save_model(
        Store(spark, root), "speed_forecast", model, speed.evaluate_forecasts(forecasts)
    )
    return forecasts


def driving_style_clusters(
    spark: SparkSession, data_dir: str, *, root: str | None = None, clusters: int = 3
) -> DataFrame:
    """Cluster vehicles by driving speed, idle time and speeding frequency."""
    profiles = materialize(styles.build_usage_profiles(read_telemetry(spark, data_dir)))
    model = styles.fit_clusters(profiles, clusters)
    save_model(Store(spark, root), "driving_styles", model)
    return styles.assign_clusters(profiles, model)


def sensor_anomaly_scores(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Flag anomalous combinations of speed and engine temperature per vehicle and minute."""
    rollup = rollup_readings(read_telemetry(spark, data_dir))
    features = materialize(anomalies.build_anomaly_features(rollup))
    model = anomalies.fit_gaussian(features)
    save_model(Store(spark, root), "sensor_anomalies", model)
    return anomalies.score_anomalies(features, model)
