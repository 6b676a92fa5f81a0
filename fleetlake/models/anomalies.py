"""Per-minute anomaly detection from the fleet's joint distribution of speed and engine temperature."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from fleetlake.models.linear import compute_moments
from fleetlake.models.registry import Parameters

# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
ANOMALY_THRESHOLD = 13.8

_SINGULARITY_TOLERANCE = 1e-12


def build_anomaly_features(rollup: DataFrame) -> DataFrame:
    """Select per-minute mean speed and temperature from a finalized rollup, dropping rows with nulls."""
    return rollup.select(
        "vehicle_id", "bucket", "avg_speed", "avg_engine_temp"
    ).dropna()


def fit_gaussian(features: DataFrame) -> Parameters:
    """Compute the mean and population covariance of speed and temperature."""
    means, covariance = compute_moments(features, ["avg_speed", "avg_engine_temp"])
    return {
        "speed_mean": float(means[0]),
        "temp_mean": float(means[1]),
        "speed_variance": float(covariance[0, 0]),
        "temp_variance": float(covariance[1, 1]),
        "covariance": float(covariance[0, 1]),
    }


def score_anomalies(features: DataFrame, model: Parameters) -> DataFrame:
    """Add the squared Mahalanobis distance as ``score``, null if the covariance is singular."""
    centered_speed = col("avg_speed") - model["speed_mean"]
    centered_temp = col("avg_engine_temp") - model["temp_mean"]
    variance_product = model["speed_variance"] * model["temp_variance"]
    determinant = variance_product - model["covariance"] ** 2
    score = lit(None).cast("double")
    if determinant > _SINGULARITY_TOLERANCE * variance_product:
        score = (
            centered_speed * centered_speed * model["temp_variance"]
            - 2 * centered_speed * centered_temp * model["covariance"]
            + centered_temp * centered_temp * model["speed_variance"]
        ) / determinant
    is_anomaly = coalesce(col("score") > ANOMALY_THRESHOLD, lit(False))
    return features.withColumn("score", score).withColumn("is_anomaly", is_anomaly)
