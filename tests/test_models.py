"""Test models for accuracy on held-out days, data leakage and handling of degenerate inputs."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from fleetlake.functions.times import MINUTE
from fleetlake.models import anomalies, overheat, speed, styles
from fleetlake.models.linear import fit_least_squares, fit_logistic, linear_score
from fleetlake.plans import models
from fleetlake.plans.models import HELD_OUT_FROM
from fleetlake.sources.exports import read_telemetry
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, values

OVERHEAT_OUTCOMES_SQL = """
    WITH minutes AS (
        SELECT vehicle_id, date_trunc('minute', time) AS bucket, max(engine_temp) AS peak
        FROM vehicle_telemetry WHERE engine_temp BETWEEN 70 AND 120 GROUP BY ALL
    )
    SELECT m.vehicle_id, m.bucket, max(later.peak) > 105 AS overheated
    FROM minutes m JOIN minutes later ON later.vehicle_id = m.vehicle_id
        AND later.bucket > m.bucket AND later.bucket <= m.bucket + INTERVAL 5 MINUTE
    WHERE m.peak <= 105 AND m.bucket >= '2025-03-10' GROUP BY ALL
"""
SPEED_PAIRS_SQL = """
    WITH minutes AS (
        SELECT vehicle_id, date_trunc('minute', time) AS bucket, avg(speed_kph) AS speed
        FROM vehicle_telemetry WHERE speed_kph BETWEEN 0 AND 120 GROUP BY ALL
    )
    SELECT m.vehicle_id, m.bucket, earlier.speed AS previous_speed, m.speed AS avg_speed
    FROM minutes m JOIN minutes earlier ON earlier.vehicle_id = m.vehicle_id
        AND earlier.bucket + INTERVAL 1 MINUTE = m.bucket
    WHERE m.bucket >= '2025-03-10'
"""


@pytest.mark.parametrize("speeds", [[0.1], [0.1] * 7, [0, 50, 0, 50], range(0, 120, 7)])
def test_least_squares_matches_numpy_even_when_rank_deficient(spark, speeds):
    rng = random.Random(12)
    rows = [(n, float(s), float(s * s), rng.random()) for n, s in enumerate(speeds)]
    design_matrix = np.array([(1, row[1], row[2]) for row in rows])
    expected = (
        design_matrix @ np.linalg.lstsq(design_matrix, [row[3] for row in rows])[0]
    )
    train_df = spark.createDataFrame(rows, "n int, s double, s2 double, y double")
    prediction = linear_score(fit_least_squares(train_df, ["s", "s2"], "y"))
    assert [
        value for _, value in values(train_df.select("n", prediction))
    ] == pytest.approx(expected)


def test_logistic_regression_handles_single_class_and_separable_data(spark):
    train_df = spark.range(8).select(
        col("id").cast("double").alias("x"), lit(1.0).alias("c")
    )
    single_class_model = fit_logistic(
        train_df.withColumn("y", lit(False)), ["x", "c"], "y"
    )
    assert single_class_model == {"intercept": pytest.approx(np.log(1 / 9))}
    separable_model = fit_logistic(
        train_df.withColumn("y", col("x") > 3), ["x", "c"], "y"
    )
    assert values(train_df.where(linear_score(separable_model) > 0), "x") == [
        4,
        5,
        6,
        7,
    ]


@pytest.mark.parametrize(
    ("job", "known", "in_range"),
    [
        (models.overheat_risk_model, OVERHEAT_OUTCOMES_SQL, "risk BETWEEN 0 AND 1"),
        (
            models.speed_forecast_model,
            SPEED_PAIRS_SQL,
            "forecast_speed BETWEEN 0 AND 120",
        ),
    ],
    ids=["overheat", "speed"],
)
def test_every_edge_case_example_gets_a_prediction(
    spark, awkward_export, job, known, in_range
):
    result_df = job(spark, awkward_export).where(in_range)
    assert_same_rows(
        result_df.select(result_df.columns[:-1]), run_sql(known, awkward_export)
    )


def perturb_readings_from(readings_df, start):
    should_perturb = col("time") >= start
    overrides = {"engine_temp": 119.0, "speed_kph": 3.0}
    return readings_df.withColumns(
        {c: when(should_perturb, v).otherwise(col(c)) for c, v in overrides.items()}
    )


@pytest.mark.parametrize(
    ("examples", "fit"),
    [
        (overheat.overheat_examples, overheat.fit_overheat),
        (speed.speed_examples, speed.fit_speed),
    ],
)
def test_training_ignores_readings_at_or_after_cutoff(
    spark, awkward_export, examples, fit
):
    readings_df = read_telemetry(spark, awkward_export)
    perturbed_df = perturb_readings_from(readings_df, HELD_OUT_FROM)
    expected = fit(examples(readings_df), HELD_OUT_FROM)
    assert fit(examples(perturbed_df), HELD_OUT_FROM) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("examples", "features", "reach"),
    [
        (overheat.overheat_examples, overheat.FEATURES, MINUTE),
        (speed.speed_examples, speed.FEATURES, 0 * MINUTE),
    ],
)
def test_features_do_not_leak_future_data(
    spark, medium_export, examples, features, reach
):
    readings_df = read_telemetry(spark, medium_export)
    minute = at("11:30:00")
    original, perturbed = (
        values(examples(df).where(col("bucket") == minute), "vehicle_id", *features)
        for df in (readings_df, perturb_readings_from(readings_df, minute + reach))
    )
    assert original and set(original) <= set(perturbed)


@pytest.mark.parametrize(
    "pairs",
    [
        [(1, 80)],
        [(1, 80.1), (2, 80.1), (4, 80.1)],
        [(0.1, 70.2), (0.2, 70.4), (0.7, 71.4)],
    ],
)
def test_singular_covariance_yields_null_scores(spark, pairs):
    rows = [tuple(map(float, pair)) for pair in pairs]
    minutes_df = spark.createDataFrame(rows, "avg_speed double, avg_engine_temp double")
    scored_df = anomalies.score_anomalies(
        minutes_df, anomalies.fit_gaussian(minutes_df)
    )
    assert set(values(scored_df, "score", "is_anomaly")) == {(None, False)}


def assert_valid_clusters(clustered_df):
    pdf = clustered_df.orderBy("avg_speed", "vehicle_id").toArrow().to_pandas()
    features = pdf[list(styles.FEATURES)].to_numpy()
    labels = pdf.cluster.to_numpy()
    num_clusters = min(3, len(np.unique(features, axis=0)))
    assert sorted(set(labels)) == list(range(num_clusters))
    assert pdf.groupby("cluster").avg_speed.mean().is_monotonic_increasing

    varying_features = features[:, np.ptp(features, axis=0) > 0]
    points = varying_features / varying_features.std(axis=0)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.98
    terciles = [group for group in np.array_split(points, 3) if len(group)]
    assert (
        assigned_sq_distances.sum()
        <= sum(((group - group.mean(axis=0)) ** 2).sum() for group in terciles) + 1e-9
    )


@pytest.mark.parametrize(
    "profiles",
    [
        [(50, 0, 0)],
        [(0.1, 0.1, 0)] * 7,
        [(10, 0, 0)] * 4 + [(90, 0, 0)],
        [(10, 0, 0)] * 9 + [(11, 0, 0), (90, 0, 0)],
        [(50, 0.1, 0), (50, 0.9, 0), (50, 0.5, 0)] * 3,
        [(speed, 0, 0) for speed in (0, 0, 0, 1, 99, 100, 100, 100)],
    ],
)
def test_few_distinct_profiles_populate_as_many_clusters_as_possible(spark, profiles):
    rows = [(vehicle, *map(float, profile)) for vehicle, profile in enumerate(profiles)]
    profiles_df = spark.createDataFrame(
        rows, ["vehicle_id", *styles.FEATURES]
    ).coalesce(1)
    assert_valid_clusters(
        styles.assign_clusters(profiles_df, styles.fit_clusters(profiles_df, 3))
    )
