"""Cluster vehicles by usage profile with k-means.

Centroids are initialized from equal-sized groups ordered by mean speed rather than at random.
Every iteration lowers the squared error, so the result is deterministic and never worse than
the initial split.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    struct,
)

from fleetlake.functions.sensors import SPEEDING_KPH, plausible
from fleetlake.models.linear import compute_moments
from fleetlake.models.registry import Parameters
from fleetlake.operators.running import running_sum

FEATURES = ("avg_speed", "idle_share", "fast_share")

# K-means has converged when at most this fraction of vehicles would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 300

Vector = list[float]


def build_usage_profiles(readings: DataFrame) -> DataFrame:
    """Compute each vehicle's mean speed and its fractions of idle and speeding readings."""
    speed = col("speed_kph")
    return (
        readings.filter(plausible("speed_kph"))
        .groupBy("vehicle_id")
        .agg(
            avg(speed).alias("avg_speed"),
            (count_if(speed == 0) / count("*")).alias("idle_share"),
            (count_if(speed > SPEEDING_KPH) / count("*")).alias("fast_share"),
        )
    )


def fit_clusters(profiles: DataFrame, num_clusters: int) -> Parameters:
    """Fit k-means; return weights as ``weight/<feature>`` and centroids as ``<cluster>/<feature>``.

    Clusters are numbered by ascending mean speed. There are fewer than ``num_clusters`` only if
    there are fewer distinct profiles. ``profiles`` is scanned once per iteration, so cache or
    materialize it.
    """
    variances = np.diag(compute_moments(profiles, FEATURES)[1]).tolist()
    weights = [1 / variance if variance else 0.0 for variance in variances]
    num_vehicles = profiles.count()
    centroids = (
        _run_kmeans(profiles, num_vehicles, num_clusters, weights)
        if num_vehicles
        else []
    )
    vectors = {"weight": weights, **dict(enumerate(centroids))}
    return {
        f"{name}/{feature}": value
        for name, vector in vectors.items()
        for feature, value in zip(FEATURES, vector, strict=True)
    }


def assign_clusters(profiles: DataFrame, model: Parameters) -> DataFrame:
    """Add a ``cluster`` column identifying the centroid nearest to each profile."""

    def get_vector(name: str | int) -> Vector:
        return [model[f"{name}/{feature}"] for feature in FEATURES]

    centroids = [
        get_vector(cluster_id) for cluster_id in range(len(model) // len(FEATURES) - 1)
    ]
    cluster = (
        _nearest_centroid(centroids, get_vector("weight"))["cluster"]
        if centroids
        else lit(0)
    )
    return profiles.withColumn("cluster", cluster)


def _run_kmeans(
    profiles: DataFrame, num_vehicles: int, num_clusters: int, weights: Vector
) -> list[Vector]:
    """Run Lloyd's algorithm: update each centroid to its cluster's mean until convergence."""
    centroids = _init_centroids(profiles, num_vehicles, num_clusters)
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        cluster = _nearest_centroid(centroids, weights)["cluster"]
        reassigned = (
            cluster != _nearest_centroid(prev_centroids, weights)["cluster"]
            if prev_centroids
            else lit(True)
        )
        cluster_stats = sorted(
            profiles.groupBy(cluster.alias("cluster"))
            .agg(
                count_if(reassigned).alias("moved"),
                array(*map(avg, FEATURES)).alias("mean"),
            )
            .collect()
        )
        if (
            sum(row.moved for row in cluster_stats)
            <= _CONVERGENCE_TOLERANCE * num_vehicles
        ):
            return prev_centroids

        means = [row.mean for row in cluster_stats]
        if len(means) < num_clusters and (
            outlier := _find_farthest_profile(profiles, means, weights)
        ):
            centroids = sorted([*means, outlier])
            prev_centroids = None
        else:
            ids_unchanged = len(means) == len(centroids) and means == sorted(means)
            centroids, prev_centroids = sorted(means), (
                centroids if ids_unchanged else None
            )
    raise RuntimeError(f"the clusters did not settle within {_MAX_ITERATIONS} steps")


def _nearest_centroid(centroids: list[Vector], weights: Vector) -> Column:
    """Return a struct of the nearest centroid's weighted squared ``distance`` and ``cluster``."""

    def squared_distance(centroid: Vector) -> Column:
        terms = zip(FEATURES, centroid, weights, strict=True)
        return expr(
            " + ".join(
                f"{w!r}D * pow({name} - {coord!r}D, 2)" for name, coord, w in terms
            )
        )

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _init_centroids(
    profiles: DataFrame, num_vehicles: int, num_clusters: int
) -> list[Vector]:
    """Return the means of equal-sized groups ordered by speed; earlier groups get any remainder."""
    sizes = [math.ceil((num_vehicles - i) / num_clusters) for i in range(num_clusters)]
    order_by = ["avg_speed", "vehicle_id"]
    speed_bucket = floor(col("avg_speed") * 100)
    ranked = running_sum(
        profiles.withColumn("rank", lit(1)), ["rank"], order_by, speed_bucket
    )
    group_id = sum((col("rank") > end).cast("int") for end in np.cumsum(sizes).tolist())
    group_means = ranked.groupBy(group_id).agg(array(*map(avg, FEATURES)).alias("mean"))
    return [row.mean for row in sorted(group_means.collect())]


def _find_farthest_profile(
    profiles: DataFrame, centroids: list[Vector], weights: Vector
) -> Vector | None:
    """Return the profile farthest from its nearest centroid, to seed a new cluster.

    Return ``None`` if every profile coincides with a centroid.
    """
    distance = _nearest_centroid(centroids, weights)["distance"]
    candidate = struct(distance.alias("distance"), array(*FEATURES).alias("profile"))
    farthest = profiles.agg(F.max(candidate)).first()[0]
    return (
        None if math.isclose(farthest.distance, 0, abs_tol=1e-20) else farthest.profile
    )
