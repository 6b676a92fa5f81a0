"""Finding the routes that the fleet drives again and again, and the trips that stray from them.

A trip is the set of map cells that it passes, and trips with equal cells are handled as one path.
Paths are compared within the map tiles that hold most of them, which misses no pair of like paths.
The most typical paths become routes, and any number of them may share their ends or their streets.
"""

import sys
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    least,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetlake.functions.geo import (
    great_circle_km,
    grid_cell_columns,
    is_valid_position,
)
from fleetlake.functions.times import bucket_number
from fleetlake.operators.grid_graph import encode_cell_id, neighbourhood
from fleetlake.operators.joins import skew_safe_lookup_join
from fleetlake.operators.path_blocks import count_overlaps, compare_blocks, sizes
from fleetlake.operators.runs import attach_runs
from fleetlake.operators.trips import TRIP_GAP, trip_extents
from fleetlake.session import session_settings
from fleetlake.storage.scratch import drop_materialized, materialize

# Pickle the per-block functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dense tiles are salted into blocks of about this many paths. Does not affect results.
_PATHS_PER_SALT = 2048
# High enough that a trip halfway between two dissimilar paths gets under half the score of each.
_OVERLAP_POWER = 8
_COORDINATES = ("latitude", "longitude")
_TRIP = "struct<start_time: timestamp_ltz, vehicle_id: bigint>"
_STEP_SETTINGS = {
    # A step's shuffle files are never read again once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark estimates size from the trip and cell files, which are far smaller than in-memory rows.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@dataclass(frozen=True)
class RouteRules:
    """Thresholds for route detection.

    Two trips follow the same path if each has at least ``min_path_share`` of its cells in or
    adjacent to the other's, regardless of direction. A route needs at least ``min_cells`` cells
    and ``min_trips`` trips. At 250 cells per degree a cell is about 400 metres wide. A trip counts
    as deviating from a route if it shares ``min_stray_share`` or both endpoints with it, and as
    stationary if it stays within ``parked_km``.
    """

    cells_per_degree: int = 250
    min_path_share: float = 0.8
    min_stray_share: float = 0.5
    min_trips: int = 3
    min_cells: int = 5
    parked_km: float = 0.2


def match_routes(readings: DataFrame, rules: RouteRules) -> DataFrame:
    """Return one row per trip with its ``status`` and matched route.

    An ``on_route`` trip follows ``route_id``, which has ``route_trips`` such trips in total. An
    ``off_route`` trip deviates from that route and overlaps it by only ``path_share``. A
    ``one_off`` trip matches no route, and a ``stationary`` trip did not move.
    """
    with session_settings(readings.sparkSession, _STEP_SETTINGS):
        trips = materialize(_build_trip_paths(readings, rules))
        paths = trips.filter(~col("stationary") & (size("cells") >= rules.min_cells))
        matches = materialize(_match_closest_routes(paths, rules))

    is_on_route = col("path_share") >= rules.min_path_share
    routes = matches.groupBy("model").agg(
        xxhash64("model").alias("route_id"), count_if(is_on_route).alias("route_trips")
    )
    status = (
        when(is_on_route, "on_route")
        .when(~is_on_route, "off_route")
        .when(col("stationary"), "stationary")
        .otherwise("one_off")
    )
    with_routes = skew_safe_lookup_join(matches.hint("merge"), routes, ["model"])
    return (
        trips.hint("merge")
        .join(with_routes, "trip", "left")
        .select(
            "trip.vehicle_id",
            "trip.start_time",
            "end_time",
            status.alias("status"),
            "route_id",
            "route_trips",
            "path_share",
        )
    )


def _build_trip_paths(readings: DataFrame, rules: RouteRules) -> DataFrame:
    """Return each ``trip`` with its ``cells``, endpoint cells ``ends`` and ``stationary`` flag."""

    def to_cell_id(point: Column) -> Column:
        scaled = (point[name] * rules.cells_per_degree for name in _COORDINATES)
        return encode_cell_id(*map(floor, scaled))

    cell = encode_cell_id(*grid_cell_columns(rules.cells_per_degree)).alias("cell")
    visits = (
        readings.filter(is_valid_position())
        .groupBy("vehicle_id", bucket_number(TRIP_GAP, "time"), cell)
        .agg(
            F.min("time").alias("time"),
            *(F.min(name).alias(name) for name in _COORDINATES),
        )
    )
    south_west, north_east = (
        struct(*(agg_fn(name).alias(name) for name in _COORDINATES))
        for agg_fn in (F.min, F.max)
    )
    bbox_diagonal_km = great_circle_km(south_west, north_east).alias("across_km")
    displacement_km = great_circle_km(col("first"), col("last"))
    return (
        attach_runs(visits, materialize(trip_extents(readings)))
        .groupBy("vehicle_id", "first", "last")
        .agg(sort_array(collect_set("cell")).alias("cells"), bbox_diagonal_km)
        .select(
            struct(col("first.time").alias("start_time"), "vehicle_id").alias("trip"),
            col("last.time").alias("end_time"),
            "cells",
            array(to_cell_id(col("first")), to_cell_id(col("last"))).alias("ends"),
            (greatest("across_km", displacement_km) <= rules.parked_km).alias(
                "stationary"
            ),
        )
    )


def _corridor(cells: str) -> Column:
    return array_distinct(flatten(transform(cells, neighbourhood)))


def _with_path_share(pairs: DataFrame, paths: DataFrame) -> DataFrame:
    """Add ``path_share``, the smaller of the fractions of each path's cells near the other's.

    Every ``(trip, model)`` pair shuffles its cell arrays, so this is meant for one model per trip.
    """

    def coverage(cells: str, other_cells: str) -> Column:
        return size(array_intersect(_corridor(other_cells), cells)) / size(cells)

    cells = paths.select("trip", "cells")
    path_share = least(
        coverage("cells", "model_cells"), coverage("model_cells", "cells")
    )
    joined = pairs.join(cells, "trip").join(cells.toDF("model", "model_cells"), "model")
    return joined.select(*pairs.columns, path_share.alias("path_share"))


def _find_similar_paths(
    paths: DataFrame, min_share: float, models: DataFrame | None = None
) -> DataFrame:
    """Return ``(trip, model, path_share)`` for all pairs that share at least ``min_share``.

    ``models`` defaults to ``paths``.
    """

    def emit_pairs(left: pa.Table, right: pa.Table, shares: np.ndarray) -> pa.Table:
        rows, columns = np.nonzero(shares)
        pairs = [
            left["trip"].take(rows),
            right["trip"].take(columns),
            shares[rows, columns],
        ]
        return pa.table(pairs, ["trip", "model", "path_share"])

    inputs = (
        df["trip", "cells"] for df in (paths, paths if models is None else models)
    )
    output_schema = f"trip {_TRIP}, model {_TRIP}, path_share double"
    return compare_blocks(
        *inputs, min_share, _PATHS_PER_SALT, emit_pairs, output_schema
    )


def _score_paths(paths: DataFrame, min_share: float) -> DataFrame:
    """Count each path's similar trips (``takers``) and score it by their overlap (``standing``)."""

    def score_block(left: pa.Table, right: pa.Table, shares: np.ndarray) -> pa.Table:
        rows, columns = np.nonzero(shares)
        overlap = count_overlaps(left["cells"], right["cells"])[rows, columns]
        jaccard = overlap / (
            sizes(left["cells"])[rows] + sizes(right["cells"])[columns] - overlap
        )
        # Integer weights keep the sum deterministic regardless of aggregation order.
        weights = np.rint(1e6 * jaccard**_OVERLAP_POWER).astype(np.int64)
        trip_counts = right["trips"].to_numpy()[columns]
        matched_rows, offsets = np.unique(rows, return_index=True)
        sums = (
            np.add.reduceat(values, offsets)
            for values in (weights * trip_counts, trip_counts)
        )
        return pa.table(
            [left["trip"].take(matched_rows), *sums], ["trip", "standing", "takers"]
        )

    output_schema = f"trip {_TRIP}, standing bigint, takers bigint"
    scores = compare_blocks(
        paths, paths, min_share, _PATHS_PER_SALT, score_block, output_schema
    )
    return scores.groupBy("trip").agg(
        *(F.sum(name).alias(name) for name in ("standing", "takers"))
    )


def _select_best_models(
    paths: DataFrame, models: DataFrame, min_share: float
) -> DataFrame:
    """Return ``(trip, trips, model)`` with each path's highest-scoring similar model.

    Models are ranked by ``standing``, with ties broken by the latest trip.
    """

    def select_best_in_block(
        left: pa.Table, right: pa.Table, shares: np.ndarray
    ) -> pa.Table:
        candidates = right.select(["standing", "trip"])
        keys = candidates.flatten()
        sort_order = pc.sort_indices(
            keys, [(name, "descending") for name in keys.column_names]
        )
        rows, ranks = np.nonzero(
            (shares > 0).take(sort_order.to_numpy().astype(np.int64), axis=1)
        )
        matched_rows, offsets = np.unique(rows, return_index=True)
        matched = left.select(["trip", "trips"]).take(matched_rows)
        best = candidates.take(sort_order.take(ranks[offsets]))
        return pa.table(
            matched.columns + best.columns, ["trip", "trips", "standing", "model"]
        )

    output_schema = f"trip {_TRIP}, trips bigint, standing bigint, model {_TRIP}"
    return (
        compare_blocks(
            paths,
            models,
            min_share,
            _PATHS_PER_SALT,
            select_best_in_block,
            output_schema,
        )
        .groupBy("trip", "trips")
        .agg(F.max(struct("standing", "model"))["model"].alias("model"))
    )


def _cluster_paths(paths: DataFrame, rules: RouteRules) -> DataFrame:
    """Cluster distinct paths, weighted by ``trips``, into routes and return ``(trip, model)``.

    A path's score is its count of similar trips weighted by overlap, so the most typical path
    scores highest. Paths with at least ``min_trips`` similar trips are candidates, and each path
    votes for its highest-scoring similar candidate. A candidate with its own vote and enough total
    votes becomes a route, and its similar paths are assigned to it. This repeats on the unassigned
    paths until no candidates remain.

    The number of similar pairs is quadratic in a route's paths, so each step recomputes them and
    materializes only one row per path.
    """
    min_share = rules.min_path_share
    has_min_trips = col("takers") >= rules.min_trips
    has_self_vote = bool_or(col("trip") == col("model")).alias("own_vote")
    assignments = [paths.select("trip", col("trip").alias("model")).limit(0)]
    unassigned, temp_dfs = paths, []
    while True:
        candidates = materialize(
            unassigned.join(
                _score_paths(unassigned, min_share).filter(has_min_trips), "trip"
            )
        )
        if candidates.isEmpty():
            drop_materialized(candidates, *temp_dfs)
            return reduce(DataFrame.union, assignments)
        votes = materialize(_select_best_models(unassigned, candidates, min_share))
        vote_counts = votes.groupBy("model").agg(
            F.sum("trips").alias("takers"), has_self_vote
        )
        model_keys = vote_counts.filter(has_min_trips & col("own_vote")).select(
            col("model").alias("trip")
        )
        models = materialize(candidates.join(model_keys, "trip", "left_semi"))
        assigned = materialize(
            _select_best_models(unassigned, models, min_share)["trip", "model"]
        )
        assignments.append(assigned)
        # Similar-trip counts only decrease, so a path with no candidate now will never have one.
        remaining = votes.join(assigned, "trip", "left_anti")
        unassigned = materialize(unassigned.join(remaining, "trip", "left_semi"))
        drop_materialized(candidates, votes, models, *temp_dfs)
        temp_dfs = [unassigned]


def _match_closest_routes(paths: DataFrame, rules: RouteRules) -> DataFrame:
    """Return ``(trip, model, path_share)`` for trips that follow or deviate from a route.

    A trip that follows no route is compared with every route it could sufficiently overlap, and
    with one route that has the same endpoints.
    """
    distinct_paths = materialize(
        paths.groupBy("cells").agg(
            F.max("trip").alias("trip"), count("*").alias("trips")
        )
    )

    def expand_to_trips(pairs: DataFrame) -> DataFrame:
        models = pairs.join(distinct_paths, "trip").drop("trip")
        return paths.join(models, "cells").select(pairs.columns)

    def select_closest(pairs: DataFrame) -> DataFrame:
        best_match = F.max(struct("path_share", "model")).alias("closest")
        return pairs.groupBy("trip").agg(best_match).select("trip", "closest.*")

    assignments = _cluster_paths(distinct_paths, rules)
    on_route = materialize(_with_path_share(expand_to_trips(assignments), paths))
    routes = materialize(on_route.groupBy("model").count())

    models = distinct_paths.join(
        routes.select(col("model").alias("trip")), "trip", "left_semi"
    )
    unassigned = materialize(distinct_paths.join(assignments, "trip", "left_anti"))
    overlap_matches = select_closest(
        _find_similar_paths(unassigned, rules.min_stray_share, materialize(models))
    )
    endpoint_matches = _match_routes_by_endpoints(paths, routes).join(
        on_route, "trip", "left_anti"
    )
    off_route = expand_to_trips(overlap_matches).unionByName(
        _with_path_share(endpoint_matches, paths)
    )
    return on_route.unionByName(select_closest(off_route))


def _match_routes_by_endpoints(paths: DataFrame, routes: DataFrame) -> DataFrame:
    """Return ``(trip, model)`` for the most frequent route with the same or adjacent endpoints."""
    start_cell, end_cell = (
        explode(neighbourhood(col("ends")[index])) for index in (0, 1)
    )
    top_routes = (
        routes.join(paths.withColumnRenamed("trip", "model"), "model")
        .withColumn("one", start_cell)
        .withColumn("other", end_cell)
        .groupBy(sort_array(array("one", "other")).alias("ends"))
        .agg(F.max(struct("count", "model"))["model"].alias("model"))
    )
    trip_endpoints = paths.select("trip", sort_array("ends").alias("ends"))
    return skew_safe_lookup_join(trip_endpoints, top_routes, ["ends"]).drop("ends")
