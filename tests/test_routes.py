"""Test route matching on trips with known ground-truth routes."""

import math
import random
from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark.sql.functions import flatten, transform, xxhash64

from fleetlake.functions.times import HOUR, SECOND
from fleetlake.operators import path_blocks
from fleetlake.operators.grid_graph import neighbourhood
from fleetlake.operators.routes import (
    RouteRules,
    _find_similar_paths,
    _build_trip_paths,
    match_routes,
)
from fleetlake.plans import vehicles
from fleetlake.storage.scratch import materialize
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_same_rows
from tests.rows import at, make_df, make_reading, collect_records, values, write_export


def generate_trip(chance, vehicle, start, bulge, length=0.2):
    """Generate an eastbound trip from a depot on a cell corner, arcing ``bulge`` degrees north."""
    rows = []
    for step in range(101):
        lat = 36.0 + bulge * math.sin(math.pi * step / 100) + chance.gauss(0, 0.0002)
        lon = 10.0 + length * step / 100 + chance.gauss(0, 0.0002)
        position = {30: (0.0, 0.0), 50: (None, None), 70: (40.0, 12.0)}.get(
            step, (lat, lon)
        )
        rows.append(
            make_reading(start + 10 * step * SECOND, vehicle, position=position)
        )
    return rows + rows[:10]


def test_distinguishes_recurring_routes_and_flags_unmatched_trips(spark):
    rng = random.Random(11)
    scenarios = {
        "direct": (6, {"bulge": 0.0}),
        "northern": (4, {"bulge": 0.06}),
        "detour": (1, {"bulge": -0.08}),
        "elsewhere": (2, {"bulge": 0.0, "length": -0.2}),
    }
    scenario_by_start, rows = {}, []
    for scenario, (count, trip_kwargs) in scenarios.items():
        for vehicle in range(count):
            start = at("00:07:00") + len(scenario_by_start) * HOUR
            scenario_by_start[start] = scenario
            rows += generate_trip(rng, vehicle % 3, start, **trip_kwargs)

    trips = collect_records(match_routes(make_df(spark, rows), RouteRules()))
    assert Counter(
        (scenario_by_start[trip["start_time"]], trip["status"]) for trip in trips
    ) == {
        ("direct", "on_route"): 6,
        ("northern", "on_route"): 4,
        ("detour", "off_route"): 1,
        ("elsewhere", "one_off"): 2,
    }
    routes = {
        (trip["route_id"], scenario_by_start[trip["start_time"]], trip["route_trips"])
        for trip in trips
        if trip["status"] == "on_route"
    }
    assert sorted(route[1:] for route in routes) == [("direct", 6), ("northern", 4)]
    assert len({route[0] for route in routes}) == 2


def loop(chance, start, heading, radius):
    """Generate a circular trip through the depot, randomly clockwise or anticlockwise."""
    direction, rows = chance.choice((-1, 1)), []
    for step in range(121):
        angle = heading + direction * 2 * math.pi * step / 120
        lat = (
            36.0
            + radius * (math.sin(heading) - math.sin(angle))
            + chance.gauss(0, 0.0001)
        )
        lon = (
            10.0
            + radius * (math.cos(heading) - math.cos(angle))
            + chance.gauss(0, 0.0001)
        )
        rows.append(make_reading(start + 10 * step * SECOND, position=(lat, lon)))
    return rows


def out_and_back(start, length):
    longitudes = [10.0 + length * (1 - abs(step - 50) / 50) for step in range(101)]
    return [
        make_reading(start + 10 * n * SECOND, position=(36.001, lon))
        for n, lon in enumerate(longitudes)
    ]


def test_distinguishes_round_trips_and_stationary_trips_sharing_a_depot(spark):
    rng = random.Random(12)
    scenario_by_start = {}
    rows = []
    scenarios = {
        n: (10, partial(loop, rng, heading=n + 0.5, radius=0.04)) for n in range(6)
    }
    scenarios["parked"] = 3, partial(loop, rng, heading=0, radius=0)
    scenarios["long"] = 5, partial(out_and_back, length=0.15)
    scenarios["short"] = 3, partial(out_and_back, length=0.05)
    scenarios["broken off"] = 1, partial(out_and_back, length=0.1)
    for scenario, (count, make_trip) in scenarios.items():
        for _ in range(count):
            start = at("00:07:00") + len(scenario_by_start) * HOUR
            scenario_by_start[start] = scenario
            rows += make_trip(start)

    trips = collect_records(match_routes(make_df(spark, rows), RouteRules()))
    actual = {
        (scenario_by_start[t["start_time"]], t["status"], t["route_trips"])
        for t in trips
    }
    assert actual == {
        *((n, "on_route", 10) for n in range(6)),
        ("parked", "stationary", None),
        ("long", "on_route", 5),
        ("short", "on_route", 3),
        ("broken off", "off_route", 5),
    }
    assert len({trip["route_id"] for trip in trips} - {None}) == 8


def test_most_delivery_trips_are_on_route(spark, medium_export):
    status_counts = Counter(
        values(vehicles.delivery_tours(spark, medium_export), "status")
    )
    assert status_counts["on_route"] > status_counts.total() / 2


def test_each_trip_appears_once_and_route_trip_counts_match(spark, tmp_path):
    recurring_rows = [
        row
        for hour in range(3)
        for row in out_and_back(at("05:00:00") + hour * HOUR, 0.1)
    ]
    rows = generate_edge_case_tables()["vehicle_telemetry"] + recurring_rows
    export = write_export(tmp_path, files=3, vehicle_telemetry=rows)
    matched_df = vehicles.recurring_routes(spark, export)
    key_columns = ["vehicle_id", "start_time", "end_time"]
    all_trips_df = vehicles.trip_summary(spark, export)
    assert_same_rows(matched_df.select(key_columns), all_trips_df.select(key_columns))
    on_route_trips = collect_records(matched_df.filter("status = 'on_route'"))
    trip_counts = Counter(row["route_id"] for row in on_route_trips)
    assert on_route_trips and all(
        trip_counts[row["route_id"]] == row["route_trips"] >= 3
        for row in on_route_trips
    )


def test_trips_in_neighbouring_cells_form_a_route_without_a_common_cell(spark):
    start = at("08:00:00")
    rows = [
        make_reading(
            start + 10 * n * SECOND, lane, position=(36.002 + lane / 250, 10 + n / 500)
        )
        for lane in range(3)
        for n in range(50)
    ]
    trips = collect_records(match_routes(make_df(spark, rows), RouteRules()))
    assert [(trip["status"], trip["route_trips"]) for trip in trips] == [
        ("on_route", 3)
    ] * 3


def test_similar_pairs_routes_and_off_route_trips_match_brute_force(
    spark, medium_export, monkeypatch
):
    monkeypatch.setattr("fleetlake.operators.routes._PATHS_PER_SALT", 4)
    paths_df = materialize(
        _build_trip_paths(vehicles.read_telemetry(spark, medium_export), RouteRules())
        .filter("NOT stationary AND size(cells) >= 5")
        .withColumn("id", xxhash64("trip"))
        .withColumn("near", flatten(transform("cells", neighbourhood)))
    )
    matched_df = vehicles.recurring_routes(spark, medium_export)
    trip_cells_df = paths_df.select("trip.*", "id", "cells", "near")
    trips = {
        row.id: row
        for row in trip_cells_df.join(
            matched_df, ["vehicle_id", "start_time"]
        ).collect()
    }
    corridors = {trip_id: set(row.near) for trip_id, row in trips.items()}

    def compute_similarity(*pair):
        comparisons = (
            (trips[left].cells, corridors[right]) for left, right in (pair, pair[::-1])
        )
        return min(
            len(corridor.intersection(cells)) / len(cells)
            for cells, corridor in comparisons
        )

    similar_pairs = {
        (left, right)
        for left in trips
        for right in trips
        if compute_similarity(left, right) >= 0.8
    }
    actual = (
        _find_similar_paths(paths_df, 0.8)
        .select(xxhash64("trip"), xxhash64("model"))
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(similar_pairs)

    route_ids = {row.route_id for row in trips.values()} - {None}
    unmatched_ids = {
        trip_id for trip_id, row in trips.items() if row.status != "on_route"
    }
    assert route_ids and all(
        (trip_id, trips[trip_id].route_id) in similar_pairs
        for trip_id in trips.keys() - unmatched_ids
    )
    for trip_id in unmatched_ids:
        assert (
            sum((trip_id, other_id) in similar_pairs for other_id in unmatched_ids) < 3
        )
        max_similarity = max(
            compute_similarity(trip_id, route_id) for route_id in route_ids
        )
        assert max_similarity < 0.5 or trips[trip_id].path_share == max_similarity < 0.8


def generate_route_variants(count):
    """Generate trips along the same street, each ending in a different cell."""
    start = at("08:00:00")
    shared_path = [(36.002, 10.002 + n / 250) for n in range(20)]
    return [
        make_reading(start + 10 * n * SECOND, vehicle, position=position)
        for vehicle in range(count)
        for n, position in enumerate([*shared_path, (36.022 + vehicle / 250, 10.082)])
    ]


def test_high_volume_route_is_matched_without_materializing_trip_pairs(
    spark, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("fleetlake.operators.routes.materialize", materialize_spy)
    trips_df = match_routes(make_df(spark, generate_route_variants(150)), RouteRules())
    assert values(trips_df, "status", "route_trips") == [("on_route", 150)] * 150
    assert max(row_counts) == 150


def test_overlap_counts_are_exact_for_long_paths_with_low_memory_limit(monkeypatch):
    monkeypatch.setattr(path_blocks, "_MATRIX_BYTES", 2000)
    paths = [
        list(range(start, end))
        for start, end in ((0, 700), (300, 900), (5, 5), (899, 901))
    ]
    column = pa.chunked_array([paths[:1], paths[1:]])
    expected = [[len(set(left) & set(right)) for right in paths] for left in paths]
    assert path_blocks.count_overlaps(column, column).tolist() == expected


def test_broadcasts_only_hot_tiles_not_trips_or_cells(spark, monkeypatch):
    def get_plan_lines(df):
        return df._jdf.queryExecution().executedPlan().toString().splitlines()

    plan_lines = []

    def materialize_spy(df):
        plan_lines.extend(get_plan_lines(df))
        return materialize(df)

    monkeypatch.setattr("fleetlake.operators.routes.materialize", materialize_spy)
    plan_lines.extend(
        get_plan_lines(
            match_routes(make_df(spark, generate_route_variants(5)), RouteRules())
        )
    )
    broadcast_joins = [line for line in plan_lines if "BroadcastHashJoin" in line]
    assert broadcast_joins and all(
        "BroadcastHashJoin [tile#" in line for line in broadcast_joins
    )
