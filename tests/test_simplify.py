"""Compare simplified tracks with a reference Douglas-Peucker implementation."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from fleetlake.functions.times import MINUTE, SECOND
from fleetlake.operators import simplify
from fleetlake.operators.simplify import simplify_tracks
from fleetlake.plans import steps_sql, vehicles
from fleetlake.session import session_settings
from tests.compare import run_sql
from tests.rows import at, make_df, make_reading, values

DEGREES_PER_METRE = 1 / 111195


def split_tracks(points):
    """Split sorted (vehicle, time, latitude, longitude) points by vehicle and at gaps over 5 minutes."""
    tracks = [[points[0]]]
    for previous, point in pairwise(points):
        if point[0] != previous[0] or point[1] - previous[1] > 5 * MINUTE:
            tracks.append([])
        tracks[-1].append(point)
    return tracks


def farthest(track, left, right):
    """Return the distance in metres and the index of the point farthest from a segment."""
    lon_scale = math.cos(math.radians(track[0][2]))

    def compute_offset(index):
        delta_lat, delta_lon = (track[index][n] - track[left][n] for n in (2, 3))
        return delta_lat / DEGREES_PER_METRE, delta_lon * lon_scale / DEGREES_PER_METRE

    def compute_distance(index):
        (y, x), (dy, dx) = compute_offset(index), compute_offset(right)
        projection = (
            min(1, max(0, (y * dy + x * dx) / (dy * dy + dx * dx))) if dy or dx else 0
        )
        return math.hypot(y - projection * dy, x - projection * dx)

    return max(
        ((compute_distance(index), index) for index in range(left + 1, right)),
        default=(0, None),
    )


def plain_count(track):
    retained_indexes = {0, len(track) - 1}
    segments = [(0, len(track) - 1)]
    while segments:
        left, right = segments.pop()
        distance_m, index = farthest(track, left, right)
        if distance_m > 25:
            retained_indexes.add(index)
            segments += [(left, index), (index, right)]
    return len(retained_indexes)


def assert_valid_simplification(points, simplified):
    assert len(simplified) == len(set(simplified)) and set(simplified) <= set(points)
    simplified, tracks = set(simplified), split_tracks(points)
    for track in tracks:
        indexes = [index for index, point in enumerate(track) if point in simplified]
        assert (indexes[0], indexes[-1]) == (0, len(track) - 1)
        assert all(
            farthest(track, *endpoints)[0] <= 25 for endpoints in pairwise(indexes)
        )
    assert len(simplified) <= 2 * sum(map(plain_count, tracks))


@pytest.mark.parametrize("export", ["medium_export", "awkward_export"])
def test_simplification_stays_within_tolerance_and_point_count_bound(
    spark, request, export
):
    data_dir = request.getfixturevalue(export)
    valid_readings = run_sql(
        f"SELECT * FROM vehicle_telemetry WHERE {steps_sql.VALID_POSITION}", data_dir
    )
    positions_by_key = defaultdict(list)
    for row in valid_readings.to_pylist():
        positions_by_key[row["vehicle_id"], row["time"]].append(
            (row["latitude"], row["longitude"])
        )
    points = sorted(key + min(positions) for key, positions in positions_by_key.items())
    assert_valid_simplification(
        points, values(vehicles.track_simplification(spark, data_dir))
    )


SHAPES = {
    "parked": lambda step: (0, 0),
    "straight": lambda step: (30 * step, 10 * step),
    "gentle bend": lambda step: (5 * step, 90 * math.sin(step / 300)),
    "winding": lambda step: (40 * step, 300 * math.sin(step / 3)),
    "widening zigzag": lambda step: (0, (-1) ** step * (100 + 20 * step)),
}


def generate_track(shape, length, jitter, interval):
    rng = random.Random(10)
    for step in range(length):
        north, east = (metres + rng.uniform(-jitter, jitter) for metres in shape(step))
        yield 1, at(
            "08:00:00"
        ) + step * interval, 60 + north * DEGREES_PER_METRE, 2 * east * DEGREES_PER_METRE


def make_readings_df(spark, points):
    return make_df(
        spark, [make_reading(point[1], position=point[2:]) for point in points]
    )


@pytest.mark.parametrize("shape", SHAPES)
def test_simplification_is_independent_of_segment_size(spark, shape):
    points = list(generate_track(SHAPES[shape], 1500, 3, 10 * SECOND))
    df = make_readings_df(spark, points)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        small, medium, unsplit = (
            values(simplify_tracks(df, 25.0, n)) for n in (25, 500, 5000)
        )
    assert small == medium == unsplit
    assert_valid_simplification(points, unsplit)


def test_long_straight_track_with_jitter_and_duplicates_reduces_to_endpoints(spark):
    points = list(generate_track(lambda step: (10 * step, 0), 100_001, 15, SECOND))
    points[0], points[-1] = (*points[0][:3], 0.0), (*points[-1][:3], 0.0)
    df = make_readings_df(spark, points + points[500:501] * 100_000)
    assert values(simplify_tracks(df, 25.0)) == [points[0], points[-1]]


def test_stalled_track_does_not_block_splitting_other_tracks(spark, monkeypatch):
    original_thin_in_tasks = simplify._thin_in_tasks
    segments = []

    def thin_in_tasks_spy(points, tolerance):
        segments.extend(points.groupBy("vehicle_id", "first").count().collect())
        return original_thin_in_tasks(points, tolerance)

    rows = [
        make_reading(point[1], vehicle, position=point[2:])
        for vehicle, length in ((1, 300), (2, 42))
        for point in generate_track(SHAPES["widening zigzag"], length, 3, 10 * SECOND)
    ]
    expected = values(simplify_tracks(make_df(spark, rows), 25.0))
    monkeypatch.setattr(simplify, "_thin_in_tasks", thin_in_tasks_spy)
    assert values(simplify_tracks(make_df(spark, rows), 25.0, 25)) == expected
    assert (
        max(segment["count"] for segment in segments if segment["vehicle_id"] == 2)
        <= 25
    )
