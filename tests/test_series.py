"""Compare the skew-safe time series operators with plain Python loops over each full series."""

import math
import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetlake.functions.numbers import floor_div
from fleetlake.functions.times import DAY, MINUTE, SECOND, is_within_duration
from fleetlake.operators.quantiles import exact_percentiles
from fleetlake.operators.running import (
    with_minute_window_columns,
    running_max,
    running_sum,
)
from fleetlake.operators.runs import attach_runs, find_runs
from tests.rows import at, make_df, make_reading, values


@pytest.fixture(scope="module")
def series():
    rng = random.Random(5)
    start = at("1969-12-31 23:30:00")
    return {
        vehicle: [
            (start + seconds * SECOND, float(rng.randint(0, 5)))
            for seconds in accumulate(
                rng.choices((1, 20, 60, 61, 900), (5, 9, 3, 1, 1), k=size)
            )
        ]
        for vehicle, size in enumerate((1, 2, 40, 300))
    }


@pytest.fixture(scope="module")
def points(spark, series):
    rows = [
        make_reading(time, vehicle, speed)
        for vehicle in series
        for time, speed in series[vehicle]
    ]
    return make_df(spark, rows).select("vehicle_id", "time", "speed_kph")


def smooth(point, following):
    is_similar_speed = F.abs(following["speed_kph"] - point["speed_kph"]) < 4
    return is_similar_speed & is_within_duration(
        MINUTE, point["time"], following["time"]
    )


def compute_expected_runs(points):
    runs = [[points[0]]]
    for previous, point in pairwise(points):
        if abs(point[1] - previous[1]) >= 4 or point[0] - previous[0] > MINUTE:
            runs.append([])
        runs[-1].append(point)
    return runs


@pytest.mark.parametrize("least_points", [1, 4])
@pytest.mark.parametrize("slice_width", [SECOND, 2 * MINUTE, DAY])
def test_runs_are_independent_of_slice_width(series, points, slice_width, least_points):
    expected = []
    for vehicle, vehicle_points in series.items():
        runs = compute_expected_runs(vehicle_points)
        for run, next_run in zip(runs, [*runs[1:], None], strict=True):
            times, speeds = zip(*run, strict=True)
            total_variation = sum(abs(b - a) for a, b in pairwise(speeds))
            next_start = next_run[0][0] if next_run else None
            if len(run) >= least_points:
                expected.append(
                    (
                        vehicle,
                        times[0],
                        times[-1],
                        next_start,
                        len(run),
                        max(speeds),
                        total_variation,
                    )
                )

    runs_df = find_runs(
        points,
        smooth,
        peaks={"top": "speed_kph"},
        legs={"swing": lambda a, b: F.abs(b["speed_kph"] - a["speed_kph"])},
        keep=col("points") >= least_points,
        slice_width=slice_width,
    )
    time_columns = {name: col(name)["time"] for name in ("first", "last", "next")}
    assert values(runs_df.withColumns(time_columns)) == expected


def test_attach_runs_joins_each_point_to_its_run(series, points):
    expected = [
        (vehicle, time, len(run))
        for vehicle, vehicle_points in series.items()
        for run in compute_expected_runs(vehicle_points)
        for time, _ in run
    ]
    result_df = attach_runs(points, find_runs(points, smooth), MINUTE)
    assert values(result_df, "vehicle_id", "time", "points") == expected


@pytest.mark.parametrize(("running", "step"), [(running_sum, None), (running_max, max)])
def test_running_aggregates_accumulate_across_blocks(spark, running, step):
    rng = random.Random(6)
    positions = sorted(rng.sample(range(-300, 300), 80))
    amounts = [rng.randint(-50, 50) + position for position in positions]
    df = spark.createDataFrame(
        zip(positions, amounts, strict=True), "at bigint, amount bigint"
    )
    result_df = running(df, ["amount"], ["at"], floor_div(col("at"), 16))
    assert values(result_df) == list(
        zip(positions, accumulate(amounts, step), strict=True)
    )


def test_minute_windows_span_midnight(spark):
    offsets = [-1441, -1440, -4, -3, -1, 0, 1, 2, 7]
    rows = [(1, at("00:00:00") + offset * MINUTE) for offset in offsets]
    minutes_df = spark.createDataFrame(rows, "vehicle_id bigint, bucket timestamp")
    result_df = with_minute_window_columns(
        minutes_df,
        lambda window: {"near": F.count("*").over(window.rangeBetween(-3, 2))},
        3,
        2,
    )
    expected = [
        sum(-3 <= other - offset <= 2 for other in offsets) for offset in offsets
    ]
    assert [count for _, count in values(result_df, "bucket", "near")] == expected


def test_percentiles_are_exact_for_ties_extremes_and_dense_bins(spark):
    rng = random.Random(7)
    rows = [(0, 5)] + [(1, 0)] * 200 + [(2, -(2**62)), (2, 2**62), (2, -1), (2, 1)]
    rows += [(3, 10**15 + rng.randrange(10**8)) for _ in range(500)]
    rows += [(4, round(rng.gauss(0, 30))) for _ in range(333)]
    groups = defaultdict(list)
    for key, value in sorted(rows):
        groups[key].append(value)

    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = [
        (key, len(group), sum(value < 0 for value in group))
        + tuple(
            group[math.ceil(len(group) * percentile / 100) - 1]
            for percentile in percentiles.values()
        )
        for key, group in groups.items()
    ]
    df = spark.createDataFrame(rows, "key int, value bigint")
    result_df = exact_percentiles(
        df, ["key"], "value", percentiles, {"negative": col("value") < 0}
    )
    assert values(result_df) == expected
