"""Incident, fault and trip detection on short time series with hand-computed expected results."""

from datetime import date

import pytest

from fleetlake.functions.times import MINUTE, SECOND
from fleetlake.operators import charts, incidents, places, quality, trips
from fleetlake.operators.encounters import find_encounters
from tests.rows import at, make_df, make_reading, values

MIDNIGHT = at("00:00:00")


def make_series_df(spark, measure, points):
    """Build a DataFrame of one vehicle's readings from (seconds after midnight, value) pairs."""
    rows = [
        make_reading(MIDNIGHT + seconds * SECOND, **{measure: value})
        for seconds, value in points
    ]
    return make_df(spark, rows)


def test_fuel_jumps_exclude_gradual_drain(spark):
    drain = [(600 * step, 90 - step) for step in range(30)]
    levels = [(-600, 85), *drain, (30_000, -1), (90_000, 56), (90_000, 99)]
    jumps_df = incidents.find_fuel_jumps(make_series_df(spark, "fuel", levels))
    actual = values(jumps_df, "kind", "fuel_before", "fuel_after")
    assert actual == [("loss", 61, 56), ("refuel", 85, 90)]


def test_overheat_episode_spans_error_codes_and_midnight_but_splits_on_normal_temp_or_gap(
    spark,
):
    temps = [
        (-30, 106),
        (0, 215),
        (30, 110),
        (30, 80),
        (40, 105),
        (50, 107),
        (110.000001, 108),
    ]
    episodes_df = incidents.find_overheat_episodes(make_series_df(spark, "temp", temps))
    assert values(episodes_df, "peak_temp", "points") == [(107, 1), (108, 1), (110, 2)]


def test_stuck_sensor_two_minute_threshold_is_inclusive(spark):
    temps = [
        (-60, 88),
        (0, 88),
        (30, None),
        (60, 88),
        (70, 90),
        (130, 90),
        (189.999999, 90),
    ]
    stuck_df = quality.find_stuck_temperature_runs(make_series_df(spark, "temp", temps))
    assert values(stuck_df) == [(1, MIDNIGHT - MINUTE, MIDNIGHT + MINUTE, 88, 3)]


def test_daily_usage_assigns_interval_spanning_midnight_to_start_date(spark):
    speeds = [(-80, 0), (-20, 120), (40, 50), (101, 30)]
    assert values(trips.daily_usage(make_series_df(spark, "speed", speeds))) == [
        (1, date(2025, 3, 10), 60, 60, 60, pytest.approx(2)),
        (1, date(2025, 3, 11), 0, 0, 0, 0),
    ]


def test_trip_distance_excludes_implausible_legs(spark):
    track = [
        (0, (1.0, 5)),
        (300, (1.01, 5)),
        (310, (9.0, 5)),
        (320, (0, 0)),
        (610.5, (1.0, 5)),
    ]
    actual = values(
        trips.trips(make_series_df(spark, "position", track)), "points", "distance_km"
    )
    assert actual == [(1, 0), (3, pytest.approx(1.11195, abs=1e-5))]


def test_travel_time_uses_lower_median_per_cell_transition(spark):
    def make_track(vehicle, *seconds):
        cells = ((0.505, 0.505 + step / 100) for step in range(len(seconds)))
        return [
            make_reading(MIDNIGHT + s * SECOND, vehicle, position=next(cells))
            for s in seconds
        ]

    readings_df = make_df(
        spark, make_track(1, 0, 10, 50, 111) + make_track(2, 0, 30, 35)
    )
    assert values(places.hub_travel_times(readings_df)) == [
        (50, 50, 0),
        (50, 51, 10_000_000),
        (50, 52, 15_000_000),
    ]


def test_gaps_are_filled_only_between_observed_minutes(spark):
    speeds_df = make_series_df(
        spark, "speed", [(-1, 99), (60, 10), (130, None), (240, 40)]
    )
    filled_df = charts.gapfilled_speed(
        speeds_df, MIDNIGHT - SECOND, MIDNIGHT + 5 * MINUTE
    )
    assert [row[1:] for row in values(filled_df, "bucket", "avg_speed", "source")] == [
        (None, "none"),
        (10, "observed"),
        (20, "interpolated"),
        (30, "interpolated"),
        (40, "observed"),
        (None, "none"),
    ]


def test_encounters_are_detected_across_antimeridian_and_pole(spark):
    positions_by_time = {
        "10:00:00": ((5.0, 179.9995), (5.0, -179.9995)),
        "10:00:30": ((5.0, 170.0), (5.0, 170.003)),
        "10:01:00": ((89.9995, 0.0), (89.9995, 180.0)),
        "10:02:10": ((5.0, 5.0), (5.0, 5.0)),
    }
    rows = [
        make_reading(time, vehicle, position=position)
        for time, positions in positions_by_time.items()
        for vehicle, position in enumerate(positions)
    ]
    later_in_slot = make_reading("10:02:19", 1, position=(6.0, 6.0))
    actual = values(find_encounters(make_df(spark, [*rows, *rows, later_in_slot])))
    assert actual == [
        (0, 1, at("10:00:00"), at("10:01:00"), 2, pytest.approx(110.77, abs=0.01)),
        (0, 1, at("10:02:10"), at("10:02:10"), 1, 0),
    ]
