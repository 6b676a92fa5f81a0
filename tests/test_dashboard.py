"""Tests for the dashboard queries, using a few readings with hand-computed expected results."""

import re

import pytest

from fleetlake.functions.times import HOUR
from fleetlake.plans import catalog, dashboard, rollups
from fleetlake.plans.steps import AS_OF
from tests.compare import get_physical_plan
from tests.rows import at, make_reading, collect_records, values, write_export

READINGS = [
    make_reading("2025-03-04 11:59:59", 1, 10, 90, 80),
    make_reading("11:00:30", 1, 30, 20, 85),
    make_reading("11:00:45", 1, 50, 14, 87),
    make_reading("11:55:30", 1, 60, 10, 90),
    make_reading("11:55:50", 1, 80, 95, 110),
    make_reading("11:55:00", 2, None, 15, 105),
    make_reading("11:55:59.999999", 2, 40),
    make_reading("11:56:00", 3),
    make_reading("12:00:00", 4, 70, 9, 95),
    make_reading("12:00:00", 4, 90, 8, 97),
    make_reading("12:05:00", 2, 100, 50, 99),
]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("by-hand"), vehicle_telemetry=READINGS)


def test_rollup_ignores_nulls_but_counts_all_rows(spark, export):
    assert values(rollups.rollup_1min(spark, export)) == [
        (at("2025-03-04 11:59:00"), 1, 10, 10, 80, 90, 1),
        (at("11:00:00"), 1, 40, 50, 86, 14, 2),
        (at("11:55:00"), 1, 70, 80, 100, 10, 2),
        (at("11:55:00"), 2, 40, 40, 105, 15, 2),
        (at("11:56:00"), 3, None, None, None, None, 1),
        (at("12:00:00"), 4, 80, 90, 96, 8, 2),
        (at("12:05:00"), 2, 100, 100, 99, 50, 1),
    ]


def test_only_raw_query_includes_partial_first_minute(spark, export):
    raw_result = values(dashboard.avg_speed_last_hour_raw(spark, export))
    assert raw_result[0] == (at("11:00:00"), 1, 50)
    assert values(dashboard.avg_speed_last_hour_rollup(spark, export)) == raw_result[1:]


def test_fleet_max_engine_temp_is_max_of_vehicle_averages(spark, export):
    assert values(dashboard.fleet_max_engine_temp(spark, export)) == [
        (at("11:55:00"), 105),
        (at("11:56:00"), None),
        (at("12:00:00"), 96),
    ]


def test_reading_count_excludes_window_start_and_includes_future_rows(spark, export):
    assert values(dashboard.readings_last_5m(spark, export), "count") == [6]


def test_refuelled_vehicle_remains_in_alerts_but_is_not_low_now(spark, export):
    alerts = values(dashboard.low_fuel_alert(spark, export))
    assert alerts == [(1, at("11:55:30"), 10), (4, at("12:00:00"), 8)]
    assert values(
        dashboard.fleet_status_now(spark, export).filter("low_now"), "vehicle_id"
    ) == [4]


def test_latest_readings_filters_by_vehicle(spark, export):
    latest_df = dashboard.latest_readings(spark, export, count=2, vehicle_id=2)
    assert values(latest_df, "vehicle_id", "recency", "speed_kph") == [
        (2, 1, 100),
        (2, 2, 40),
    ]
    assert "EqualTo(vehicle_id,2)" in get_physical_plan(latest_df)


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (dashboard.speed_series, "time", False),
        (dashboard.fleet_max_engine_temp, "time", False),
        (dashboard.low_fuel_alert, "vehicle_id", False),
        (dashboard.avg_speed_last_hour_raw, "bucket", True),
        (dashboard.avg_speed_last_hour_rollup, "bucket", True),
        (catalog.chunk_detail, "range_start", True),
    ],
)
def test_results_are_sorted(spark, small_export, job, column, descending):
    actual = [row[column] for row in collect_records(job(spark, small_export))]
    assert len(set(actual)) > 1
    assert actual == sorted(actual, reverse=descending)


def test_rollup_query_scans_one_chunk_without_aggregating(spark, export):
    result_df = dashboard.avg_speed_last_hour_rollup(spark, export)
    (path,) = result_df.inputFiles()
    assert "/telemetry_1min/" in path
    assert "Aggregate" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("job", "pushed", "columns"),
    [
        (dashboard.readings_last_5m, "GreaterThan(time", "time"),
        (
            dashboard.avg_speed_last_hour_raw,
            "GreaterThan(time",
            "time vehicle_id speed_kph",
        ),
        (dashboard.low_fuel_alert, "LessThan(fuel_pct", "time vehicle_id fuel_pct"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, export, job, pushed, columns
):
    plan = get_physical_plan(job(spark, export))
    assert pushed in re.search("PushedFilters: .*", plan)[0]
    assert (
        re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1]) == columns.split()
    )


@pytest.mark.parametrize(
    "job", [dashboard.latest_readings, dashboard.hottest_vehicles_per_hour]
)
def test_window_group_limit_is_applied_before_shuffle(spark, export, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(job(spark, export))
    )


def test_downsampling_keeps_first_last_min_and_max_per_bucket(spark, tmp_path):
    speeds = [
        ("00:00", 20),
        ("00:00", 30),
        ("03:00", 90),
        ("04:00", 90),
        ("05:00", 255),
    ]
    speeds += [
        ("06:00", 5),
        ("07:00", 5),
        ("14:59", 40),
        ("14:59", None),
        ("15:00", -1),
    ]
    rows = [make_reading(f"10:{time}", speed=speed) for time, speed in speeds]
    chart_df = dashboard.speed_chart_downsample(
        spark, write_export(tmp_path, vehicle_telemetry=rows)
    )
    expected_points = (
        at("10:00:00"),
        30,
        at("10:14:59"),
        40,
        at("10:06:00"),
        5,
        at("10:03:00"),
        90,
    )
    assert values(chart_df) == [(1, at("10:00:00"), *expected_points)]


def test_panel_request_includes_full_minute_buckets_starting_in_range(spark, tmp_path):
    rows = [
        make_reading("10:00:10", 1, 10, 50, 80),
        make_reading("10:01:10", 1, 20, 40, 90),
        make_reading("10:01:50", 1, 30, 45, 100),
        make_reading("10:02:00", 2, 70, None, 85),
    ]
    request_filters = [
        (1, at("10:00:01"), at("10:01:00")),
        (None, None, None),
        (1, at("10:05:00"), at("10:00:00")),
        (9, None, None),
    ]
    column_names = (
        "request_id",
        "requested_at",
        "vehicle_id",
        "range_from",
        "range_to",
    )
    requests = [
        dict(zip(column_names, (n, at("11:00:00"), *filters)))
        for n, filters in enumerate(request_filters)
    ]
    export = write_export(tmp_path, vehicle_telemetry=rows, panel_requests=requests)
    assert values(dashboard.panel_request_answers(spark, export)) == [
        (0, 1, 2, 30, 40, 95),
        (1, 3, 4, 70, 40, 95),
        (2, 0, 0, None, None, None),
        (3, 0, 0, None, None, None),
    ]
