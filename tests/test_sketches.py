"""Test that approximate statistics stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from fleetlake.functions.times import DAY
from fleetlake.operators.sketches import QUANTILES, active_vehicles, hourly_activity
from fleetlake.plans import monitoring
from tests.compare import run_sql
from tests.rows import collect_records, values

EXPORT_FIXTURES = ["large_export", "awkward_export"]

EXACT_ACTIVITY_SQL = """
    SELECT level, date_trunc(level, time) AS period_start, count(*) AS readings,
           count(DISTINCT vehicle_id) AS vehicles
    FROM (SELECT *, unnest(['day', 'hour']) AS level FROM vehicle_telemetry)
    GROUP BY ALL ORDER BY ALL
"""
SORTED_VALUES_SQL = """
    SELECT date_trunc('hour', time) AS hour_start, measure, list(value ORDER BY value) AS sorted
    FROM vehicle_telemetry UNPIVOT (value FOR measure IN (speed_kph, fuel_pct, engine_temp))
    GROUP BY ALL ORDER BY 1, 2
"""


@pytest.mark.parametrize("export", EXPORT_FIXTURES)
def test_approx_distinct_vehicle_counts_are_within_tolerance(spark, request, export):
    data_dir = request.getfixturevalue(export)
    actual = values(monitoring.active_vehicles_approx(spark, data_dir))
    for row, exact in zip(
        actual, run_sql(EXACT_ACTIVITY_SQL, data_dir).to_pylist(), strict=True
    ):
        assert row[:3] == (exact["level"], exact["period_start"], exact["readings"])
        assert 1 <= row[3] == pytest.approx(exact["vehicles"], rel=0.05, abs=2)


def test_hourly_sketches_merge_into_daily_distinct_count_for_large_fleet(spark):
    readings_df = spark.range(1_000_000).select(
        timestamp_seconds(col("id") % 86_399).alias("time"),
        (col("id") % 300_000).alias("vehicle_id"),
    )
    (daily_row,) = active_vehicles(hourly_activity(readings_df), DAY).collect()
    assert (daily_row.readings, daily_row.vehicles) == (
        1_000_000,
        pytest.approx(300_000, rel=0.05),
    )


@pytest.mark.parametrize("export", EXPORT_FIXTURES)
def test_approx_percentiles_are_observed_values_within_rank_error_bound(
    spark, request, export
):
    data_dir = request.getfixturevalue(export)
    result_df = monitoring.sensor_percentiles_approx(spark, data_dir)
    actual = collect_records(result_df.orderBy("hour_start", "measure"))
    for row, exact in zip(
        actual, run_sql(SORTED_VALUES_SQL, data_dir).to_pylist(), strict=True
    ):
        sorted_values = exact["sorted"]
        assert (row["hour_start"], row["measure"]) == (
            exact["hour_start"],
            exact["measure"],
        )
        assert row["value_count"] == len(sorted_values)
        assert row["p05"] <= row["p50"] <= row["p95"] <= row["p99"]
        for name, quantile in QUANTILES.items():
            lower_rank = bisect_left(sorted_values, row[name])
            upper_rank = bisect_right(sorted_values, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * len(sorted_values)
            assert upper_rank >= (quantile - 0.005) * len(sorted_values)
