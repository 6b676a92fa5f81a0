"""Test that plans for inputs too large to broadcast return the same rows and split hot keys across tasks."""

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from fleetlake.functions.times import DAY, MINUTE
from fleetlake.operators import joins, runs
from fleetlake.plans import dashboard, ingest, monitoring, tables, vehicles
from fleetlake.session import session_settings
from fleetlake.storage import transaction
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)
from tests.rows import at, make_reading, write_export


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    "job",
    [
        ingest.backfill_ingest,
        dashboard.reading_at_request_time,
        monitoring.arrival_lag_report,
        vehicles.overheat_episodes,
        vehicles.fuel_level_jumps,
    ],
)
def test_salted_joins_match_reference_sql(spark, awkward_export, job):
    assert_same_rows(
        job(spark, awkward_export), run_sql(get_reference_sql(job), awkward_export)
    )


def test_join_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 16_000, 1, 16).select((col("id") % 1).alias("key"))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        joined_df = joins.join_raw(duplicates_df, spark.range(5).toDF("key"), ["key"])
        partition_counts_df = (
            joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 16_000
    assert max(partition_sizes) <= 3000


def test_lookup_join_against_aggregate_splits_skewed_partition(spark):
    skewed_df = spark.range(0, 90_000, 1, 16).withColumn(
        "key", greatest("id", lit(80_000))
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = joins.skew_safe_lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_upsert_into_large_segments_matches_reference_sql(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(transaction, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr(transaction, "LARGE_SEGMENT_BYTES", 1)
    monkeypatch.setattr(transaction, "LARGE_SEGMENT_ROWS", 10)
    noon = at("12:00:00")
    rows = [
        make_reading(
            noon + day * DAY, vehicle, fuel=fuel, received_at=noon + arrival_day * DAY
        )
        for arrival_day in range(3)
        for day in range(3)
        for vehicle in (
            range(20) if day == arrival_day else (arrival_day, 20 + arrival_day)
        )
        for fuel in (None, arrival_day + vehicle)
    ]
    export = write_export(tmp_path, files=3, vehicle_telemetry=rows)
    job = tables.readings_upsert
    assert_same_rows(job(spark, export), run_sql(get_reference_sql(job), export))


@pytest.mark.parametrize("job", [monitoring.stuck_sensor_runs, vehicles.trip_summary])
def test_run_detection_task_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, job
):
    start = at("08:00:00")
    rows = [
        make_reading(
            start + n * MINUTE, vehicle, temp=n // 7, position=(36.0, 10 + n / 500)
        )
        for vehicle in range(200)
        for n in range(30)
    ]
    export = write_export(tmp_path, vehicle_telemetry=rows)
    input_bytes = (tmp_path / "vehicle_telemetry.parquet/part-0.parquet").stat().st_size
    monkeypatch.setattr(runs, "TASK_BYTES", input_bytes // 12 + 1)
    result_df = job(spark, export)
    assert len(result_df.inputFiles()) == 12
    assert_same_rows(result_df, run_sql(get_reference_sql(job), export))
