"""Jobs that build, refresh, repair and reconcile the rollups."""

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fleetlake.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_timestamp,
    in_half_open_range,
    time_bucket,
    is_within_duration,
)
from fleetlake.operators.clocks import repair_clocks
from fleetlake.operators.ingest import append_readings, backfill
from fleetlake.operators.inventory import has_raw_chunk
from fleetlake.operators.refresh import (
    COARSER_LEVELS,
    catch_up_rollup,
    read_rollup,
    refresh_by_policy,
    refresh_coarser_levels,
    refresh_range,
)
from fleetlake.operators.retention import drop_expired
from fleetlake.operators.rollup import (
    ROLLUP_KEY,
    finish,
    reconcile,
    refresh_read_count,
    rollup_readings,
)
from fleetlake.operators.sizing import compare_refresh_windows
from fleetlake.plans.steps import (
    AS_OF,
    POLICIES,
    register_initial_load,
    init_readings_store,
    init_rollup_store,
    init_readings_and_rollup_store,
)
from fleetlake.policies import RefreshPolicy
from fleetlake.sources.exports import read_history, read_telemetry
from fleetlake.storage.store import Store
from fleetlake.storage.tables import READINGS, ROLLUP


def rollup_1min(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Build and return the per-vehicle, per-minute rollup that dashboards read."""
    return read_rollup(
        init_rollup_store(read_telemetry(spark, data_dir), root).snapshot()
    )


def rollup_at_width(
    spark: SparkSession, data_dir: str, *, width: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compute rollup aggregates directly from raw readings, in time buckets of ``width``."""
    return rollup_readings(read_telemetry(spark, data_dir), width)


def rollup_coarser_levels(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Store and return five-minute, hourly and daily rollups for long dashboard ranges."""
    store = init_rollup_store(read_telemetry(spark, data_dir), root)
    with store.transaction() as tx:
        refresh_coarser_levels(tx)
    rollups = (
        finish(store.read(table)).select(
            lit(width // MINUTE).alias("width_minutes"), "*"
        )
        for width, table in COARSER_LEVELS.items()
    )
    return reduce(DataFrame.union, rollups)


def rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    built_at: datetime = datetime(2025, 3, 6, 0, 0, 30, tzinfo=timezone.utc),
    start: datetime = datetime(2025, 3, 5, 23, 59, tzinfo=timezone.utc),
    end: datetime = datetime(2025, 3, 10, 8, 40, tzinfo=timezone.utc),
) -> DataFrame:
    """Recompute ``[start, end)`` of a rollup built at ``built_at`` and return the full rollup."""
    readings = read_telemetry(spark, data_dir)
    initial_readings = readings.filter(col("received_at") < lit(built_at))
    store = init_rollup_store(
        initial_readings, root, HOUR, f"the arrivals before {built_at}"
    )
    init_readings_store(readings, store.root)
    with store.transaction() as tx:
        refresh_range(tx, start, end)
    return read_rollup(store.snapshot())


def rollup_refresh_policy(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    policy: RefreshPolicy = POLICIES.refresh,
    runs: int = 3,
) -> DataFrame:
    """Refresh the rollup once a minute up to ``as_of``, using the readings received so far."""
    readings = read_telemetry(spark, data_dir)
    store = Store(spark, root)
    arrival_cutoff = None
    for run_time in (
        as_of - minutes_ago * MINUTE for minutes_ago in reversed(range(runs))
    ):
        is_new_arrival = in_half_open_range(
            "received_at", arrival_cutoff, run_time + MICROSECOND
        )
        arrival_cutoff = run_time + MICROSECOND
        with store.transaction() as tx:
            register_initial_load(
                tx, READINGS, readings, f"{runs} deliveries until {as_of}"
            )
            if tx.first_time(f"refresh/{run_time.isoformat()}"):
                append_readings(tx, readings.filter(is_new_arrival))
                refresh_by_policy(tx, run_time, policy)
    return read_rollup(store.snapshot())


def rollup_late_data(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    policy: RefreshPolicy = POLICIES.refresh,
) -> DataFrame:
    """Compute the rollup that per-minute refreshes produce, omitting data that arrived too late."""
    is_read_by_refresh = refresh_read_count(as_of, policy) > 0
    return rollup_readings(read_telemetry(spark, data_dir).filter(is_read_by_refresh))


def refresh_window_review(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    start_offsets_in_minutes: tuple[int, ...] = (3, 10, 60, 1440),
) -> DataFrame:
    """Compare candidate refresh windows by the late readings they miss and the rows they reread."""
    readings = read_telemetry(spark, data_dir)
    end_offset = POLICIES.refresh.end_offset
    return compare_refresh_windows(
        readings, start_offsets_in_minutes, end_offset, as_of
    )


def rollup_reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Reconcile the stored rollup against the raw readings and classify each difference.

    Both sides reflect the refresh and retention policies: the rollup excludes late readings and
    the most recent minutes, and the raw side excludes expired chunks.
    """
    readings = read_telemetry(spark, data_dir)
    is_on_time = is_within_duration(
        POLICIES.refresh.start_offset, "time", "received_at"
    )
    is_closed = col("time") < lit(
        floor_timestamp(as_of - POLICIES.refresh.end_offset, MINUTE)
    )
    is_retained = col("time") >= lit(floor_timestamp(as_of - POLICIES.drop_after, HOUR))
    store = init_rollup_store(
        readings.filter(is_on_time & is_closed), root, part=f"the punctual by {as_of}"
    )
    return reconcile(readings.filter(is_retained), read_rollup(store.snapshot()))


def rollup_after_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    drop_after: timedelta = POLICIES.drop_after,
) -> DataFrame:
    """Drop expired raw chunks and run a full refresh; the rollup still covers every reading."""
    store = init_readings_and_rollup_store(read_telemetry(spark, data_dir), root)
    with store.transaction() as tx:
        drop_expired(tx, as_of, drop_after)
    with store.transaction() as tx:
        refresh_range(tx)
    snapshot = store.snapshot()
    raw_available = has_raw_chunk(snapshot, "bucket").alias("raw_available")
    return finish(snapshot.read(ROLLUP), raw_available)


def backfill_rollup_repair(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Backfill history into a live table, update its rollup and flag the affected rollup rows."""
    store = init_readings_and_rollup_store(read_telemetry(spark, data_dir), root)
    with store.transaction() as tx:
        backfill(tx, read_history(spark, data_dir))
    with store.transaction() as tx:
        catch_up_rollup(tx)
    repaired_keys = (
        store.read(READINGS)
        .filter(col("load_id").isNotNull())
        .select(time_bucket(MINUTE, "time").alias("bucket"), "vehicle_id")
        .distinct()
        .withColumn("repaired", lit(True))
    )
    return (
        read_rollup(store.snapshot())
        .join(repaired_keys, ROLLUP_KEY, "left")
        .fillna(False)
    )


def clock_skew_repair(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Correct reading timestamps for clock skew and return the repaired rollup."""
    store = init_readings_and_rollup_store(read_telemetry(spark, data_dir), root)
    with store.transaction() as tx:
        repair_clocks(tx)
    correction_counts = (
        store.read(READINGS)
        .filter(col("original_time").isNotNull())
        .groupBy(time_bucket(MINUTE, "time").alias("bucket"), "vehicle_id")
        .agg(count("*").alias("moved_readings"))
    )
    repaired_rollup = read_rollup(store.snapshot()).join(
        correction_counts, ROLLUP_KEY, "left"
    )
    return repaired_rollup.fillna(0, ["moved_readings"])
