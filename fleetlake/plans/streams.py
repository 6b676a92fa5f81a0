"""Streaming jobs that run until all exported readings have been processed.

Most stream the exported files directly. Jobs that depend on arrival order replay the readings by
``received_at``, one micro-batch per ``period``.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.times import DAY, MINUTE
from fleetlake.operators.refresh import read_rollup
from fleetlake.plans.steps import AS_OF, register_initial_load
from fleetlake.sources.exports import BYTES_PER_BATCH, read_telemetry, stream_table
from fleetlake.sources.replay import replay
from fleetlake.storage.store import Store
from fleetlake.storage.tables import PANELS, READINGS
from fleetlake.streaming.alerts import ALERTS, start_low_fuel_alerts
from fleetlake.streaming.backlog import drain_backlog
from fleetlake.streaming.counts import SLIDING_COUNTS, start_sliding_counts
from fleetlake.streaming.panels import start_panels
from fleetlake.streaming.rollup import (
    start_future_readings,
    start_rollup,
    start_watermarked_rollup,
)
from fleetlake.streaming.sessions import SESSIONS, start_sessions
from fleetlake.streaming.sink import state_partition_settings
from fleetlake.streaming.vehicle_state import VEHICLE_STATE, start_vehicle_state

MIN_BACKLOG_RATE = 500
BACKLOG_SECONDS = 10


def stream_panels(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the readings, rollup and four dashboard panels; return the panels."""
    store = Store(spark, root)
    with store.transaction() as tx:
        tx.claim(f"the content of {READINGS.name}", "a stream of the input's files")
    readings = stream_table(spark, data_dir, "vehicle_telemetry", bytes_per_batch)
    start_panels(readings, store, clock=lambda: as_of, every=None).awaitTermination()
    return store.read(PANELS)


def stream_vehicle_state(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of every vehicle's last known speed, fuel, temperature and position."""
    store = Store(spark, root)
    readings = stream_table(spark, data_dir, "vehicle_telemetry", bytes_per_batch)
    with state_partition_settings(read_telemetry(spark, data_dir)):
        start_vehicle_state(readings, store, every=None).awaitTermination()
    return store.read(VEHICLE_STATE)


def stream_sliding_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain reading counts over five-minute sliding windows with a one-minute slide."""
    store = Store(spark, root)
    readings = stream_table(spark, data_dir, "vehicle_telemetry", bytes_per_batch)
    start_sliding_counts(readings, store, every=None).awaitTermination()
    return store.read(SLIDING_COUNTS)


def stream_activity_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain per-vehicle session windows with a five-minute inactivity gap."""
    store = Store(spark, root)
    readings = stream_table(spark, data_dir, "vehicle_telemetry", bytes_per_batch)
    start_sessions(readings, store, every=None).awaitTermination()
    return store.read(SESSIONS)


def stream_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    period: timedelta = 3 * DAY,
) -> DataFrame:
    """Update the minute rollup in each micro-batch, accepting arbitrarily late readings."""
    store = Store(spark, root)

    def start_queries(readings: DataFrame) -> list[StreamingQuery]:
        return [start_rollup(readings, store, every=None)]

    replay(read_telemetry(spark, data_dir), store, "the rollup", period, start_queries)
    return read_rollup(store.snapshot())


def stream_rollup_watermark(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    period: timedelta = DAY,
    lateness: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Maintain the minute rollup with bounded state, using ``lateness`` as the watermark delay."""
    store = Store(spark, root)

    def start_queries(readings: DataFrame) -> list[StreamingQuery]:
        return [
            start_watermarked_rollup(readings, store, lateness, every=None),
            start_future_readings(readings, store, every=None),
        ]

    history = read_telemetry(spark, data_dir)
    with state_partition_settings(history):
        replay(history, store, "the watermarked rollup", period, start_queries)
    return read_rollup(store.snapshot())


def stream_low_fuel_crossings(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    period: timedelta = 7 * DAY,
) -> DataFrame:
    """Raise one alert when a vehicle's fuel falls below 15 percent, and close it on refuelling."""
    store = Store(spark, root)

    def start_queries(readings: DataFrame) -> list[StreamingQuery]:
        return [start_low_fuel_alerts(readings, store, every=None)]

    replay(read_telemetry(spark, data_dir), store, "alerts", period, start_queries)
    return store.read(ALERTS)


def stream_backlog_drain(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    rows_per_second: int | None = None,
) -> DataFrame:
    """Drain a backlog in arrival order under a rate limit, and return the stored readings.

    The default rate drains it in ten batches, with a minimum of 500 rows per second.
    """
    backlog = read_telemetry(spark, data_dir)
    store = Store(spark, root)
    if rows_per_second is None:
        rows_per_second = max(
            MIN_BACKLOG_RATE, math.ceil(backlog.count() / BACKLOG_SECONDS)
        )
    with store.transaction() as tx:
        register_initial_load(tx, READINGS, backlog, "a drained backlog")
    drain_backlog(backlog, store, rows_per_second)
    return (
        store.snapshot()
        .read(READINGS)
        .select("batch_no", *backlog.columns, "chunk_start")
    )
