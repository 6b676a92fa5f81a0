"""The telemetry application: store initialization, ingestion, maintenance and dashboard refresh.

Each step runs in one transaction and derives its remaining work from the store's state. To resume
after an interruption at any point, call the same function again.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.times import (
    HOUR,
    MINUTE,
    floor_timestamp,
    format_interval,
    now,
)
from fleetlake.operators.compaction import compact_aged
from fleetlake.operators.ingest import BackfillReport, backfill
from fleetlake.operators.inventory import POLICIES_MARK
from fleetlake.operators.panels import refresh_panels
from fleetlake.operators.refresh import catch_up_rollup, refresh_by_policy
from fleetlake.operators.retention import drop_expired
from fleetlake.policies import Policies
from fleetlake.session import session_settings
from fleetlake.sources.exports import BYTES_PER_BATCH, read_history, stream_table
from fleetlake.storage.lease import StoreBusyError
from fleetlake.storage.scratch import create_scratch_dir
from fleetlake.storage.store import Store
from fleetlake.storage.tables import CORE_TABLES, READINGS
from fleetlake.streaming.ingest import FeedProgress, feed_progress, start_ingest
from fleetlake.streaming.panels import PANEL_REFRESH_INTERVAL
from fleetlake.streaming.sink import BATCH_SETTINGS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Backfill results for one ingest call, and the feed's cumulative totals after it."""

    backfill: BackfillReport
    feed: FeedProgress


@dataclass(frozen=True)
class MaintenanceReport:
    """Counts of chunks compacted and dropped in one maintenance cycle, and the space reclaimed.

    ``bytes_left_on_disk`` covers files written by another process. The table no longer references
    them, but only the store's owner may delete them; ``inventory.find_orphan_files`` lists them.
    """

    compacted: int
    dropped: int
    bytes_freed: int
    bytes_left_on_disk: int


def initialize_store(
    store: Store, policies: Policies | None = None, chunk_width: timedelta = HOUR
) -> Policies:
    """On first start, create the empty tables and save the policies. Return the saved policies."""
    with store.transaction() as tx:
        if tx.mark(POLICIES_MARK) is None:
            tx.create(READINGS, chunk_width)
            for table in CORE_TABLES:
                tx.create(table)
            tx.set_mark(POLICIES_MARK, (policies or Policies()).to_seconds())
        return Policies.from_seconds(tx.mark(POLICIES_MARK))


def update_policies(store: Store, policies: Policies) -> None:
    """Replace the saved policies. They apply from the next maintenance cycle."""
    with store.transaction() as tx:
        tx.set_mark(POLICIES_MARK, policies.to_seconds())


def backfill_history(
    store: Store, data_dir: str, as_of: datetime, hours: int
) -> BackfillReport:
    """Backfill ``hours`` of recovered history before ``as_of``. Skip the read if ``hours`` is 0."""
    if hours < 0:
        raise ValueError(f"backfill hours must not be negative, but are {hours}")
    if hours == 0:
        return BackfillReport()
    with store.transaction() as tx:
        return backfill(
            tx, read_history(store.spark, data_dir), as_of - hours * HOUR, as_of
        )


def ingest(
    store: Store,
    data_dir: str,
    as_of: datetime,
    backfill_hours: int = 0,
    bytes_per_batch: int = BYTES_PER_BATCH,
    trigger_interval: timedelta | None = None,
) -> IngestReport:
    """Backfill ``backfill_hours`` of history, then stream the message feed.

    The stream reads at most ``bytes_per_batch``, or one file, per ``trigger_interval``. Without
    an interval, it runs micro-batches back to back and returns when the feed is drained.
    """
    backfill_report = backfill_history(store, data_dir, as_of, backfill_hours)
    feed = stream_table(store.spark, data_dir, "telemetry_messages", bytes_per_batch)
    start_ingest(feed, store, trigger_interval).awaitTermination()
    report = IngestReport(backfill_report, feed_progress(store.snapshot()))
    log.info(
        "ingest: %d rows backfilled, %d streamed",
        backfill_report.rows_loaded,
        report.feed.rows,
    )
    return report


def run_maintenance(
    store: Store, as_of: datetime, policies: Policies
) -> MaintenanceReport:
    """Refresh the rollup, compact aged chunks and drop expired ones, using the same ``as_of``."""
    with store.transaction() as tx:
        refresh_by_policy(tx, as_of, policies.refresh)
    return apply_chunk_policies(store, as_of, policies)


def apply_chunk_policies(
    store: Store, as_of: datetime, policies: Policies
) -> MaintenanceReport:
    """Apply the compaction policy and then the retention policy."""

    def apply_policy(
        policy: Callable[..., int], age: timedelta | None
    ) -> tuple[int, int, int]:
        with store.transaction() as tx:
            return 0 if age is None else policy(tx, as_of, age), *tx.released_bytes(
                READINGS
            )

    results = apply_policy(compact_aged, policies.compact_after), apply_policy(
        drop_expired, policies.drop_after
    )
    chunk_counts, bytes_freed, bytes_left_on_disk = zip(*results, strict=True)
    return MaintenanceReport(*chunk_counts, sum(bytes_freed), sum(bytes_left_on_disk))


def run_once(
    store: Store,
    data_dir: str,
    as_of: datetime,
    backfill_hours: int = 0,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> IngestReport:
    """Ingest all pending data, update the rollup, apply the policies and refresh the panels."""
    policies = initialize_store(store)
    report = ingest(store, data_dir, as_of, backfill_hours, bytes_per_batch)
    with store.transaction() as tx:
        catch_up_rollup(tx)
    apply_chunk_policies(store, as_of, policies)
    with store.transaction() as tx:
        refresh_panels(tx, as_of)
    return report


def start_maintenance_stream(
    store: Store,
    clock: Callable[[], datetime] = now,
    trigger_interval: timedelta = PANEL_REFRESH_INTERVAL,
) -> StreamingQuery:
    """Refresh the panels every ``trigger_interval``, and run the saved policies once a minute.

    Run this alongside ``start_ingest``. It is driven by a rate source rather than the feed, so
    the panels keep updating and reveal when the feed has stopped.
    """
    last_maintenance_minute = None

    def on_tick(batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal last_maintenance_minute
        as_of, batch_store = clock(), store.in_session(batch_df.sparkSession)
        try:
            with session_settings(batch_store.spark, BATCH_SETTINGS):
                if floor_timestamp(as_of, MINUTE) != last_maintenance_minute:
                    run_maintenance(batch_store, as_of, initialize_store(batch_store))
                    last_maintenance_minute = floor_timestamp(as_of, MINUTE)
                with batch_store.transaction() as tx:
                    refresh_panels(tx, as_of)
        except StoreBusyError as exc:
            log.warning("upkeep will try again at the next tick: %s", exc)

    ticks = store.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    writer = ticks.writeStream.foreachBatch(on_tick).trigger(
        processingTime=format_interval(trigger_interval)
    )
    return writer.start(checkpointLocation=create_scratch_dir(store.spark, "ticks"))


def run_live(
    store: Store,
    data_dir: str,
    backfill_hours: int = 0,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> None:
    """Catch up with ``run_once``, then run the ingest and maintenance streams until stopped."""
    run_once(store, data_dir, now(), backfill_hours, bytes_per_batch)
    feed = stream_table(store.spark, data_dir, "telemetry_messages", bytes_per_batch)
    store.spark.streams.resetTerminated()
    queries = [start_ingest(feed, store), start_maintenance_stream(store)]
    try:
        store.spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()
