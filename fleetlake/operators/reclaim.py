"""Scheduled retention and compaction, with reclaimed space verified against the files on disk."""

import logging
from datetime import datetime, timedelta

from pyspark.sql.functions import col, count, lit, when

from fleetlake.operators.compaction import compact_aged
from fleetlake.operators.inventory import readings_disk_usage
from fleetlake.operators.retention import drop_expired
from fleetlake.schemas import BIGINT, STRING, TIMESTAMP, schema
from fleetlake.storage.store import Store
from fleetlake.storage.tables import READINGS, Table
from fleetlake.storage.transaction import Transaction

log = logging.getLogger(__name__)

MAINTENANCE_ACTIONS = Table(
    "upkeep_actions",
    schema(run_at=TIMESTAMP, range_start=TIMESTAMP, action=STRING, rows_before=BIGINT),
)
MAINTENANCE_REPORT = Table(
    "upkeep_report",
    schema(MAINTENANCE_ACTIONS.schema, rows_on_disk=BIGINT, bytes_on_disk=BIGINT),
)


def reclaim_space(
    store: Store, run_at: datetime, compact_after: timedelta, drop_after: timedelta
) -> None:
    """Drop expired chunks, compact aged ones, and append a row per chunk to ``upkeep_report``.

    The report measures all of a chunk's files after the run, referenced or not. It therefore
    includes files from other processes, which are removed from the table but not deleted from
    disk. Runs are idempotent: a retry only completes the work left by an interrupted run.
    """
    with store.transaction() as tx:
        if tx.first_time(f"upkeep/{run_at.isoformat()}"):
            _drop_and_compact(tx, run_at, compact_after, drop_after)
    with store.transaction() as tx:
        if tx.segments(MAINTENANCE_ACTIONS):
            disk_usage = readings_disk_usage(tx).withColumnRenamed(
                "chunk_start", "range_start"
            )
            report = (
                tx.read(MAINTENANCE_ACTIONS)
                .join(disk_usage, "range_start", "left")
                .fillna(0)
            )
            tx.append_often(MAINTENANCE_REPORT, report)
            tx.drop(tx.segments(MAINTENANCE_ACTIONS))


def _drop_and_compact(
    tx: Transaction, run_at: datetime, compact_after: timedelta, drop_after: timedelta
) -> None:
    by_chunk = tx.read(READINGS).groupBy(col("chunk_start").alias("range_start"))
    drop_expired(tx, run_at, drop_after)
    retained = tx.segments(READINGS)
    compact_aged(tx, run_at, compact_after)
    compacted = set(tx.segments(READINGS)) - set(retained)
    action = (
        when(tx.in_chunks_of(READINGS, compacted, "range_start"), "compacted")
        .when(tx.in_chunks_of(READINGS, retained, "range_start"), "kept")
        .otherwise("dropped")
    )
    counts = by_chunk.agg(count("*").alias("rows_before"))
    tx.append(
        MAINTENANCE_ACTIONS,
        counts.withColumns({"run_at": lit(run_at), "action": action}),
    )
    log.info(
        "upkeep at %s: %d bytes freed, %d left behind",
        run_at,
        *tx.released_bytes(READINGS),
    )
