"""Ingestion into the readings table from deliveries, historical loads and feed messages.

Each path supports idempotent replay, and none deduplicates readings by value.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    count_if,
    exists,
    lit,
    struct,
    when,
)

from fleetlake.functions.times import in_half_open_range
from fleetlake.operators.conform import audit_loads, enforce_schema
from fleetlake.operators.joins import join_raw
from fleetlake.session import cached
from fleetlake.sources.messages import parse_messages
from fleetlake.storage.scratch import drop_materialized, materialize
from fleetlake.storage.segments import group_segments
from fleetlake.storage.snapshot import Snapshot
from fleetlake.storage.tables import LOADS, QUARANTINE, READINGS, SEEN_MESSAGES, Table
from fleetlake.storage.transaction import Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """Row and load counts for one backfill. Rejection reasons are in the ``loads`` table."""

    rows_loaded: int = 0
    loads_accepted: int = 0
    loads_rejected: int = 0


def append_readings(
    tx: Transaction, readings: DataFrame, delivery: str | None = None
) -> int:
    """Append readings and return the row count. A named ``delivery`` is stored only once."""
    if delivery is not None and not tx.first_time(f"delivery/{delivery}"):
        return 0
    return tx.append_often(READINGS, enforce_schema(readings))


def backfill(
    tx: Transaction,
    history: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
) -> BackfillReport:
    """Store the rows in ``[start, end)`` of every load with no missing timestamps or vehicle IDs.

    All loads are batched into a single write. The ``loads`` table tracks which time ranges of each
    load are stored, so a replay adds nothing even after retention has dropped the rows, and a
    wider range adds only the part that is new.
    """
    bounds = struct(
        lit(start).cast("timestamp").alias("start"),
        lit(end).cast("timestamp").alias("end"),
    )
    existing_loads = tx.read(LOADS).select("load_id", "stored_ranges")
    pending_loads = materialize(
        audit_loads(history)
        .join(existing_loads, "load_id", "left")
        .withColumn("stored_ranges", coalesce("stored_ranges", array()))
        .filter(~array_contains("stored_ranges", bounds))
    )
    accepted, rejected = pending_loads.agg(
        count_if("accepted"), count_if(~col("accepted"))
    ).first()

    rows_loaded = 0
    if accepted:
        accepted_loads = pending_loads.filter("accepted").select(
            "load_id", "stored_ranges"
        )
        readings = join_raw(
            history.filter(in_half_open_range("time", start, end)),
            accepted_loads,
            ["load_id"],
        )
        rows_loaded = append_readings(
            tx, readings.filter(~exists("stored_ranges", _time_in_bounds))
        )
    if accepted or rejected:
        updated_ranges = when(col("accepted"), array_append("stored_ranges", bounds))
        tx.upsert(
            LOADS,
            pending_loads.withColumn(
                "stored_ranges", coalesce(updated_ranges, "stored_ranges")
            ),
        )
    drop_materialized(pending_loads)

    log.info(
        "backfill: %d rows from %d loads, %d loads rejected",
        rows_loaded,
        accepted,
        rejected,
    )
    return BackfillReport(rows_loaded, accepted, rejected)


def _time_in_bounds(bounds: Column) -> Column:
    start = bounds["start"]
    end = bounds["end"]
    time = col("time")
    return (start.isNull() | (start <= time)) & (end.isNull() | (time < end))


def ingest_messages(tx: Transaction, messages: DataFrame) -> tuple[int, int]:
    """Store valid messages as readings and quarantine the rest; return both counts.

    Messages are deduplicated by ID with no time limit. ``seen_messages`` tracks the valid ones,
    even after retention has dropped their readings.
    """
    is_invalid = col("reason").isNotNull()
    # Null out valid payloads so that only quarantined payloads are shuffled.
    parsed = parse_messages(messages).withColumn(
        "payload", when(is_invalid, col("payload"))
    )
    with cached(parsed.dropDuplicates(["message_id"])) as deduped:
        readings = drop_seen_messages(tx, SEEN_MESSAGES, deduped.filter(~is_invalid))
        rejects = drop_seen_messages(tx, QUARANTINE, deduped.filter(is_invalid))
        _append_arrivals(tx, SEEN_MESSAGES, readings)
        return tx.append_often(READINGS, readings), _append_arrivals(
            tx, QUARANTINE, rejects
        )


def quarantine_messages(tx: Transaction, messages: DataFrame) -> int:
    """Store only the invalid messages, with reason and payload; return how many were new."""
    invalid = parse_messages(messages).filter(col("reason").isNotNull())
    with cached(
        invalid.select(QUARANTINE.columns).dropDuplicates(["message_id"])
    ) as deduped:
        return _append_arrivals(
            tx, QUARANTINE, drop_seen_messages(tx, QUARANTINE, deduped)
        )


def drop_seen_messages(
    snapshot: Snapshot, table: Table, messages: DataFrame
) -> DataFrame:
    """Drop messages that already exist in ``table``, which is chunked by ``received_at``.

    A redelivered message keeps its original broker timestamp. Only the chunks covering the batch's
    arrival times are therefore scanned, filtered to the batch's per-chunk ID ranges, and the
    stream needs no unbounded deduplication state.
    """
    if not (segments_by_chunk := group_segments(snapshot.segments(table))):
        return messages
    messages_by_chunk = messages.groupBy(snapshot.chunk_of(table, "received_at"))
    id_ranges = messages_by_chunk.agg(
        F.min("message_id"), F.max("message_id")
    ).collect()
    if not (
        segments := [
            segment for chunk, _, _ in id_ranges for segment in segments_by_chunk[chunk]
        ]
    ):
        return messages
    id_filter = " OR ".join(
        f"message_id BETWEEN {low} AND {high}" for _, low, high in id_ranges
    )
    seen_ids = snapshot.scan(table, segments).filter(id_filter).select("message_id")
    return messages.join(seen_ids, "message_id", "left_anti")


def _append_arrivals(tx: Transaction, table: Table, messages: DataFrame) -> int:
    """Append messages to ``table``, then merge the segments of each chunk except the latest."""
    rows_appended = tx.append_often(table, messages)
    older_chunks = list(group_segments(tx.segments(table)).values())[:-1]
    tx.merge(
        table,
        [
            segment
            for segments in older_chunks
            if len(segments) > 1
            for segment in segments
        ],
    )
    return rows_appended
