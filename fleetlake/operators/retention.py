"""Time-based retention for raw readings."""

import logging
from datetime import datetime, timedelta

from fleetlake.functions.times import EPOCH, SECOND
from fleetlake.storage.segments import Segment
from fleetlake.storage.snapshot import Snapshot, create_metadata_df
from fleetlake.storage.tables import READINGS, RETENTION_LOG
from fleetlake.storage.transaction import Transaction

log = logging.getLogger(__name__)

_DROPPED_UNTIL_KEY = "dropped_until"


def drop_expired(tx: Transaction, as_of: datetime, drop_after: timedelta) -> int:
    """Drop the raw chunks that end at or before ``as_of - drop_after`` and return their count.

    No readings are scanned or rewritten, so a chunk that spans the cutoff is retained in full.
    The rollup is unchanged, and dropped chunks are recorded in ``retention_log``.
    """
    expired = [
        segment
        for segment in tx.segments(READINGS)
        if segment.ends_by(as_of - drop_after)
    ]
    if not expired:
        return 0
    tx.drop(expired)
    watermark = max(segment.chunk + segment.seconds for segment in expired)
    tx.set_mark(
        _DROPPED_UNTIL_KEY, max(watermark, tx.mark(_DROPPED_UNTIL_KEY, watermark))
    )
    entries = sorted({(segment.start_micros, as_of) for segment in expired})
    tx.append_often(
        RETENTION_LOG, create_metadata_df(tx.spark, entries, RETENTION_LOG.schema)
    )
    log.info("retention: dropped %d chunks", len(entries))
    return len(entries)


def get_retention_watermark(snapshot: Snapshot) -> datetime | None:
    """Return the end of the latest chunk dropped by retention, or ``None`` if none was dropped."""
    watermark = snapshot.mark(_DROPPED_UNTIL_KEY)
    return None if watermark is None else EPOCH + watermark * SECOND


def is_intact(snapshot: Snapshot, segment: Segment) -> bool:
    """Return whether the segment's chunk is guaranteed to hold every reading ever written to it."""
    watermark = snapshot.mark(_DROPPED_UNTIL_KEY)
    return watermark is None or segment.chunk >= watermark
