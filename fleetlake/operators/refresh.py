"""Read the stored rollups and keep them in sync with the raw readings.

Where the raw table is intact, buckets are recomputed and overwritten, so retrying a step never
double-counts. Summaries are merged incrementally only where earlier readings have been dropped.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unix_micros

from fleetlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    ceil_timestamp,
    floor_timestamp,
    in_half_open_range,
    micros,
    time_bucket,
)
from fleetlake.operators.retention import get_retention_watermark, is_intact
from fleetlake.operators.rollup import add_up, finish, summarise
from fleetlake.policies import RefreshPolicy
from fleetlake.storage.segments import Segment, find_overlapping_segments
from fleetlake.storage.snapshot import Snapshot
from fleetlake.storage.tables import READINGS, ROLLUP
from fleetlake.storage.transaction import Transaction

# Rollup tables for long dashboard ranges, keyed by bucket width, each a multiple of the previous.
COARSER_LEVELS = {
    5 * MINUTE: replace(ROLLUP, name="telemetry_5min", chunk_width=DAY),
    HOUR: replace(ROLLUP, name="telemetry_1hour", chunk_width=7 * DAY),
    DAY: replace(ROLLUP, name="telemetry_1day", chunk_width=28 * DAY),
}

# Builds a predicate on the named time column that includes or excludes whole minutes.
TimeFilter = Callable[[str], Column]


def read_rollup(
    snapshot: Snapshot, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Read finalized minute buckets starting in ``[start, end)``. Only scans and projects."""
    return finish(snapshot.read(ROLLUP, start, end))


def claim_rollup_ownership(tx: Transaction, owner: str = "refreshes") -> None:
    """Claim the rollup, failing if it has another owner, since both would count each reading."""
    tx.claim("the rollup's keeper", owner)


def upsert_summaries(tx: Transaction, summaries: DataFrame) -> None:
    """Merge summaries of uncounted readings into existing buckets and insert any new buckets."""
    tx.upsert(ROLLUP, summaries, resolve=add_up)


def refresh_range(
    tx: Transaction, start: datetime | None = None, end: datetime | None = None
) -> None:
    """Recompute the whole minutes within ``[start, end)``, leaving other buckets unchanged.

    Only the raw and rollup chunks that overlap the range are read. Buckets whose raw chunk was
    dropped are preserved, even if late data has since arrived for it, because the rollup is the
    only remaining record of their readings.
    """
    lower_bounds = [
        ceil_timestamp(start, MINUTE) if start else None,
        get_retention_watermark(tx),
    ]
    start = max(filter(None, lower_bounds), default=None)
    end = floor_timestamp(end, MINUTE) if end else None
    if start and end and start >= end:
        return
    raw_segments = tx.segments(READINGS, start, end)
    in_range = partial(in_half_open_range, start=start, end=end)
    _replace_buckets(tx, raw_segments, tx.segments(ROLLUP, start, end), in_range)
    covered_segments = [
        segment
        for segment in raw_segments
        if not (start and segment.starts_before(start))
        and (not end or segment.ends_by(end))
    ]
    tx.relabel(covered_segments, counted=True)


def refresh_by_policy(tx: Transaction, as_of: datetime, policy: RefreshPolicy) -> None:
    """Refresh the policy's window. Readings that arrive too late are left to ``catch_up_rollup``.

    This runs every minute, so a read-optimized rollup is first rewritten into hourly chunks.
    """
    if tx.chunk_width(ROLLUP) > HOUR:
        summaries = tx.read(ROLLUP)
        tx.set_chunk_width(ROLLUP, HOUR)
        tx.overwrite(ROLLUP, summaries)
    refresh_range(tx, *policy.window(as_of))


def catch_up_rollup(tx: Transaction) -> None:
    """Backfill the rollup with every stored reading it may be missing, regardless of age.

    The manifest tracks pending segments, so it does not matter when or by which process they were
    written. If a chunk also has other rows, only the minutes those segments span are recomputed.
    """
    pending = [segment for segment in tx.segments(READINGS) if not segment.counted]
    intact = [segment for segment in pending if is_intact(tx, segment)]
    has_older_rows = len(
        find_overlapping_segments(tx.segments(READINGS), intact)
    ) > len(intact)
    time_filter = (
        _build_segment_time_filter(tx, intact) if has_older_rows else _match_all_times
    )
    _replace_buckets(tx, intact, tx.segments(ROLLUP), time_filter)
    tx.relabel(intact, counted=True)
    if late_segments := [segment for segment in pending if not is_intact(tx, segment)]:
        claim_rollup_ownership(tx)
        upsert_summaries(tx, summarise(tx.scan(READINGS, late_segments)))
        tx.relabel(late_segments, counted=True)


def recompute_chunks(tx: Transaction, changed_segments: list[Segment]) -> None:
    """Rebuild the buckets of the raw chunks where ``changed_segments`` were added or removed."""
    _replace_buckets(tx, changed_segments, tx.segments(ROLLUP), _match_all_times)
    tx.relabel(
        find_overlapping_segments(tx.segments(READINGS), changed_segments), counted=True
    )


def _match_all_times(_column: str) -> Column:
    return lit(True)


def _build_segment_time_filter(tx: Transaction, segments: list[Segment]) -> TimeFilter:
    """Build a filter for the minutes spanned by the segments. Collects one range per chunk."""
    minute = unix_micros(time_bucket(MINUTE, "time"))
    by_chunk = tx.scan(READINGS, segments).groupBy("chunk_start")
    ranges = by_chunk.agg(F.min(minute), F.max(minute) + micros(MINUTE)).drop(
        "chunk_start"
    )
    condition = " OR ".join(
        f"{{0}} >= timestamp_micros({start}) AND {{0}} < timestamp_micros({end})"
        for start, end in ranges.collect()
    )
    return lambda column: expr(condition.format(column))


def _replace_buckets(
    tx: Transaction,
    chunks: list[Segment],
    rollup_segments: list[Segment],
    time_filter: TimeFilter,
) -> None:
    """Replace the buckets of raw ``chunks`` that match ``time_filter`` in ``rollup_segments``."""
    if not chunks:
        return
    claim_rollup_ownership(tx)
    readings = tx.scan(
        READINGS, find_overlapping_segments(tx.segments(READINGS), chunks)
    )
    summaries = summarise(readings.filter(time_filter("time")))
    if affected := find_overlapping_segments(rollup_segments, chunks):
        is_stale = time_filter("bucket") & tx.in_chunks_of(READINGS, chunks, "bucket")
        unchanged_df = tx.scan(ROLLUP, affected).filter(~is_stale).drop("chunk_start")
        summaries = unchanged_df.unionByName(summaries)
    tx.rewrite(ROLLUP, affected, summaries)


def refresh_coarser_levels(
    tx: Transaction, start: datetime | None = None, end: datetime | None = None
) -> None:
    """Recompute the coarser buckets overlapping ``[start, end)`` from the next finer level."""
    source_table = ROLLUP
    for width, table in COARSER_LEVELS.items():
        start = floor_timestamp(start, width) if start else None
        end = ceil_timestamp(end, width) if end else None
        rebucketed = tx.read(source_table, start, end).withColumn(
            "bucket", time_bucket(width, "bucket")
        )
        summaries = add_up(rebucketed)
        if affected := tx.segments(table, start, end):
            unchanged_df = tx.scan(table, affected).filter(
                ~in_half_open_range("bucket", start, end)
            )
            summaries = unchanged_df.drop("chunk_start").unionByName(summaries)
        tx.rewrite(table, affected, summaries)
        source_table = table
