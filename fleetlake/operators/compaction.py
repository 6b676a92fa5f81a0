"""Compact, archive and rechunk raw data without modifying any rows.

Each operation rewrites its chunks in bulk rather than running one Spark job per chunk. The old
files remain in the table until the transaction commits the new ones.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql.functions import desc

from fleetlake.functions.times import EPOCH, SECOND, micros
from fleetlake.operators.retention import is_intact
from fleetlake.storage.segments import Segment, group_segments, total_bytes
from fleetlake.storage.snapshot import create_metadata_df
from fleetlake.storage.tables import COMPACTION_LOG, READINGS, WriteLayout
from fleetlake.storage.transaction import Transaction

log = logging.getLogger(__name__)

BYTES_PER_TASK = 256 * 1024**2

# Parquet v2 pages delta-encode sorted timestamps, which compresses far better.
_COMPACT_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def compact_aged(
    tx: Transaction,
    as_of: datetime,
    compact_after: timedelta,
    whole_chunks: bool = False,
) -> int:
    """Compact the chunks that end at or before ``as_of - compact_after`` and return their count.

    Already compacted chunks are skipped unless they have received late-arriving rows.

    Rows are range-partitioned evenly across tasks, which requires an extra sampling pass. With
    ``whole_chunks``, which suits a large backlog, only chunks too large for one task are sampled.
    """
    aged_segments = [
        seg for seg in tx.segments(READINGS) if seg.ends_by(as_of - compact_after)
    ]
    return _compact_in_place(tx, aged_segments, as_of, whole_chunks)


def compact_chunks(
    tx: Transaction, as_of: datetime, chunk_starts: Iterable[datetime] | None = None
) -> int:
    """Compact the given chunks (all by default) regardless of age; return the number rewritten."""
    segments = tx.segments(READINGS)
    if chunk_starts is not None:
        selected_starts = {micros(start - EPOCH) for start in chunk_starts}
        segments = [seg for seg in segments if seg.start_micros in selected_starts]
    return _compact_in_place(tx, segments, as_of)


def archive_chunks(
    tx: Transaction, as_of: datetime, cold_after: timedelta, cold_root: str
) -> int:
    """Move the chunks ending by ``as_of - cold_after`` to ``cold_root`` and return their count.

    Chunks are compacted during the move and remain visible to all readers of the table.
    Late-arriving rows for a cold chunk are written to the hot tier and archived on the next run.
    Stores must not share a ``cold_root``.
    """
    to_archive = [
        seg
        for seg in tx.segments(READINGS)
        if seg.ends_by(as_of - cold_after) and not seg.cold_root
    ]
    _compact_segments(tx, to_archive, as_of, cold_root)
    return len(group_segments(to_archive))


def rechunk(tx: Transaction, width: timedelta) -> None:
    """Rewrite the table in chunks of ``width``, preserving storage tier and compaction state."""
    outdated = [seg for seg in tx.segments(READINGS) if seg.seconds != width // SECOND]
    tx.set_chunk_width(READINGS, width)
    by_state = group_segments(
        outdated, lambda seg: (seg.cold_root, seg.compacted, seg.counted)
    )
    for (cold_root, compacted, counted), segments in by_state.items():
        if compacted:
            tx.relabel(_write_compacted(tx, segments, cold_root), counted=counted)
        else:
            tx.merge(READINGS, segments)


def _compact_in_place(
    tx: Transaction,
    segments: list[Segment],
    as_of: datetime,
    whole_chunks: bool = False,
) -> int:
    """Fully rewrite each chunk that has uncompacted rows to restore its sort order."""
    chunks = group_segments(segments, lambda seg: (seg.chunk, seg.cold_root)).values()
    to_compact = [
        seg
        for parts in chunks
        if not all(part.compacted for part in parts)
        for seg in parts
    ]
    for cold_root, tier_segments in group_segments(
        to_compact, lambda seg: seg.cold_root
    ).items():
        _compact_segments(tx, tier_segments, as_of, cold_root, whole_chunks)
    return len(group_segments(to_compact))


def _compact_segments(
    tx: Transaction,
    segments: list[Segment],
    as_of: datetime,
    cold_root: str | None,
    whole_chunks: bool = False,
) -> None:
    """Replace ``segments`` with one compacted segment per chunk in the given tier and log sizes.

    The log records uncompacted bytes as "before" and the increase in compacted bytes as "after",
    so a chunk's entries sum to its originally written size and its current size.
    """
    log_entries = []
    # The rollup is additive-only for expired time ranges, so uncounted rows must stay separate.
    for batch in group_segments(
        segments, lambda seg: seg.counted or is_intact(tx, seg)
    ).values():
        by_chunk = group_segments(batch)
        counted_segments = []
        for new_seg in _write_compacted(tx, batch, cold_root, whole_chunks):
            old_segments = by_chunk[new_seg.chunk]
            uncompacted_bytes = total_bytes(
                seg for seg in old_segments if not seg.compacted
            )
            added_bytes = new_seg.size_bytes - (
                total_bytes(old_segments) - uncompacted_bytes
            )
            log_entries.append(
                (
                    new_seg.write,
                    new_seg.start_micros,
                    as_of,
                    uncompacted_bytes,
                    added_bytes,
                )
            )
            if all(seg.counted for seg in old_segments):
                counted_segments.append(new_seg)
        tx.relabel(counted_segments, counted=True)
    if log_entries:
        tx.append_often(
            COMPACTION_LOG,
            create_metadata_df(tx.spark, log_entries, COMPACTION_LOG.schema),
        )
        log.info("compaction: rewrote %d chunks", len(log_entries))


def _write_compacted(
    tx: Transaction,
    segments: list[Segment],
    cold_root: str | None,
    whole_chunks: bool = False,
) -> list[Segment]:
    """Write rows clustered by vehicle, newest first, so scans can skip other vehicles.

    Range partitioning splits a skewed chunk or vehicle across as many tasks as its size requires.
    The row index in the source file is the tiebreaker, so even duplicate readings can be split.
    """
    parallelism = tx.spark.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(total_bytes(segments) / BYTES_PER_TASK), parallelism)
    range_layout = WriteLayout(
        ["vehicle_id", desc("time"), "row_index"], num_partitions, _COMPACT_OPTIONS
    )
    write_plan = (
        _plan_skew_aware_layouts(tx, segments, range_layout)
        if whole_chunks
        else [(segments, range_layout)]
    )
    new_segments = []
    for batch, layout in write_plan:
        df = tx.scan(READINGS, batch, "_metadata.row_index")
        new_segments += tx.rewrite(
            READINGS, batch, df, layout=layout, cold_root=cold_root, compacted=True
        )
    return new_segments


def _plan_skew_aware_layouts(
    tx: Transaction, segments: list[Segment], range_layout: WriteLayout
) -> Iterator[tuple[list[Segment], WriteLayout]]:
    """Yield up to two ``(segments, layout)`` batches, separating skewed chunks from the rest.

    No task gets more rows than it would under ``range_layout``. Chunks are sized by row count
    because duplicate readings compress to almost nothing.
    """
    row_counts = tx.stored_rows_per_chunk(READINGS, segments)
    target_rows = math.ceil(sum(row_counts.values()) / range_layout.sorted_ranges)
    for is_skewed, batch in group_segments(
        segments, lambda seg: row_counts[seg.chunk] > target_rows
    ).items():
        rows_by_chunk_index = {
            seg.chunk // seg.seconds: row_counts[seg.chunk] for seg in batch
        }
        num_tasks = math.ceil(sum(rows_by_chunk_index.values()) / target_rows)
        if is_skewed:
            yield batch, replace(range_layout, sorted_ranges=num_tasks)
        else:
            num_tasks = next(
                n
                for n in count(num_tasks, num_tasks)
                if _max_rows_per_task(rows_by_chunk_index, n) <= target_rows
            )
            yield batch, replace(
                range_layout, sorted_ranges=None, chunk_tasks=num_tasks
            )


def _max_rows_per_task(rows_by_chunk_index: dict[int, int], num_tasks: int) -> int:
    """Return the maximum rows per task when chunks are assigned by index modulo ``num_tasks``."""
    rows_per_task = Counter()
    for chunk_index, row_count in rows_by_chunk_index.items():
        rows_per_task[chunk_index % num_tasks] += row_count
    return max(rows_per_task.values())
