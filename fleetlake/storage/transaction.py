"""Transactions that stage writes in new Parquet directories for an atomic commit."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    broadcast,
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from fleetlake.functions.numbers import floor_div
from fleetlake.functions.times import MINUTE, SECOND
from fleetlake.schemas import BIGINT, schema
from fleetlake.session import cached
from fleetlake.storage.files import HadoopFileSystem
from fleetlake.storage.manifest import Manifest
from fleetlake.storage.parquet import partitioned_write_settings, rebalance_and_sort
from fleetlake.storage.segments import Segment, group_segments, total_bytes
from fleetlake.storage.snapshot import Snapshot
from fleetlake.storage.tables import WriteLayout, Table

MAX_BROADCAST_KEYS = 500_000
MAX_SEGMENTS_PER_CHUNK = 16
# Thresholds at which a chunk's existing data (bytes) and incoming data (rows) fill their own files.
LARGE_SEGMENT_BYTES = 4 * 1024**2
LARGE_SEGMENT_ROWS = 200_000


@dataclass(frozen=True)
class WriteResult:
    """The segments and row count produced by one write."""

    segments: list[Segment]
    rows: int


class Transaction(Snapshot):
    """A writable snapshot. Uncommitted changes are visible only to its own reads."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        manifest: Manifest,
        files: HadoopFileSystem,
    ) -> None:
        super().__init__(spark, root, manifest)
        self._files = files
        self.new_folders: list[str] = []
        self.dropped: list[Segment] = []

    def set_mark(self, name: str, value: Any) -> None:
        """Set a marker: a small JSON value committed atomically with the data."""
        self.manifest = replace(
            self.manifest, marks={**self.manifest.marks, name: value}
        )

    def first_time(self, step: str) -> bool:
        """Mark ``step`` as done and return True if it was not already marked."""
        already_done = self.mark(f"done/{step}", False)
        self.set_mark(f"done/{step}", True)
        return not already_done

    def claim(self, key: str, value: str) -> bool:
        """Set a write-once marker. Return True if it is new; raise if it has a different value."""
        existing = self.mark(f"claim/{key}")
        if existing not in (None, value):
            raise ValueError(
                f"{key} in {self.root} is {existing}, not {value}; use a new store"
            )
        self.set_mark(f"claim/{key}", value)
        return existing is None

    def set_chunk_width(self, table: Table, width: timedelta) -> None:
        """Set the chunk width for future writes. Chunks of a different width must be rewritten."""
        if width < MINUTE or width % MINUTE:
            raise ValueError(
                f"a chunk must be a whole number of minutes wide, not {width}"
            )
        widths = {**self.manifest.widths, table.name: width // SECOND}
        self.manifest = replace(self.manifest, widths=widths)

    def create(self, table: Table, chunk_width: timedelta | None = None) -> None:
        """Create an empty table if it does not already exist."""
        if table.name not in self.manifest.widths:
            self.set_chunk_width(
                table, table.chunk_width if chunk_width is None else chunk_width
            )

    def append(
        self,
        table: Table,
        rows: DataFrame,
        layout: WriteLayout | None = None,
        cold_root: str | None = None,
        spread: DataFrame | None = None,
        **segment_fields: Any,
    ) -> WriteResult:
        """Append ``rows`` to the table, partitioned by chunk, in one Spark job.

        ``spread`` holds additional rows that are already evenly distributed and skip the shuffle.
        ``segment_fields`` sets additional fields on the new segments.
        """
        self.create(table)
        layout = layout or WriteLayout(order=table.key)
        width = self.chunk_width(table)
        cold_root = cold_root and self._files.qualify(cold_root)
        write_dir = self._files.new_folder(
            f"{cold_root or self.root}/{table.name}", "write="
        )
        self.new_folders.append(write_dir)

        observation = Observation()
        with partitioned_write_settings(rows):
            chunk_start = self.chunk_of(table, table.time_column)
            chunked_df = rows.withColumn("chunk", chunk_start)
            partitioned_df = (
                _repartition_by_chunk(chunked_df, layout, width)
                if table.time_column
                else chunked_df
            )
            if spread is not None:
                combined_df = partitioned_df.unionByName(
                    spread.withColumn("chunk", chunk_start)
                )
                partitioned_df = combined_df.sortWithinPartitions(
                    "chunk", *layout.order
                )
            output_df = partitioned_df.to(schema(table.schema, chunk=BIGINT))
            writer = output_df.observe(observation, F.count("*").alias("rows")).write
            writer.options(**layout.options).parquet(
                write_dir, mode="append", partitionBy="chunk"
            )

        write_id = write_dir.rpartition("=")[2]
        serial = self.manifest.writes + 1
        segments = [
            Segment(
                table.name,
                write_id,
                chunk,
                width // SECOND,
                size,
                serial,
                cold_root,
                **segment_fields,
            )
            for chunk, size in self._files.written_partitions(
                write_dir, "chunk"
            ).items()
        ]
        if not segments:
            return WriteResult([], 0)
        self.manifest = replace(self.manifest, writes=serial)
        self._swap([], segments)
        return WriteResult(segments, observation.get["rows"])

    def append_often(self, table: Table, rows: DataFrame) -> int:
        """Append to a table that receives frequent small writes and return the appended row count.

        When a chunk reaches ``MAX_SEGMENTS_PER_CHUNK``, the smaller half of its segments is merged,
        so the manifest grows with the number of chunks rather than the number of writes.
        """
        row_count = self.append(table, rows).rows
        candidates = (
            seg for seg in self.segments(table) if not (seg.compacted or seg.cold_root)
        )
        to_merge = []
        for group in group_segments(
            candidates, lambda seg: (seg.chunk, seg.counted)
        ).values():
            if len(group) >= MAX_SEGMENTS_PER_CHUNK:
                to_merge += sorted(group, key=lambda seg: seg.size_bytes)[
                    : len(group) // 2 + 1
                ]
        self.merge(table, to_merge)
        return row_count

    def merge(self, table: Table, segments: list[Segment]) -> None:
        """Merge ``segments`` into one per chunk, keeping ``counted`` rows separate."""
        for counted, group in group_segments(segments, lambda seg: seg.counted).items():
            self.rewrite(table, group, self.scan(table, group), counted=counted)

    def rewrite(
        self, table: Table, old: list[Segment], rows: DataFrame, **append_kwargs: Any
    ) -> list[Segment]:
        """Replace ``old`` with ``rows``, written via ``append``, and return the new segments."""
        self.drop(old)
        return self.append(table, rows, **append_kwargs).segments

    def released_bytes(self, table: Table) -> tuple[int, int]:
        """Return the bytes that will be freed and retained for the table's dropped segments.

        Files written by another process are retained.
        """
        dropped = [seg for seg in self.dropped if seg.table == table.name]
        freed = total_bytes(
            seg for seg in dropped if self._files.is_own(seg.folder(self.root))
        )
        return freed, total_bytes(dropped) - freed

    def drop(self, segments: list[Segment]) -> None:
        """Remove ``segments`` from the manifest."""
        self.dropped += segments
        self._swap(segments, [])

    def relabel(self, segments: list[Segment], **segment_fields: Any) -> list[Segment]:
        """Update the manifest metadata for ``segments`` without rewriting their files."""
        updated_segments = [replace(segment, **segment_fields) for segment in segments]
        self._swap(segments, updated_segments)
        return updated_segments

    def overwrite(self, table: Table, rows: DataFrame) -> WriteResult:
        """Overwrite the entire table with ``rows``."""
        self.drop(self.segments(table))
        return self.append(table, rows)

    def upsert(
        self,
        table: Table,
        incoming_df: DataFrame,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        newest_by: str | None = None,
    ) -> WriteResult:
        """Upsert ``incoming_df``, which must have one row per key, into a keyed table.

        On a key conflict the incoming row replaces the existing one, unless ``resolve`` is given;
        it receives both rows and returns one per key. Chunks without incoming rows are neither
        read nor written. In affected chunks, small segments are merged with the incoming rows, and
        a large segment is rewritten only if it contains a matching key.

        Set ``newest_by`` to a timestamp column if ``resolve`` always keeps the row with the later
        value. Existing rows older than all incoming rows are then not read for comparison.
        """
        if not self.segments(table):
            return self.append(table, incoming_df)
        with cached(incoming_df):
            chunk_counts = self.rows_per_chunk(table, incoming_df)
            affected = [
                segment
                for segment in self.segments(table)
                if segment.chunk in chunk_counts
            ]
            if not affected:
                return self.append(table, incoming_df)
            is_candidate = (
                _not_older_than(incoming_df, newest_by) if newest_by else lit(True)
            )
            if any(map(_is_large, affected)):
                return self._upsert_large(
                    table, incoming_df, chunk_counts, affected, resolve, is_candidate
                )
            may_conflict = self.in_chunks_of(table, affected, table.time_column)
            key_cols = list(table.key)
            num_keys = sum(chunk_counts[chunk] for chunk in group_segments(affected))
            keys_df = _broadcast_if_small(
                incoming_df.filter(may_conflict).select(key_cols), num_keys
            )

            existing_df, upserts_df = (
                self.scan(table, affected).drop("chunk_start"),
                incoming_df,
            )
            if resolve:
                candidates_df = existing_df.filter(is_candidate).join(
                    keys_df, key_cols, "left_semi"
                )
                candidates_df = candidates_df.unionByName(
                    incoming_df.filter(may_conflict)
                )
                upserts_df = resolve(candidates_df).unionByName(
                    incoming_df.filter(~may_conflict)
                )
            self.drop(affected)
            return self.append(
                table,
                existing_df.join(keys_df, key_cols, "left_anti").unionByName(
                    upserts_df
                ),
            )

    def _upsert_large(
        self,
        table: Table,
        incoming_df: DataFrame,
        chunk_counts: dict[int, int],
        affected: list[Segment],
        resolve: Callable[[DataFrame], DataFrame] | None,
        is_candidate: Column,
    ) -> WriteResult:
        """Upsert into large segments, finding conflicts by key alone to avoid shuffling other rows.

        A segment is read for ``resolve`` only if it has a conflicting row matching ``is_candidate``.
        """
        key_cols, incoming_df = list(table.key), incoming_df.select(table.columns)
        bulk_chunks = {
            chunk
            for chunk, count in chunk_counts.items()
            if count >= LARGE_SEGMENT_ROWS
        }

        def find_conflicts(segments: list[Segment]) -> DataFrame:
            keys_df = incoming_df.filter(
                self.in_chunks_of(table, segments, table.time_column)
            ).select(key_cols)
            keys_df = _broadcast_if_small(
                keys_df, sum(chunk_counts[chunk] for chunk in group_segments(segments))
            )
            existing_df = self.scan(table, segments, "write", "chunk")
            existing_df = existing_df.select(
                *key_cols, "write", "chunk", is_candidate.alias("may_win")
            )
            return existing_df.join(keys_df, key_cols, "left_semi")

        # Join bulk-loaded chunks separately so the few late-arriving keys can still be broadcast.
        segment_groups = group_segments(
            affected, lambda seg: seg.chunk in bulk_chunks
        ).values()
        with cached(
            reduce(DataFrame.union, map(find_conflicts, segment_groups))
        ) as conflicts_df:
            agg_exprs = F.count("*"), bool_or("may_win")
            segment_stats = (
                conflicts_df.groupBy("write", "chunk").agg(*agg_exprs).collect()
            )
            conflict_counts = {
                (write_id, chunk): count for write_id, chunk, count, _ in segment_stats
            }
            unresolved = {
                (write_id, chunk)
                for write_id, chunk, _, has_candidate in segment_stats
                if has_candidate
            }
            keys_df = _broadcast_if_small(
                conflicts_df.select(key_cols), sum(conflict_counts.values())
            )
            small_segments = [seg for seg in affected if not _is_large(seg)]
            large_with_conflicts = [
                seg
                for seg in affected
                if _is_large(seg) and (seg.write, seg.chunk) in conflict_counts
            ]

            def scan_and_join(segments: list[Segment], join_type: str) -> DataFrame:
                return (
                    self.scan(table, segments)
                    .drop("chunk_start")
                    .join(keys_df, key_cols, join_type)
                )

            shuffle_df, upserts_df = (
                scan_and_join(small_segments, "left_anti"),
                incoming_df,
            )
            if resolve and unresolved:
                segments_to_resolve = [
                    seg for seg in affected if (seg.write, seg.chunk) in unresolved
                ]
                candidates_df = scan_and_join(segments_to_resolve, "left_semi")
                candidates_df = candidates_df.unionByName(
                    incoming_df.join(keys_df, key_cols, "left_semi")
                )
                shuffle_df = shuffle_df.unionByName(resolve(candidates_df))
                upserts_df = incoming_df.join(keys_df, key_cols, "left_anti")
            in_bulk_chunk = self.chunk_of(table, table.time_column).isin(bulk_chunks)
            no_shuffle_df = scan_and_join(
                large_with_conflicts, "left_anti"
            ).unionByName(upserts_df.filter(in_bulk_chunk))
            self.drop(small_segments + large_with_conflicts)
            return self.append(
                table,
                shuffle_df.unionByName(upserts_df.filter(~in_bulk_chunk)),
                spread=no_shuffle_df,
            )

    def _swap(self, old: list[Segment], new: list[Segment]) -> None:
        segments = self.manifest.segments.difference(old).union(new)
        self.manifest = replace(self.manifest, segments=segments)


def _is_large(segment: Segment) -> bool:
    return segment.size_bytes >= LARGE_SEGMENT_BYTES


def _not_older_than(incoming_df: DataFrame, time_col: str) -> Column:
    """Return a predicate excluding rows known to predate all of ``incoming_df`` by ``time_col``.

    It compares against a literal, so scans can skip older files using their statistics.
    """
    min_micros = (
        incoming_df.orderBy(asc_nulls_first(time_col))
        .select(unix_micros(time_col))
        .first()[0]
    )
    if min_micros is None:
        return lit(True)
    return col(time_col).isNull() | (col(time_col) >= timestamp_micros(lit(min_micros)))


def _broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Broadcast a small key set so that joining a few late rows does not shuffle large chunks."""
    return broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys


def _repartition_by_chunk(
    rows: DataFrame, layout: WriteLayout, width: timedelta
) -> DataFrame:
    """Repartition rows by ``chunk`` to produce a small number of evenly sized files."""
    if layout.chunk_tasks:
        partition_id = pmod(
            floor_div(col("chunk"), width // SECOND), layout.chunk_tasks
        ).cast("int")
        partitioned_df = rows.repartitionById(layout.chunk_tasks, partition_id)
        return partitioned_df.sortWithinPartitions("chunk", *layout.order)
    if not layout.sorted_ranges:
        return rebalance_and_sort(rows, "chunk", layout.order)
    range_partitioned_df = rows.repartitionByRange(
        layout.sorted_ranges, "chunk", *layout.order
    )
    return range_partitioned_df.sortWithinPartitions("chunk", *layout.order)
