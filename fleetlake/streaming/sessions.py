"""Streaming sessionization of vehicle activity.

An arbitrarily late reading can extend a session or merge two. Spark's session windows would need
to retain every session in state to handle this, so batches are merged into a stored table instead.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count_if, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    bucket_number,
    shift_timestamp,
    is_within_duration,
)
from fleetlake.operators.conform import enforce_schema
from fleetlake.operators.latest import SILENT_AFTER
from fleetlake.schemas import BIGINT, DOUBLE, TIMESTAMP, schema
from fleetlake.session import cached
from fleetlake.storage.segments import Segment
from fleetlake.storage.store import Store
from fleetlake.storage.tables import Table
from fleetlake.storage.transaction import Transaction
from fleetlake.streaming.sink import start_sink

SESSIONS = Table(
    "activity_sessions",
    schema(
        vehicle_id=BIGINT,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        reading_count=BIGINT,
        max_speed=DOUBLE,
        min_fuel_pct=DOUBLE,
    ),
    "end_time",
    DAY,
    key=("vehicle_id", "start_time"),
)


def start_sessions(
    readings: DataFrame,
    store: Store,
    gap: timedelta = SILENT_AFTER,
    every: timedelta | None = MINUTE,
) -> StreamingQuery:
    """Maintain ``activity_sessions``. Inactivity longer than ``gap`` ends a session."""

    def merge_batch(tx: Transaction, batch_df: DataFrame) -> None:
        events_df = enforce_schema(batch_df).select(
            "vehicle_id", "time", "time", lit(1), "speed_kph", "fuel_pct"
        )
        # Readings in the same gap-sized time bucket always share a session. Pre-aggregate to
        # one row per vehicle and bucket, regardless of reporting frequency.
        bucketed_df = _aggregate_sessions(
            events_df.toDF(*SESSIONS.columns), bucket_number(gap, "start_time")
        )
        with cached(bucketed_df):
            candidate_segments = _find_candidate_segments(tx, bucketed_df, gap)
            existing_df = tx.scan(SESSIONS, candidate_segments).drop("chunk_start")
            tx.drop(candidate_segments)
            tx.append(
                SESSIONS, _merge_sessions(existing_df.unionByName(bucketed_df), gap)
            )

    return start_sink(readings, store, "sessions", merge_batch, every)


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    aggregated_df = sessions.groupBy("vehicle_id", group_key).agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("reading_count").alias("reading_count"),
        F.max("max_speed").alias("max_speed"),
        F.min("min_fuel_pct").alias("min_fuel_pct"),
    )
    return aggregated_df.select(SESSIONS.columns)


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each vehicle's sessions that overlap or are at most ``gap`` apart."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("start_time")
    prev_max_end = F.max("end_time").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions.withColumn(
        "after_silence", ~is_within_duration(gap, prev_max_end, "start_time")
    )
    sessionized_df = flagged_df.withColumn(
        "session", count_if("after_silence").over(vehicle_window)
    )
    return _aggregate_sessions(sessionized_df, col("session"))


def _find_candidate_segments(
    tx: Transaction, new_sessions: DataFrame, gap: timedelta
) -> list[Segment]:
    """Return segments with sessions overlapping any chunk within ``gap`` of ``new_sessions``."""
    segments = tx.segments(SESSIONS)
    if not segments:
        return []
    chunk_width = tx.chunk_width(SESSIONS)

    def get_overlapping_chunks(margin: timedelta) -> Column:
        first_chunk = bucket_number(chunk_width, shift_timestamp("start_time", -margin))
        return sequence(
            first_chunk, bucket_number(chunk_width, shift_timestamp("end_time", margin))
        )

    batch_chunks = [
        row[0]
        for row in new_sessions.select(explode(get_overlapping_chunks(gap)))
        .distinct()
        .collect()
    ]
    if not batch_chunks:
        return []
    segments_to_scan = [
        segment
        for segment in segments
        if segment.chunk >= min(batch_chunks) * (chunk_width // SECOND)
    ]
    overlaps_batch = arrays_overlap(
        get_overlapping_chunks(timedelta(0)), lit(batch_chunks)
    )
    affected_chunks = tx.rows_per_chunk(
        SESSIONS, tx.scan(SESSIONS, segments_to_scan).filter(overlaps_batch)
    )
    return [segment for segment in segments if segment.chunk in affected_chunks]
