"""Correct the timestamps of stored readings affected by vehicle clock skew."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from fleetlake.functions.sensors import is_future_dated
from fleetlake.functions.times import MINUTE, micros_between, is_within_duration
from fleetlake.operators.joins import join_raw
from fleetlake.operators.panels import reset_low_fuel_panel
from fleetlake.operators.refresh import catch_up_rollup, recompute_chunks
from fleetlake.operators.retention import is_intact
from fleetlake.operators.runs import attach_runs, find_runs, aggregate_to_points
from fleetlake.storage.scratch import materialized
from fleetlake.storage.tables import READINGS
from fleetlake.storage.transaction import Transaction

# Earlier timestamps indicate a clock that was never set.
MIN_VALID_TIMESTAMP = datetime(2000, 1, 1, tzinfo=timezone.utc)
EPISODE_GAP = MINUTE


def compute_clock_corrections(readings: DataFrame) -> DataFrame:
    """Return ``(vehicle_id, time, corrected)`` for each timestamp from a fast or unset clock.

    Consecutive invalid timestamps within ``EPISODE_GAP`` form an episode. Each episode is shifted
    by the minimum lag between a timestamp and its first arrival. This preserves their spacing and
    ensures that no corrected timestamp is later than its arrival.
    """
    invalid_readings = readings.filter(
        is_future_dated() | (col("time") < lit(MIN_VALID_TIMESTAMP))
    )
    points = aggregate_to_points(
        invalid_readings, F.max(micros_between("received_at", "time")).alias("ahead")
    )

    def is_same_episode(point: Column, next_point: Column) -> Column:
        return is_within_duration(EPISODE_GAP, point["time"], next_point["time"])

    episodes = find_runs(points, is_same_episode, peaks={"most_ahead": "ahead"})
    corrected = timestamp_micros(unix_micros("time") - col("most_ahead"))
    return attach_runs(points, episodes).select(
        "vehicle_id", "time", corrected.alias("corrected")
    )


def repair_clocks(tx: Transaction) -> None:
    """Correct invalid timestamps, move the rows to the right chunks and refresh the rollup.

    Only the source chunks of corrected rows are rewritten. A corrected row keeps its
    ``original_time`` and is never corrected again. Rows without ``received_at`` are skipped, as are
    rows already aggregated into the rollup for expired time ranges, which cannot be retracted.
    """
    eligible_segments = [
        seg for seg in tx.segments(READINGS) if is_intact(tx, seg) or not seg.counted
    ]
    is_correctable = col("received_at").isNotNull() & col("original_time").isNull()
    with materialized(
        compute_clock_corrections(
            tx.scan(READINGS, eligible_segments).filter(is_correctable)
        )
    ) as corrections:
        affected_chunks = tx.rows_per_chunk(READINGS, corrections)
        if not (
            old_segments := [
                seg for seg in eligible_segments if seg.chunk in affected_chunks
            ]
        ):
            return
        needs_correction = is_correctable & col("corrected").isNotNull()
        time_columns = {
            "time": when(needs_correction, col("corrected")).otherwise(col("time")),
            "original_time": when(needs_correction, col("time")).otherwise(
                col("original_time")
            ),
        }
        joined = join_raw(
            tx.scan(READINGS, old_segments), corrections, ["vehicle_id", "time"], "left"
        )
        new_segments = tx.rewrite(
            READINGS, old_segments, joined.withColumns(time_columns)
        )
    recompute_chunks(
        tx, [seg for seg in old_segments + new_segments if is_intact(tx, seg)]
    )
    catch_up_rollup(tx)
    reset_low_fuel_panel(tx)
