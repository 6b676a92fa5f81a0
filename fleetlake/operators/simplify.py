"""Simplify position tracks with the Douglas-Peucker algorithm.

A segment is split at its farthest point until all points are within the tolerance. Ties go to the
point closest to the segment's midpoint in time, then to the earlier one. Spark and NumPy use the
same arithmetic, so the result does not depend on which of them splits a segment.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    cos,
    count,
    get,
    inline,
    radians,
    struct,
    unix_micros,
)

from fleetlake.functions.geo import METRES_PER_DEGREE
from fleetlake.operators.runs import attach_runs
from fleetlake.operators.trips import position_points, trip_extents
from fleetlake.storage.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PIECE_POINTS = 100_000

_POINT = ["vehicle_id", "time", "latitude", "longitude"]
_PIECE_KEY = ["vehicle_id", "piece"]
# A segment has stalled if it retains over this fraction of its points after this many Spark passes.
_STALL_PASSES, _STALL_SHARE = 12, 0.9


def simplify_tracks(
    readings: DataFrame,
    tolerance_metres: float,
    max_piece_points: int = MAX_PIECE_POINTS,
) -> DataFrame:
    """Return the points of each simplified track; all dropped points lie within the tolerance.

    Segments larger than ``max_piece_points`` are split with distributed aggregations, and the
    rest are each simplified within a single task. This threshold does not affect the result.
    """
    east_scale = cos(radians("first.latitude"))
    tracks = materialize(trip_extents(readings).withColumn("east_scale", east_scale))
    is_long = F.col("readings") > max_piece_points
    points = position_points(readings)
    simplified_short = _thin_in_tasks(
        attach_runs(points, tracks.filter(~is_long)), tolerance_metres
    )
    if tracks.filter(is_long).isEmpty():
        return simplified_short

    long_tracks = tracks.filter(is_long).drop("readings")
    long_points = materialize(attach_runs(points, long_tracks).select(_POINT))
    segments = _split_large_segments(
        long_points, long_tracks, tolerance_metres, max_piece_points
    )
    straight_segments = segments.filter(~F.col("bends"))
    endpoints = straight_segments.select("vehicle_id", inline(array("first", "last")))
    simplified_pieces = _thin_in_tasks(
        attach_runs(long_points, segments.filter("bends")), tolerance_metres
    )
    return simplified_short.unionByName(
        simplified_pieces.unionByName(endpoints).distinct()
    )


def _split_large_segments(
    points: DataFrame, segments: DataFrame, tolerance: float, max_points: int
) -> DataFrame:
    """Split ``segments`` until each is within the tolerance or fits in one task.

    The ``bends`` column flags segments that still exceed the tolerance. A track that widens
    steadily, such as a spiral, loses only one point per pass. A segment that stalls this way is
    left for a single task to simplify, while the others continue to be split.
    """
    point = struct("time", "latitude", "longitude")
    current, start, end = (
        _project_to_plane(col) for col in (point, F.col("first"), F.col("last"))
    )
    distance_sq = _squared_distance(current, start, end, F.greatest, F.least)
    midpoint_offset = F.abs(2 * current["t"] - start["t"] - end["t"])
    farthest = F.min(struct(-distance_sq, midpoint_offset, point.alias("point")))[
        "point"
    ]
    recent_sizes = F.slice(array_prepend("sizes", F.col("points")), 1, _STALL_PASSES)
    baseline_size = get("sizes", _STALL_PASSES - 1)
    is_shrinking = baseline_size.isNull() | (
        F.col("points") <= _STALL_SHARE * baseline_size
    )
    should_split = F.col("bends") & (F.col("points") > max_points) & is_shrinking

    finished = []
    segments = segments.withColumn("sizes", array().cast("array<bigint>"))
    while True:
        segment_stats = materialize(
            attach_runs(points, segments)
            .groupBy("vehicle_id", "first", "last", "east_scale", "sizes")
            .agg(
                farthest.alias("farthest"),
                (F.max(distance_sq) > tolerance**2).alias("bends"),
                count("*").alias("points"),
            )
            .withColumn("sizes", recent_sizes)
        )
        if segment_stats.filter(should_split).isEmpty():
            return reduce(DataFrame.unionByName, finished, segment_stats)
        finished.append(segment_stats.filter(~should_split))
        subsegments = [
            struct(F.col(first).alias("first"), F.col(last).alias("last"))
            for first, last in (("first", "farthest"), ("farthest", "last"))
        ]
        segments = segment_stats.filter(should_split).select(
            "vehicle_id", "east_scale", "sizes", inline(array(subsegments))
        )


def _project_to_plane(point: Column) -> dict[str, Column]:
    return {
        "t": unix_micros(point["time"]),
        "x": point["longitude"] * F.col("east_scale") * METRES_PER_DEGREE,
        "y": point["latitude"] * METRES_PER_DEGREE,
    }


def _squared_distance(
    point: Any, start: Any, end: Any, greatest: Callable, least: Callable
) -> Any:
    """Return the squared point-to-segment distance; ``x`` and ``y`` may be columns or arrays."""
    x = point["x"] - start["x"]
    y = point["y"] - start["y"]
    dx = end["x"] - start["x"]
    dy = end["y"] - start["y"]
    zero = 0.0 * dx
    projection = (x * dx + y * dy) / greatest(
        dx * dx + dy * dy, zero + sys.float_info.min
    )
    projection = least(greatest(projection, zero), zero + 1.0)
    x, y = x - projection * dx, y - projection * dy
    return x * x + y * y


def _thin_in_tasks(points: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each piece in one task. Points must include its ``first`` and ``east_scale``."""
    coords = _project_to_plane(struct("time", "latitude", "longitude"))
    projected = points.withColumns({"piece": unix_micros("first.time"), **coords})
    projected = projected.select(*_POINT, "piece", *coords)
    sorted_points = projected.repartition(*_PIECE_KEY).sortWithinPartitions(
        *_PIECE_KEY, "t"
    )
    return sorted_points.mapInArrow(
        partial(_simplify_batches, tolerance), projected.schema
    ).select(_POINT)


def _simplify_batches(
    tolerance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Simplify a partition's sorted pieces, buffering any piece that may span batches."""
    buffered = None
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        if last_piece_start := int(np.flatnonzero(_piece_start_mask(rows))[-1]):
            yield _douglas_peucker(rows[:last_piece_start], tolerance)
        buffered = rows[last_piece_start:]
    if buffered:
        yield _douglas_peucker(buffered, tolerance)


def _piece_start_mask(rows: pa.RecordBatch) -> np.ndarray:
    keys = np.column_stack([rows[name].to_numpy() for name in _PIECE_KEY])
    return np.append(True, (keys[1:] != keys[:-1]).any(axis=1))


def _douglas_peucker(rows: pa.RecordBatch, tolerance: float) -> pa.RecordBatch:
    """Simplify complete pieces, vectorized over all segments, one recursion level per iteration."""
    coords = np.rec.fromarrays(
        [rows[name].to_numpy() for name in "txy"], names=list("txy")
    )
    keep_mask = _piece_start_mask(rows)
    keep_mask |= np.roll(keep_mask, -1)
    anchors = np.flatnonzero(keep_mask)
    pending = np.flatnonzero(~keep_mask)
    next_anchor = np.searchsorted(anchors, pending)
    left = anchors[next_anchor - 1]
    right = anchors[next_anchor]
    while len(pending):
        current = coords[pending]
        start = coords[left]
        end = coords[right]
        is_segment_start = np.append(True, left[1:] != left[:-1])
        segment_starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        distance_sq = _squared_distance(current, start, end, np.maximum, np.minimum)
        max_distance_sq = np.maximum.reduceat(distance_sq, segment_starts)[segment_ids]
        midpoint_offset = np.where(
            distance_sq == max_distance_sq,
            abs(2 * current["t"] - start["t"] - end["t"]),
            sys.maxsize,
        )
        is_pivot = (
            midpoint_offset
            == np.minimum.reduceat(midpoint_offset, segment_starts)[segment_ids]
        )
        pivot = np.minimum.reduceat(
            np.where(is_pivot, pending, len(coords)), segment_starts
        )[segment_ids]

        should_split = max_distance_sq > tolerance**2
        keep_mask[pivot[should_split]] = True
        still_pending = should_split & (pending != pivot)
        left = np.where(pending > pivot, pivot, left)[still_pending]
        right = np.where(pending < pivot, pivot, right)[still_pending]
        pending = pending[still_pending]
    return rows.filter(keep_mask)
