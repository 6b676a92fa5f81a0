"""Sessionize each vehicle's points into runs without sorting its full history in one task.

Trips, overheating episodes, stuck sensors and refuels are all runs: sequences of consecutive
points grouped by a predicate. A window partitioned only by vehicle would be skewed, sending all
rows of the busiest vehicle to one task. Instead, runs are first found within short time slices,
and only the first and last fragment of each slice are then compared across slices.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from fleetlake.functions.times import MINUTE, bucket_number
from fleetlake.operators.joins import join_raw
from fleetlake.storage.scratch import with_bounded_task_size, materialize

SLICE = 10 * MINUTE
# Sorting and grouping a task's points takes about 20x their Parquet size in memory.
TASK_BYTES = 16 * 1024**2

# An expression over a point and the next one, both given as structs.
AdjacentPointsExpr = Callable[[Column, Column], Column]


def aggregate_to_points(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one point per vehicle and timestamp, combining duplicates before the shuffle."""
    return readings.groupBy("time", "vehicle_id").agg(*aggregates)


def readings_in_slots(
    readings: DataFrame, slots: DataFrame, width: timedelta
) -> DataFrame:
    """Return readings that match ``slots`` on ``vehicle_id`` and ``slot``, with the slot columns.

    Rare events are cheapest to find in two steps: an aggregation selects the few candidate time
    slots, and only the readings in those slots are sorted.
    """
    bucketed = readings.withColumn("slot", bucket_number(width, "time"))
    return join_raw(bucketed, materialize(slots), ["vehicle_id", "slot"])


def find_runs(
    points: DataFrame,
    continues: AdjacentPointsExpr,
    *,
    peaks: Mapping[str, str] | None = None,
    legs: Mapping[str, AdjacentPointsExpr] | None = None,
    keep: Column | None = None,
    slice_width: timedelta = SLICE,
    lazy: bool = False,
) -> DataFrame:
    """Return one row per maximal run in which all adjacent points satisfy ``continues``.

    ``points`` has one row per ``vehicle_id`` and ``time``, plus any other scalar columns. A run
    has ``vehicle_id``, a ``points`` count, and three point structs: ``first``, ``last`` and
    ``next`` (the vehicle's first point after the run, or null). Each ``peaks`` entry adds the
    maximum of a column, and each ``legs`` entry the sum of an expression over adjacent points.

    ``keep`` filters the result and is applied early to runs contained in one slice. The result
    does not depend on ``slice_width``. Runs are materialized so that task size stays bounded as
    the input grows. Set ``lazy`` to skip materialization, e.g. for a streaming micro-batch.
    """
    peaks, legs = peaks or {}, legs or {}
    keep = lit(True) if keep is None else keep
    fields = [name for name in points.columns if name != "vehicle_id"]
    slice_window = Window.partitionBy("vehicle_id", "slice").orderBy("time")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    last_point = col("last")
    next_point = col("next")
    is_joined = col("joined")

    def select_point(agg_func: Callable[..., Column], point_col: str) -> Column:
        # Aggregate each field separately, because aggregating whole structs forces a sort.
        return struct(
            *(agg_func(f"{point_col}.{name}", "time").alias(name) for name in fields)
        )

    joins_next = next_point.isNotNull() & continues(last_point, next_point)
    aggregates = [
        F.min("time").alias("time"),
        select_point(min_by, "first").alias("first"),
        select_point(max_by, "last").alias("last"),
        when(count("next.time") == count("*"), select_point(max_by, "next")).alias(
            "next"
        ),
        F.sum("points").alias("points"),
        *(F.max(name).alias(name) for name in peaks),
        *(
            F.sum(
                col(name) + when(is_joined, leg(last_point, next_point)).otherwise(0.0)
            ).alias(name)
            for name, leg in legs.items()
        ),
    ]

    def merge_fragments(fragments: DataFrame) -> DataFrame:
        return (
            fragments.withColumn("joined", joins_next)
            .withColumn("run", count_if(~is_joined).over(preceding_window))
            .groupBy("vehicle_id", "slice", "run")
            .agg(*aggregates)
        )

    point = struct(*fields)
    single_point_runs = (
        points.withColumn("slice", bucket_number(slice_width, "time"))
        .withColumn("next", lead(point).over(slice_window))
        .withColumns({"first": point, "last": point, "points": lit(1)})
        .withColumns({name: col(column) for name, column in peaks.items()})
        .withColumns(dict.fromkeys(legs, lit(0.0)))
    )
    at_slice_boundary = (col("run") == 0) | next_point.isNull()
    # Merge a vehicle's boundary fragments in a null slice: at most two rows per original slice.
    fragments = (
        merge_fragments(single_point_runs)
        .filter(at_slice_boundary | keep)
        .withColumn("slice", when(~at_slice_boundary, col("slice")))
        .withColumn("next", coalesce(next_point, lead("first").over(slice_window)))
    )
    runs = merge_fragments(fragments).filter(keep).drop("slice", "run", "time")
    return runs if lazy else with_bounded_task_size(runs, TASK_BYTES)


def attach_runs(
    points: DataFrame, runs: DataFrame, slice_width: timedelta = SLICE
) -> DataFrame:
    """Join each point to the run that contains it, dropping points outside all ``runs``.

    The join keys are vehicle and slice, so this works best with few runs per slice, as with trips.
    """
    start = col("first.time")
    end = col("last.time")
    slices = sequence(
        bucket_number(slice_width, start), bucket_number(slice_width, end)
    )
    return (
        points.withColumn("slice", bucket_number(slice_width, "time"))
        .join(runs.withColumn("slice", explode(slices)), ["vehicle_id", "slice"])
        .filter(col("time").between(start, end))
        .drop("slice")
    )
