"""Streaming low-fuel alerts that open once and close on refuelling.

A per-vehicle stateful function would send all of a high-volume vehicle's readings through one
Python task. Instead, each vehicle's state is one row in a table. That row is unioned into the next
batch as its earliest reading, and the batch is split into low and normal runs like any time series.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    desc,
    inline,
    lit,
    max_by,
    negative,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.sensors import LOW_FUEL_PCT, is_future_dated, plausible
from fleetlake.functions.times import DAY, SECOND, bucket_number
from fleetlake.operators.conform import enforce_schema
from fleetlake.operators.joins import join_raw
from fleetlake.operators.running import running_max
from fleetlake.operators.runs import SLICE, find_runs, aggregate_to_points
from fleetlake.schemas import BIGINT, DOUBLE, TIMESTAMP, schema
from fleetlake.storage.scratch import materialized
from fleetlake.storage.store import Store
from fleetlake.storage.tables import Table
from fleetlake.storage.transaction import Transaction
from fleetlake.streaming.sink import start_sink

ALERTS = Table(
    "low_fuel_alerts",
    schema(
        vehicle_id=BIGINT, opened_at=TIMESTAMP, fuel_pct=DOUBLE, closed_at=TIMESTAMP
    ),
    "opened_at",
    DAY,
    key=("vehicle_id", "opened_at"),
)

# Per-vehicle state: ``time`` is the latest reading's timestamp, ``since`` is the start of the
# current low or normal run, and ``fuel_pct`` is the fuel level at the start of that run.
FUEL_STATE = Table(
    "fuel_state",
    schema(vehicle_id=BIGINT, time=TIMESTAMP, since=TIMESTAMP, fuel_pct=DOUBLE),
    key=("vehicle_id",),
)

_MAX_PRECEDENCE = 2**63 - 1
_SLICE_KEY = ["vehicle_id", "slice"]


def start_low_fuel_alerts(
    readings_df: DataFrame,
    store: Store,
    threshold: float = LOW_FUEL_PCT,
    every: timedelta | None = 10 * SECOND,
) -> StreamingQuery:
    """Start a query that updates ``low_fuel_alerts`` from readings in ``received_at`` order.

    Duplicates, out-of-order readings, error codes and future-dated readings are ignored, so an
    alert is only ever updated to close it.
    """

    def has_same_fuel_status(point: Column, next_point: Column) -> Column:
        return (point["fuel_pct"] < threshold) == (next_point["fuel_pct"] < threshold)

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        combined_df = _with_arrival_precedence(batch_df, tx.read(FUEL_STATE))
        with (
            materialized(_summarize_slices(combined_df, threshold)) as slices_df,
            materialized(_select_candidate_points(combined_df, slices_df)) as points_df,
            materialized(
                find_runs(
                    _drop_out_of_order(points_df), has_same_fuel_status, lazy=True
                )
            ) as runs_df,
        ):
            _write_alerts_and_state(tx, runs_df, threshold)

    return start_sink(readings_df, store, "low_fuel_alerts", process_batch, every)


def _with_arrival_precedence(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Union valid readings with the state, giving earlier arrivals a higher ``precedence``."""
    valid_df = enforce_schema(batch_df).filter(
        plausible("fuel_pct") & ~is_future_dated()
    )
    combined_df = valid_df.withColumn(
        "precedence", -unix_micros("received_at")
    ).unionByName(
        state_df.withColumn("precedence", lit(_MAX_PRECEDENCE)),
        allowMissingColumns=True,
    )
    return combined_df.withColumn("slice", bucket_number(SLICE, "time"))


def _summarize_slices(df: DataFrame, threshold: float) -> DataFrame:
    """Compute whether each vehicle's time slice ``crosses`` the threshold, and its ``outline``.

    The outline holds the first arrival and the latest reading, which suffice for a non-crossing
    slice. Only the first arrival can open or close an alert or supersede readings in other slices,
    and only the latest reading can become the state.
    """
    is_low = col("fuel_pct") < threshold
    fuel_tiebreaker = negative("fuel_pct")
    row = struct("time", "precedence", "fuel_pct", "since")
    first_arrival = max_by(
        row, struct("precedence", -unix_micros("time"), fuel_tiebreaker)
    )
    latest_reading = max_by(row, struct("time", "precedence", fuel_tiebreaker))
    return df.groupBy(_SLICE_KEY).agg(
        (bool_or(is_low) != bool_and(is_low)).alias("crosses"),
        array(first_arrival, latest_reading).alias("outline"),
    )


def _select_candidate_points(df: DataFrame, slices_df: DataFrame) -> DataFrame:
    """Select all rows of threshold-crossing slices and only the ``outline`` rows of the rest.

    Rows are deduplicated by vehicle and timestamp, keeping the first arrival.
    """
    outline_df = slices_df.filter(~col("crosses")).select(
        "vehicle_id", inline("outline")
    )
    crossing_df = join_raw(df, slices_df.filter("crosses"), _SLICE_KEY, "left_semi")
    candidates_df = outline_df.union(crossing_df.select(outline_df.columns))
    first_arrival = F.max(
        struct("precedence", negative("fuel_pct"), "fuel_pct", "since")
    )
    fields = ("precedence", "fuel_pct", "since")
    return aggregate_to_points(
        candidates_df, *(first_arrival[name].alias(name) for name in fields)
    )


def _drop_out_of_order(points_df: DataFrame) -> DataFrame:
    """Drop points received after a point with a later event time from the same vehicle."""
    running_max_df = running_max(
        points_df.withColumn("highest", col("precedence")),
        ["highest"],
        order=[desc("time")],
        block=-bucket_number(SLICE, "time"),
        keys=["vehicle_id"],
    )
    return running_max_df.filter(col("precedence") == col("highest")).select(
        FUEL_STATE.columns
    )


def _write_alerts_and_state(
    tx: Transaction, runs_df: DataFrame, threshold: float
) -> None:
    """Upsert alerts that opened or closed, and save each vehicle's current run as its state."""
    run_start = coalesce("first.since", "first.time")
    fuel_pct = col("first.fuel_pct")
    is_current = col("next").isNull()
    has_changed = col("first.since").isNull() | ~is_current
    changed_df = runs_df.filter((fuel_pct < threshold) & has_changed)
    tx.upsert(
        ALERTS,
        changed_df.select("vehicle_id", run_start, fuel_pct, "next.time").toDF(
            *ALERTS.columns
        ),
    )
    state_df = runs_df.filter(is_current).select(
        "vehicle_id", "last.time", run_start, fuel_pct
    )
    tx.overwrite(FUEL_STATE, state_df.toDF(*FUEL_STATE.columns))
