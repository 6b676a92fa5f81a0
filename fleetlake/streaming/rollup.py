"""Two streaming strategies for maintaining the per-minute rollup. Use only one per store."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.sensors import is_future_dated
from fleetlake.functions.times import DAY, MINUTE, format_interval, shift_timestamp
from fleetlake.operators.conform import enforce_schema
from fleetlake.operators.refresh import upsert_summaries, claim_rollup_ownership
from fleetlake.operators.rollup import summarise, summary_aggregates
from fleetlake.schemas import READING, TIMESTAMP, schema
from fleetlake.session import session_settings
from fleetlake.storage.store import Store
from fleetlake.storage.tables import ROLLUP, Table
from fleetlake.storage.transaction import Transaction
from fleetlake.streaming.sink import start_sink

FUTURE_READINGS = Table(
    "future_readings", schema(READING, received_at=TIMESTAMP), "received_at", DAY
)

# Spark's watermark starts at the Unix epoch and would drop pre-1970 readings even in the first
# batch. To avoid this, event time is shifted forward by this offset inside the query.
_EVENT_TIME_OFFSET = 1_000_000 * DAY

_WATERMARK_SETTINGS = {
    # Filter late events using the watermark from all previous batches. The default lags by one
    # batch to support chained aggregations, but this query has only one aggregation.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Updates are emitted immediately, so evicting expired windows can wait for the next batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start_rollup(
    readings: DataFrame, store: Store, every: timedelta | None = MINUTE
) -> StreamingQuery:
    """Aggregate every reading into the rollup, regardless of how late it arrives.

    Buckets never expire, so Spark's state would grow without bound. The rollup table holds the
    state instead: each batch's aggregates are merged into the affected chunks.
    """

    def merge_batch(tx: Transaction, batch_df: DataFrame) -> None:
        claim_rollup_ownership(tx, "an adding stream")
        upsert_summaries(tx, summarise(enforce_schema(batch_df)))

    return start_sink(readings, store, "rollup", merge_batch, every)


def start_watermarked_rollup(
    readings: DataFrame,
    store: Store,
    lateness: timedelta = 10 * MINUTE,
    every: timedelta | None = MINUTE,
) -> StreamingQuery:
    """Maintain the rollup with a watermark delay of ``lateness``, evicting expired bucket state.

    Readings for expired buckets are dropped. Future-dated readings are excluded because one bad
    clock would advance the watermark for all vehicles; ``start_future_readings`` stores them.
    """
    valid_df = enforce_schema(readings).filter(~is_future_dated())
    updates_df = (
        valid_df.withColumn("time", shift_timestamp("time", _EVENT_TIME_OFFSET))
        .withWatermark("time", format_interval(lateness))
        .groupBy(window("time", format_interval(MINUTE)), "vehicle_id")
        .agg(*summary_aggregates())
        .withColumn("bucket", shift_timestamp("window.start", -_EVENT_TIME_OFFSET))
        .select(ROLLUP.columns)
    )

    def upsert_batch(tx: Transaction, batch_df: DataFrame) -> None:
        claim_rollup_ownership(tx, "a watermarked stream")
        tx.upsert(ROLLUP, batch_df)

    with session_settings(readings.sparkSession, _WATERMARK_SETTINGS):
        return start_sink(updates_df, store, "watermarked_rollup", upsert_batch, every)


def start_future_readings(
    readings: DataFrame, store: Store, every: timedelta | None = MINUTE
) -> StreamingQuery:
    """Quarantine future-dated readings in the ``future_readings`` table."""

    def quarantine(tx: Transaction, batch_df: DataFrame) -> None:
        tx.append_often(FUTURE_READINGS, batch_df)

    return start_sink(
        readings.filter(is_future_dated()), store, "future_readings", quarantine, every
    )
