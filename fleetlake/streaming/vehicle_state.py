"""Streaming updates of each vehicle's last known sensor values."""

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.sensors import extract_measure, latest_reading_key
from fleetlake.functions.times import SECOND
from fleetlake.schemas import BIGINT, DOUBLE, MEASURES, TIMESTAMP, schema
from fleetlake.storage.store import Store
from fleetlake.storage.tables import Table
from fleetlake.storage.transaction import Transaction
from fleetlake.streaming.sink import start_sink

VEHICLE_STATE = Table(
    "vehicle_state",
    schema(
        vehicle_id=BIGINT,
        last_seen=TIMESTAMP,
        readings=BIGINT,
        **dict.fromkeys(MEASURES, DOUBLE),
    ),
    key=("vehicle_id",),
)


def get_last_known_values(readings: DataFrame) -> DataFrame:
    """Return each vehicle's latest non-null sensor values and latest complete position.

    Uses only order-independent aggregates, so it supports batch, streaming and out-of-order input.
    """

    def get_latest_non_null(*measures: str) -> list[Column]:
        all_non_null = reduce(and_, map(isnotnull, measures))
        latest_key = F.max(when(all_non_null, latest_reading_key(*measures)))
        return [extract_measure(latest_key, measure) for measure in measures]

    return readings.groupBy("vehicle_id").agg(
        F.max("time").alias("last_seen"),
        count("*").alias("readings"),
        *get_latest_non_null("speed_kph"),
        *get_latest_non_null("fuel_pct"),
        *get_latest_non_null("engine_temp"),
        *get_latest_non_null("latitude", "longitude"),
    )


def start_vehicle_state(
    readings: DataFrame, store: Store, every: timedelta | None = 10 * SECOND
) -> StreamingQuery:
    """Upsert the vehicles updated in each micro-batch. Spark keeps one state row per vehicle."""

    def upsert_batch(tx: Transaction, batch_df: DataFrame) -> None:
        # Rebalance because Spark 4.1 fails to cache the sorted output of the aggregation.
        tx.upsert(VEHICLE_STATE, batch_df.hint("rebalance", "vehicle_id"))

    return start_sink(
        get_last_known_values(readings), store, "vehicle_state", upsert_batch, every
    )
