"""Jobs that ingest historical loads and feed messages into the readings table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fleetlake import application
from fleetlake.functions.times import HOUR, time_bucket
from fleetlake.operators.conform import audit_loads, normalize
from fleetlake.operators.ingest import quarantine_messages
from fleetlake.plans.steps import AS_OF
from fleetlake.schemas import READING_COLUMNS
from fleetlake.sources.exports import (
    BYTES_PER_BATCH,
    read_history,
    read_table,
    stream_table,
)
from fleetlake.storage.store import Store
from fleetlake.storage.tables import PANELS, QUARANTINE, READINGS, ROLLUP
from fleetlake.streaming.ingest import start_ingest

FULL_HISTORY_HOURS = 192


def conform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each historical load against the readings schema and report if it is accepted."""
    return audit_loads(read_history(spark, data_dir))


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp and round raw logger values to the ranges and precision of stored readings."""
    return normalize(read_history(spark, data_dir))


def backfill_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    hours: int = FULL_HISTORY_HOURS,
) -> DataFrame:
    """Backfill recent history, writing each load atomically, and return the stored readings."""
    store = Store(spark, root)
    application.backfill_history(store, data_dir, as_of, hours)
    return (
        store.snapshot()
        .read(READINGS)
        .select("load_id", *READING_COLUMNS, "chunk_start")
    )


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the feed, deduplicate it, quarantine invalid messages and return stored readings."""
    store = Store(spark, root)
    message_stream = stream_table(
        spark, data_dir, "telemetry_messages", bytes_per_batch
    )
    start_ingest(message_stream, store, every=None).awaitTermination()
    return (
        store.snapshot()
        .read(READINGS)
        .select("message_id", *READING_COLUMNS, "chunk_start")
    )


def message_quarantine(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Quarantine invalid feed messages with their rejection reason and original payload."""
    store = Store(spark, root)
    with store.transaction() as tx:
        quarantine_messages(tx, read_table(spark, data_dir, "telemetry_messages"))
    return store.read(QUARANTINE)


def backfill_then_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    backfill_hours: int = 4,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Backfill history, stream the feed, and count each source's rows per chunk and vehicle."""
    store = Store(spark, root)
    application.ingest(store, data_dir, as_of, backfill_hours, bytes_per_batch)
    readings = store.snapshot().read(READINGS)
    return readings.groupBy("chunk_start", "vehicle_id").agg(
        count("load_id").alias("backfilled"),
        count("message_id").alias("streamed"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def telemetry_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    backfill_hours: int = FULL_HISTORY_HOURS,
) -> DataFrame:
    """Run the full pipeline once and return the dashboard panels.

    Two additional hourly panels show the effect of retention: ``raw_rows`` counts the retained
    raw readings and ``rollup_readings`` counts the readings aggregated in the rollup.
    """
    store = Store(spark, root)
    application.run_once(store, data_dir, as_of, backfill_hours)

    def build_hourly_panel(
        panel: str, df: DataFrame, time_col: str, agg_expr: Column
    ) -> DataFrame:
        hourly = df.groupBy(time_bucket(HOUR, time_col).alias("time")).agg(
            agg_expr.alias("value")
        )
        return hourly.select(
            lit(panel), "time", lit("fleet"), col("value").cast("double")
        )

    return (
        store.read(PANELS)
        .union(build_hourly_panel("raw_rows", store.read(READINGS), "time", count("*")))
        .union(
            build_hourly_panel(
                "rollup_readings", store.read(ROLLUP), "bucket", F.sum("reading_count")
            )
        )
    )
