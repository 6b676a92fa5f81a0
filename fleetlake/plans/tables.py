"""Jobs that write, read and maintain the readings table."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnull, lit, when

from fleetlake import application
from fleetlake.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    in_half_open_range,
    shift_timestamp,
    time_bucket,
)
from fleetlake.operators import compaction
from fleetlake.operators.ingest import append_readings
from fleetlake.operators.inventory import is_compressed, readings_by_tier
from fleetlake.operators.latest import CURRENT_READINGS, upsert_current_readings
from fleetlake.operators.reclaim import MAINTENANCE_REPORT, reclaim_space
from fleetlake.operators.retention import drop_expired
from fleetlake.operators.sizing import compare_chunk_widths
from fleetlake.plans.steps import (
    AS_OF,
    POLICIES,
    register_initial_load,
    init_readings_store,
    init_rollup_store,
)
from fleetlake.policies import Policies
from fleetlake.schemas import READING_COLUMNS
from fleetlake.sources.exports import read_telemetry
from fleetlake.sources.replay import deliveries
from fleetlake.storage.store import Store
from fleetlake.storage.tables import COMPACTION_LOG, READINGS, RETENTION_LOG, ROLLUP


def _read_with_compression_state(store: Store) -> DataFrame:
    snapshot = store.snapshot()
    return snapshot.read(READINGS).select(
        *READING_COLUMNS, "chunk_start", is_compressed(snapshot)
    )


def chunked_write(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    chunk_width: timedelta = HOUR,
) -> DataFrame:
    """Write readings partitioned into time chunks and return per-chunk statistics."""
    snapshot = init_readings_store(
        read_telemetry(spark, data_dir), root, chunk_width
    ).snapshot()
    range_start = col("chunk_start").alias("range_start")
    range_end = shift_timestamp("chunk_start", snapshot.chunk_width(READINGS)).alias(
        "range_end"
    )
    chunks = snapshot.read(READINGS).groupBy(range_start, range_end)
    return chunks.agg(
        count("*").alias("row_count"),
        count_distinct("vehicle_id").alias("vehicles"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def time_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    after: datetime = AS_OF - 30 * MINUTE,
    before: datetime | None = None,
) -> DataFrame:
    """Return readings strictly between ``after`` and ``before``, pruning out-of-range chunks."""
    store = init_readings_store(read_telemetry(spark, data_dir), root)
    return store.read(READINGS, after + MICROSECOND, before).select(*READING_COLUMNS)


def telemetry_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    compacted_at: datetime = AS_OF.replace(hour=11, minute=30, second=0),
) -> DataFrame:
    """Read uncompacted and compacted chunks, including late-arriving rows, as one table.

    Rows received before ``compacted_at`` are written and compacted, then the rest are appended.
    """
    readings = read_telemetry(spark, data_dir)
    in_initial_load = col("received_at") < lit(compacted_at)
    store = Store(spark, root)
    with store.transaction() as tx:
        if register_initial_load(
            tx, READINGS, readings, f"two deliveries, cut at {compacted_at}"
        ):
            append_readings(tx, readings.filter(in_initial_load))
            compaction.compact_chunks(tx, compacted_at)
    with store.transaction() as tx:
        append_readings(tx, readings.filter(~in_initial_load), delivery="later")
    return _read_with_compression_state(store)


def compact_aged(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    compact_after: timedelta = POLICIES.compact_after,
) -> DataFrame:
    """Compact chunks that ended at least ``compact_after`` ago and return the full table."""
    store = init_readings_store(read_telemetry(spark, data_dir), root)
    with store.transaction() as tx:
        compaction.compact_aged(tx, as_of, compact_after)
    return _read_with_compression_state(store)


def compact_all(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compact all chunks regardless of age and report their row counts and measured sizes."""
    store = init_readings_store(read_telemetry(spark, data_dir), root)
    with store.transaction() as tx:
        compaction.compact_chunks(tx, as_of)
    sizes = (
        store.read(COMPACTION_LOG)
        .groupBy(col("range_start").alias("chunk_start"))
        .agg(
            F.sum("before_bytes").alias("before_bytes"),
            F.sum("after_bytes").alias("after_bytes"),
        )
    )
    snapshot = store.snapshot()
    return (
        snapshot.read(READINGS)
        .groupBy("chunk_start")
        .agg(
            count("*").alias("row_count"),
            count_distinct("vehicle_id").alias("vehicles"),
        )
        .select("*", is_compressed(snapshot))
        .join(sizes, "chunk_start", "left")
    )


def retention_drop(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    drop_after: timedelta = POLICIES.drop_after,
) -> DataFrame:
    """Drop chunks entirely older than ``drop_after`` and return the remaining readings."""
    store = init_readings_store(read_telemetry(spark, data_dir), root)
    with store.transaction() as tx:
        drop_expired(tx, as_of, drop_after)
    return store.snapshot().read(READINGS).select(*READING_COLUMNS, "chunk_start")


def maintenance_cycle(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    policies: Policies = POLICIES,
    rollup_age: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Run refresh, compaction and retention on a store whose rollup is ``rollup_age`` old.

    Returns each chunk's ``state`` and its counts of raw rows, rollup rows and aggregated readings.
    """
    readings = read_telemetry(spark, data_dir)
    store = init_readings_store(readings, root)
    rollup_input = readings.filter(col("received_at") <= lit(as_of - rollup_age))
    init_rollup_store(
        rollup_input, store.root, HOUR, f"the arrivals until {as_of - rollup_age}"
    )
    application.run_maintenance(store, as_of, policies)

    snapshot = store.snapshot()
    raw_counts = (
        snapshot.read(READINGS).groupBy("chunk_start").agg(count("*").alias("raw_rows"))
    )
    dropped = (
        store.read(RETENTION_LOG)
        .select(col("range_start").alias("chunk_start"))
        .distinct()
    )
    rollup_counts = (
        snapshot.read(ROLLUP)
        .groupBy("chunk_start")
        .agg(
            count("*").alias("rollup_rows"),
            F.sum("reading_count").alias("rollup_readings"),
        )
    )
    state = (
        when(isnull("raw_rows"), "dropped")
        .when(is_compressed(snapshot), "compressed")
        .otherwise("fresh")
    )
    return (
        raw_counts.join(dropped, "chunk_start", "full")
        .join(rollup_counts, "chunk_start", "left")
        .select(
            "chunk_start",
            state.alias("state"),
            "raw_rows",
            "rollup_rows",
            "rollup_readings",
        )
        .fillna(0)
    )


def scheduled_space_reclaim(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    run_times: Sequence[datetime] = (AS_OF - DAY, AS_OF, AS_OF + DAY),
    compact_after: timedelta = POLICIES.compact_after,
    drop_after: timedelta = POLICIES.drop_after,
) -> DataFrame:
    """Ingest new rows, apply retention and compact at each run time, then report storage usage."""
    readings = read_telemetry(spark, data_dir)
    store = Store(spark, root)
    for run_at in sorted(run_times):
        with store.transaction() as tx:
            register_initial_load(
                tx, READINGS, readings, "the arrivals up to the last upkeep"
            )
            watermark = tx.mark("delivered_before")
            start, end = (
                watermark and datetime.fromisoformat(watermark),
                run_at + MICROSECOND,
            )
            if not start or start < end:
                append_readings(
                    tx, readings.filter(in_half_open_range("received_at", start, end))
                )
                tx.set_mark("delivered_before", end.isoformat())
        reclaim_space(store, run_at, compact_after, drop_after)
    return store.read(MAINTENANCE_REPORT).withColumnRenamed(
        "range_start", "chunk_start"
    )


def rechunk_table(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    old_width: timedelta = DAY,
    new_width: timedelta = HOUR,
) -> DataFrame:
    """Repartition the table into narrower chunks and report which are eligible for compaction."""
    store = init_readings_store(read_telemetry(spark, data_dir), root, old_width)
    with store.transaction() as tx:
        compaction.rechunk(tx, new_width)
    cutoff = lit(as_of - POLICIES.compact_after)
    return (
        store.snapshot()
        .read(READINGS)
        .groupBy(
            "chunk_start",
            time_bucket(old_width, "chunk_start").alias("old_chunk_start"),
        )
        .agg(count("*").alias("row_count"))
        .withColumn(
            "compressible_before",
            shift_timestamp("old_chunk_start", old_width) <= cutoff,
        )
        .withColumn(
            "compressible_after", shift_timestamp("chunk_start", new_width) <= cutoff
        )
    )


def cold_tier_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    cold_root: str | None = None,
    as_of: datetime = AS_OF,
    cold_after: timedelta = 3 * DAY,
) -> DataFrame:
    """Archive old chunks to ``cold_root``, then aggregate readings from both storage tiers."""
    store = init_readings_store(read_telemetry(spark, data_dir), root)
    with store.transaction() as tx:
        compaction.archive_chunks(
            tx, as_of, cold_after, cold_root or f"{store.root}-cold"
        )
    return (
        readings_by_tier(store.snapshot())
        .groupBy("chunk_start", "vehicle_id", "tier")
        .agg(count("*").alias("reading_count"), avg("speed_kph").alias("avg_speed"))
    )


def readings_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    period: timedelta = DAY,
) -> DataFrame:
    """Upsert one batch per ``period``, keeping the last received reading per vehicle and time."""
    store = Store(spark, root)
    for batch in deliveries(read_telemetry(spark, data_dir), period):
        with store.transaction() as tx:
            upsert_current_readings(tx, batch)
    return store.read(CURRENT_READINGS)


def chunk_width_review(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    widths_in_hours: tuple[int, ...] = (1, 4, 12, 24),
    policies: Policies = POLICIES,
) -> DataFrame:
    """Compare candidate chunk widths against the data rate and the policies."""
    return compare_chunk_widths(
        read_telemetry(spark, data_dir), widths_in_hours, as_of, policies
    )
