"""Catalog health reports and ad hoc SQL jobs."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleetlake.functions.times import MINUTE
from fleetlake.operators import catalog
from fleetlake.operators.compaction import compact_aged
from fleetlake.operators.ingest import append_readings
from fleetlake.operators.inventory import store_catalog
from fleetlake.operators.refresh import catch_up_rollup
from fleetlake.operators.requests import chunks_per_request
from fleetlake.operators.retention import drop_expired
from fleetlake.operators.views import SqlSession
from fleetlake.plans.steps import (
    AS_OF,
    POLICIES,
    register_initial_load,
    init_readings_and_rollup_store,
)
from fleetlake.sources.exports import read_table, read_telemetry
from fleetlake.storage.store import Store
from fleetlake.storage.tables import READINGS, Table
from fleetlake.storage.transaction import Transaction

# Hourly summary of the last 24 hours, joining the raw readings, the rollup and the catalog.
HOURLY_OVERVIEW = """
    WITH raw AS (
        SELECT time_bucket(INTERVAL '1' HOUR, time) AS hour_start,
               count(*) AS readings,
               count(DISTINCT vehicle_id) AS vehicles
        FROM vehicle_telemetry
        WHERE time BETWEEN :as_of - INTERVAL '24' HOUR AND :as_of
        GROUP BY hour_start
    ), rolled_up AS (
        SELECT time_bucket(INTERVAL '1' HOUR, bucket) AS hour_start, max(max_speed) AS max_speed
        FROM telemetry_1min
        WHERE bucket BETWEEN :as_of - INTERVAL '24' HOUR AND :as_of
        GROUP BY hour_start
    ), stored AS (
        SELECT range_start AS hour_start, sum(total_bytes) AS total_bytes
        FROM chunks
        WHERE table_name = 'vehicle_telemetry'
        GROUP BY hour_start
    )
    SELECT hour_start, readings, vehicles, max_speed, pretty_size(total_bytes) AS chunk_size
    FROM raw LEFT JOIN rolled_up USING (hour_start) LEFT JOIN stored USING (hour_start)
"""

_PER_VEHICLE = "SELECT vehicle_id, count(*) AS readings, max(speed_kph) AS max_speed"
VEHICLE_TOTALS = {
    "recent": f"""
        {_PER_VEHICLE} FROM vehicle_telemetry
        WHERE time > :as_of - INTERVAL '30' MINUTE GROUP BY vehicle_id
    """,
    "raw": f"{_PER_VEHICLE} FROM vehicle_telemetry GROUP BY vehicle_id",
    "rollup": """
        SELECT vehicle_id, sum(reading_count) AS readings, max(max_speed) AS max_speed
        FROM telemetry_1min GROUP BY vehicle_id
    """,
}


def _read_catalog(spark: SparkSession, data_dir: str) -> catalog.Catalog:
    return catalog.Catalog(
        tables=read_table(spark, data_dir, "table_catalog"),
        chunks=read_table(spark, data_dir, "chunk_catalog"),
        files=read_table(spark, data_dir, "chunk_files"),
        compactions=read_table(spark, data_dir, "compaction_log"),
    )


def table_summary(
    spark: SparkSession, data_dir: str, *, table: str = READINGS.name
) -> DataFrame:
    """Return a table's chunk count and total size on disk."""
    return catalog.get_table_size(_read_catalog(spark, data_dir), table)


def chunk_detail(
    spark: SparkSession, data_dir: str, *, table: str = READINGS.name
) -> DataFrame:
    """List a table's chunks with their time range and compression state, newest first."""
    return catalog.list_chunk_states(_read_catalog(spark, data_dir), table)


def compression_savings(
    spark: SparkSession, data_dir: str, *, table: str = READINGS.name
) -> DataFrame:
    """Return a table's size before and after compression, and the percentage saved."""
    return catalog.savings(_read_catalog(spark, data_dir), table)


def chunk_inventory(
    spark: SparkSession, data_dir: str, *, ended_by: datetime | None = None
) -> DataFrame:
    """List the chunks of all tables with qualified name, time range, state, file count and size."""
    return catalog.list_chunks(_read_catalog(spark, data_dir), ended_by)


def storage_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chunk, file and small-file counts, size and compression savings per table."""
    return catalog.summarize_storage_health(_read_catalog(spark, data_dir))


def maintenance_plan(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Preview which chunks the policies would drop or compact, without changing anything."""
    return catalog.plan_chunk_actions(_read_catalog(spark, data_dir), as_of)


def refresh_policy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every table's refresh policy; a window must span at least two buckets."""
    return catalog.check_refresh_policies(_read_catalog(spark, data_dir))


def chunk_exclusion_report(
    spark: SparkSession, data_dir: str, *, table: str = READINGS.name
) -> DataFrame:
    """Report the chunks and bytes scanned, and the chunks pruned, for each dashboard request."""
    chunks = catalog.get_chunk_file_stats(_read_catalog(spark, data_dir))
    panel_requests = read_table(spark, data_dir, "panel_requests")
    return chunks_per_request(panel_requests, chunks.filter(col("table_name") == table))


def stored_table_health(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load, roll up and compact the readings, then report the written files' health and savings."""
    store = init_readings_and_rollup_store(read_telemetry(spark, data_dir), root)
    with store.transaction() as tx:
        compact_aged(tx, as_of, POLICIES.compact_after)
    return catalog.summarize_storage_health(store_catalog(store.snapshot()))


def adhoc_sql_views(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    statement: str = HOURLY_OVERVIEW,
) -> DataFrame:
    """Expose the readings, rollup and catalog as SQL views, and run ``statement`` against them.

    The statement can reference the current time through the ``:as_of`` parameter.
    """
    store = init_readings_and_rollup_store(read_telemetry(spark, data_dir), root)
    session = SqlSession(store, _read_catalog(spark, data_dir))
    return session.query(statement, {"as_of": as_of}).rows


def live_sql_session(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    as_of: datetime = AS_OF,
    statements: Mapping[str, str] = VEHICLE_TOTALS,
) -> DataFrame:
    """Run the same queries in one session after each stage: two loads, compaction and retention.

    All ``statements`` must return the same columns. Each stage's results are written to the store.
    """
    readings = read_telemetry(spark, data_dir)
    store = Store(spark, root)
    session = SqlSession(store)
    cutoff = as_of - 15 * MINUTE
    in_first_batch = col("received_at") <= lit(cutoff)

    def ingest_batch(tx: Transaction, batch: DataFrame) -> None:
        append_readings(tx, batch)
        catch_up_rollup(tx)

    def run_statements(stage: int) -> DataFrame:
        def run_statement(name: str) -> DataFrame:
            result = session.query(statements[name], {"as_of": as_of}).rows
            return result.select(
                lit(stage).alias("stage"), lit(name).alias("statement"), "*"
            )

        return reduce(DataFrame.unionByName, map(run_statement, statements))

    operations = [
        lambda tx: ingest_batch(tx, readings.filter(in_first_batch)),
        lambda tx: ingest_batch(tx, readings.filter(~in_first_batch)),
        lambda tx: compact_aged(tx, as_of, POLICIES.compact_after, whole_chunks=True),
        lambda tx: drop_expired(tx, as_of, POLICIES.drop_after),
    ]
    results_table = Table("sql_answers", run_statements(0).schema)
    for stage, operation in enumerate(operations, start=1):
        with store.transaction() as tx:
            register_initial_load(
                tx, READINGS, readings, f"two stages, cut at {cutoff}"
            )
            if tx.first_time(f"stage/{stage}"):
                operation(tx)
        with store.transaction() as tx:
            if tx.first_time(f"answers/{stage}"):
                tx.append(results_table, run_statements(stage))
    return store.read(results_table)
