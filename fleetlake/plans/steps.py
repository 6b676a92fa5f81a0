"""Default as-of timestamp and store initialization helpers shared across jobs."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame

from fleetlake.functions.times import DAY, HOUR
from fleetlake.operators.ingest import append_readings
from fleetlake.operators.refresh import catch_up_rollup, claim_rollup_ownership
from fleetlake.operators.rollup import summarise
from fleetlake.policies import Policies
from fleetlake.sources.exports import bind_store_to_input
from fleetlake.storage.store import Store
from fleetlake.storage.tables import READINGS, ROLLUP, Table
from fleetlake.storage.transaction import Transaction

# Default as-of timestamp for jobs: the cutoff time of the fleet's export.
AS_OF = datetime(2025, 3, 11, 12, 0, 30, tzinfo=timezone.utc)

POLICIES = Policies()

_WHOLE_INPUT = "the whole input"


def register_initial_load(
    tx: Transaction, table: Table, readings: DataFrame, part: str = _WHOLE_INPUT
) -> bool:
    """Register ``part`` of the input as the source of ``table``; return False if already done.

    Rejects a store that holds a different input or a different subset of it. This makes reruns
    against the same store idempotent, without ignoring or duplicating any input.
    """
    bind_store_to_input(tx, readings)
    is_first_load = tx.claim(f"the content of {table.name}", part)
    if is_first_load and tx.segments(table):
        raise ValueError(
            f"{table.name} in {tx.root} holds rows from elsewhere; use a new store"
        )
    return is_first_load


def init_readings_store(
    readings: DataFrame, root: str | None, chunk_width: timedelta = HOUR
) -> Store:
    """Return a store, seeding its readings table with ``readings`` on the first run only."""
    store = Store(readings.sparkSession, root)
    with store.transaction() as tx:
        if register_initial_load(tx, READINGS, readings):
            tx.create(READINGS, chunk_width)
            append_readings(tx, readings)
    return store


def init_rollup_store(
    readings: DataFrame,
    root: str | None,
    chunk_width: timedelta = DAY,
    part: str = _WHOLE_INPUT,
) -> Store:
    """Return a store, building its minute rollup from ``readings`` on the first run only.

    Daily chunks suit a read-only rollup. The refresh policy repartitions it into hourly chunks.
    """
    store = Store(readings.sparkSession, root)
    with store.transaction() as tx:
        if register_initial_load(tx, ROLLUP, readings, part):
            claim_rollup_ownership(tx)
            tx.create(ROLLUP, chunk_width)
            tx.append(ROLLUP, summarise(readings))
    return store


def init_readings_and_rollup_store(readings: DataFrame, root: str | None) -> Store:
    """Return a store with ``readings`` in hourly chunks and a rollup covering all stored rows."""
    store = init_readings_store(readings, root)
    with store.transaction() as tx:
        if not tx.segments(ROLLUP):
            register_initial_load(tx, ROLLUP, readings)
        catch_up_rollup(tx)
    return store
