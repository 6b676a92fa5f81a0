"""Streaming refresh of the dashboard panel tables."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.times import SECOND, now
from fleetlake.operators.ingest import append_readings
from fleetlake.operators.panels import refresh_panels
from fleetlake.operators.refresh import catch_up_rollup
from fleetlake.storage.store import Store
from fleetlake.storage.transaction import Transaction
from fleetlake.streaming.sink import start_sink

PANEL_REFRESH_INTERVAL = 10 * SECOND


def start_panels(
    readings: DataFrame,
    store: Store,
    clock: Callable[[], datetime] = now,
    every: timedelta | None = PANEL_REFRESH_INTERVAL,
) -> StreamingQuery:
    """Append each micro-batch, update the rollup and refresh the panels in one transaction.

    Readers always see panels that are consistent with each other and with their source tables.
    """

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        append_readings(tx, batch_df)
        catch_up_rollup(tx)
        refresh_panels(tx, clock())

    return start_sink(readings, store, "panels", process_batch, every)
