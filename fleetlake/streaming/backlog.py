"""Rate-limited ingestion of a backlog of readings, in arrival order."""

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fleetlake.operators.ingest import append_readings
from fleetlake.sources.replay import replay
from fleetlake.storage.store import Store
from fleetlake.storage.transaction import Transaction
from fleetlake.streaming.sink import start_sink

log = logging.getLogger(__name__)

_PROGRESS_KEY = "backlog_progress"


def drain_backlog(backlog_df: DataFrame, store: Store, rows_per_second: int) -> None:
    """Ingest ``backlog_df`` in batches of ``rows_per_second`` rows, starting at most one per second.

    A file stream can only be rate limited by whole files, so the backlog is first split into
    batch-sized files. Each reading is tagged with its 1-based ``batch_no``. Batch numbers and timing
    are committed with the rows, so both the numbering and the rate limit survive a restart.
    """
    if rows_per_second < 1:
        raise ValueError(
            f"the rate must be at least one row a second, not {rows_per_second}"
        )

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        batch_count, row_count, first_start, last_start = tx.mark(
            _PROGRESS_KEY, (0, 0, time.time(), 0)
        )
        time.sleep(min(max(last_start + 1 - time.time(), 0), 1))
        start_time = time.time()
        if rows_written := append_readings(
            tx, batch_df.withColumn("batch_no", lit(batch_count + 1))
        ):
            tx.set_mark(
                _PROGRESS_KEY,
                [batch_count + 1, row_count + rows_written, first_start, start_time],
            )
            rate = (row_count + rows_written) / max(
                time.time() - first_start, batch_count + 1
            )
            log.info("backlog: %d rows at %.0f rows/s", row_count + rows_written, rate)

    def start_queries(readings_df: DataFrame) -> list[StreamingQuery]:
        return [start_sink(readings_df, store, "backlog", process_batch, every=None)]

    replay(backlog_df, store, "the backlog", rows_per_second, start_queries)
