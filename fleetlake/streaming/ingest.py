"""Streaming ingestion of the live message feed into the readings table."""

import logging
import time
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.times import SECOND
from fleetlake.operators.ingest import ingest_messages
from fleetlake.storage.snapshot import Snapshot
from fleetlake.storage.store import Store
from fleetlake.storage.transaction import Transaction
from fleetlake.streaming.sink import start_sink

log = logging.getLogger(__name__)

_PROGRESS_KEY = "feed_progress"


@dataclass(frozen=True)
class FeedProgress:
    """Ingestion totals since the store was created. ``seconds`` is the batch processing time."""

    rows: int = 0
    quarantined: int = 0
    seconds: float = 0.0

    @property
    def rows_per_second(self) -> float:
        """Average write throughput over the batch processing time."""
        return self.rows / self.seconds if self.seconds else 0.0


def feed_progress(snapshot: Snapshot) -> FeedProgress:
    """Return the store's cumulative feed ingestion metrics."""
    return FeedProgress(**snapshot.mark(_PROGRESS_KEY, {}))


def start_ingest(
    messages_df: DataFrame, store: Store, every: timedelta | None = 10 * SECOND
) -> StreamingQuery:
    """Start ingesting valid messages as readings and quarantining invalid ones, exactly once."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        start_time = time.monotonic()
        previous = feed_progress(tx)
        rows_written, rows_quarantined = ingest_messages(tx, batch_df)
        progress = FeedProgress(
            previous.rows + rows_written,
            previous.quarantined + rows_quarantined,
            previous.seconds + time.monotonic() - start_time,
        )
        tx.set_mark(_PROGRESS_KEY, asdict(progress))
        log.info(
            "feed: %d rows at %.0f rows/s, %d messages in quarantine",
            progress.rows,
            progress.rows_per_second,
            progress.quarantined,
        )

    return start_sink(messages_df, store, "ingest", process_batch, every)
