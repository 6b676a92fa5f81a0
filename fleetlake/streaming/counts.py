"""Five-minute sliding-window ingest counts, updated incrementally from a stream of readings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.times import DAY, MINUTE, format_interval, time_bucket
from fleetlake.operators.panels import RECENT_LOOKBACK
from fleetlake.schemas import BIGINT, TIMESTAMP, schema
from fleetlake.storage.store import Store
from fleetlake.storage.tables import Table
from fleetlake.storage.transaction import Transaction
from fleetlake.streaming.sink import start_sink

SLIDING_COUNTS = Table(
    "sliding_counts",
    schema(window_start=TIMESTAMP, window_end=TIMESTAMP, reading_count=BIGINT),
    "window_start",
    7 * DAY,
    key=("window_start",),
)


def sliding_counts(
    readings_df: DataFrame, length: timedelta = RECENT_LOOKBACK
) -> DataFrame:
    """Count readings in sliding windows of ``length`` that start at each whole minute.

    Readings are pre-aggregated by minute, so only the per-minute counts are expanded into windows.
    """
    minute_counts_df = readings_df.groupBy(
        time_bucket(MINUTE, "time").alias("minute")
    ).count()
    window = F.window("minute", format_interval(length), format_interval(MINUTE))
    windowed_df = minute_counts_df.select(window, "count").select(
        "window.start", "window.end", "count"
    )
    return _sum_window_counts(windowed_df.toDF(*SLIDING_COUNTS.columns))


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    by_window = counts.groupBy("window_start", "window_end")
    return by_window.agg(F.sum("reading_count").alias("reading_count"))


def start_sliding_counts(
    readings_df: DataFrame, store: Store, every: timedelta | None = MINUTE
) -> StreamingQuery:
    """Start a stateless query adding each batch's counts to stored totals. Windows never close."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.upsert(SLIDING_COUNTS, sliding_counts(batch_df), resolve=_sum_window_counts)

    return start_sink(readings_df, store, "sliding_counts", process_batch, every)
