"""Exactly-once ``foreachBatch`` sink for writing micro-batches to a store."""

import json
from collections.abc import Callable
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.times import format_interval
from fleetlake.session import estimated_bytes, session_settings
from fleetlake.storage.files import HadoopFileSystem
from fleetlake.storage.store import Store
from fleetlake.storage.transaction import Transaction

# Stateful queries disable adaptive query execution (AQE) for their own plan. Re-enable it for
# batch processing, which relies on it to handle skewed keys.
BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}

_INPUT_BYTES_PER_STATE_PARTITION = 128 * 1024**2


def state_partition_settings(history_df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps state partitions based on the size of ``history_df``.

    Each state partition writes files in every batch and, unlike shuffle partitions, is never
    coalesced by Spark.
    """
    spark = history_df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    partitions_by_size = estimated_bytes(history_df) // _INPUT_BYTES_PER_STATE_PARTITION
    max_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    return session_settings(
        spark, {conf_key: str(min(max_partitions, int(spark.conf.get(conf_key))))}
    )


def start_sink(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: timedelta | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval. If ``None``, the query processes available data and stops.

    The batch ID is committed in the same transaction as its rows, so a batch replayed after a
    restart is either skipped or applied atomically. The checkpoint is kept inside the store
    under ``name`` so that both are moved and restored together.
    """
    checkpoint = f"{store.root}/_checkpoints/{name}"
    fs = HadoopFileSystem(store.spark)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(fs.read_text(f"{checkpoint}/metadata"))["id"]
        # Each stream has its own Spark session, so these settings do not affect other streams.
        batch_store = store.in_session(batch_df.sparkSession)
        with session_settings(
            batch_store.spark, BATCH_SETTINGS
        ), batch_store.transaction() as tx:
            last_query_id, last_batch_id = tx.mark(f"stream/{name}", (query_id, -1))
            if last_query_id != query_id:
                raise RuntimeError(
                    f"{checkpoint} was lost; starting over would count rows twice"
                )
            if batch_id > last_batch_id:
                process_batch(tx, batch_df)
                tx.set_mark(f"stream/{name}", [query_id, batch_id])
            else:
                # A stateful query commits its state only if the batch is fully consumed.
                batch_df.write.save(format="noop", mode="append")

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint)
