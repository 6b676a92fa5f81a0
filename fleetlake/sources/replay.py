"""Replay historical rows in arrival order, batched by time period or row count.

Use this to rebuild a table whose contents depend on arrival times. The history is scanned once
and partitioned by ``received_at``; each period can have any number of files.
"""

from collections.abc import Callable, Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.numbers import floor_div
from fleetlake.functions.times import bucket_number
from fleetlake.operators.ranges import (
    range_partition,
    row_index_in_partition,
    with_partition_offsets,
)
from fleetlake.session import session_settings
from fleetlake.sources.exports import bind_store_to_input
from fleetlake.storage.files import HadoopFileSystem
from fleetlake.storage.parquet import (
    FORMAT_SETTINGS,
    partitioned_write_settings,
    rebalance_and_sort,
)
from fleetlake.storage.scratch import materialized, create_scratch_dir
from fleetlake.storage.store import Store

_ARRIVAL_ORDER = ["received_at", "origin"]
# Keep input partitions small enough to sort without spilling.
_REPLAY_SETTINGS = {**FORMAT_SETTINGS, "spark.sql.files.maxPartitionBytes": "32m"}


def deliveries(history: DataFrame, period: timedelta) -> Iterator[DataFrame]:
    """Yield the rows received in each ``period`` as a batch, oldest first.

    Each scan task writes its own rows partitioned by period, which avoids a shuffle.
    """
    spark = history.sparkSession
    staging_dir = create_scratch_dir(spark, "deliveries")
    batched = history.withColumns(
        {
            "period": bucket_number(period, "received_at"),
            "serial": monotonically_increasing_id(),
        }
    )
    with session_settings(spark, _REPLAY_SETTINGS):
        writer = batched.sortWithinPartitions("period", "serial").drop("serial").write
        writer.parquet(
            staging_dir, mode="append", partitionBy="period", compression="zstd"
        )
    for period_id in HadoopFileSystem(spark).written_partitions(staging_dir, "period"):
        yield spark.read.schema(history.schema).parquet(
            f"{staging_dir}/period={period_id}"
        )


def replay(
    history: DataFrame,
    store: Store,
    purpose: str,
    period: timedelta | int,
    start: Callable[[DataFrame], list[StreamingQuery]],
) -> None:
    """Stream ``history`` into the queries launched by ``start``, one batch per ``period``.

    ``period`` is an arrival-time interval or a row count. A store supports a single replay and
    rejects any with a different input, ``period`` or ``purpose``.

    The queries must terminate after processing all available data. They are restarted for each
    period once its files are in place, so a period is never split, even on storage without
    atomic directory renames. Calling this again resumes an interrupted replay.
    """
    fs = HadoopFileSystem(store.spark)
    with store.transaction() as tx:
        bind_store_to_input(tx, history)
        tx.claim("the replay", f"for {purpose} in periods of {period}")
        if tx.mark("replay/finished"):
            return
        created_dirs = []
        if tx.mark("replay/folders") is None:
            created_dirs = [
                fs.new_folder(f"{store.root}/_replay", name) for name in ("out-", "in-")
            ]
            _split_by_arrival(history, period, created_dirs[0])
            tx.set_mark("replay/folders", created_dirs)
        staging_dir, input_dir = tx.mark("replay/folders")
    stream = store.spark.readStream.schema(history.schema).parquet(
        input_dir, recursiveFileLookup=True
    )

    def run_queries() -> None:
        queries = start(stream)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    if fs.names(input_dir):
        run_queries()
    for period_id in fs.written_partitions(staging_dir, "period"):
        fs.move(f"{staging_dir}/period={period_id}", f"{input_dir}/period={period_id}")
        run_queries()
    with store.transaction() as tx:
        tx.set_mark("replay/finished", True)
    for directory in created_dirs:
        fs.remove_own(directory)


def _split_by_arrival(
    history: DataFrame, period: timedelta | int, staging_dir: str
) -> None:
    def write_batches(batched: DataFrame) -> None:
        with partitioned_write_settings(history):
            writer = rebalance_and_sort(
                batched.select(*history.columns, "period"), "period"
            ).write
            writer.parquet(staging_dir, mode="append", partitionBy="period")

    if isinstance(period, timedelta):
        write_batches(
            history.withColumn("period", bucket_number(period, "received_at"))
        )
        return
    # Break ties by input partition ID so rows with the same arrival time can span several ranges.
    ordered = range_partition(
        history.withColumn("origin", spark_partition_id()), _ARRIVAL_ORDER
    )
    with materialized(ordered.withColumn("place", row_index_in_partition())) as indexed:
        df, _ = with_partition_offsets(indexed, offset=count("*"))
        write_batches(
            df.withColumn("period", floor_div(col("offset") + col("place"), period))
        )
