"""Parquet write settings and partition rebalancing."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from fleetlake.session import estimated_bytes, session_settings

# Microsecond timestamps carry the min/max statistics that let a time filter skip row groups.
FORMAT_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_MIN_TASK_BYTES = 1024**2
_MAX_TASK_BYTES = 128 * 1024**2
_TASKS_PER_CORE = 4


def partitioned_write_settings(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context in which a rebalance hint distributes ``df`` evenly across write tasks.

    Large inputs produce full-sized files. Smaller inputs get tasks small enough to use all cores.
    """
    spark = df.sparkSession
    target_bytes = estimated_bytes(df) // (
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    task_bytes = min(max(target_bytes, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    aqe_settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        # Per-file overhead dominates for small partitions, so spread them across all cores too.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    return session_settings(spark, {**FORMAT_SETTINGS, **aqe_settings})


def rebalance_and_sort(
    df: DataFrame, partition_col: str, order: Sequence[Column | str] = ()
) -> DataFrame:
    """Rebalance ``df`` by ``partition_col``, splitting skewed partitions, and sort within each.

    Spark splits by compressed size, and duplicate rows compress to almost nothing. Each row
    therefore carries a unique increasing ID through the shuffle, which also makes the sort stable.
    """
    indexed_df = df.withColumn("serial", monotonically_increasing_id())
    rebalanced_df = indexed_df.hint("rebalance", partition_col)
    return rebalanced_df.sortWithinPartitions(partition_col, *order, "serial").drop(
        "serial"
    )
