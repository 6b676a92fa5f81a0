"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import math
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import file_bytes, session_settings
from fleetlake.storage.files import HadoopFileSystem
from fleetlake.storage.parquet import FORMAT_SETTINGS

_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="fleetlake-")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a shared temporary directory that lasts until the application exits."""
    return HadoopFileSystem(spark).new_folder(
        get_shared_dir(spark), f"{prefix}-", temporary=True
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a join broadcasts the table only if it is under the session's threshold and
    otherwise shuffles it with adaptive skew handling.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "step")
    with session_settings(spark, FORMAT_SETTINGS):
        rows.write.mode("append").parquet(scratch_dir)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    _materialized_dirs[materialized_df] = scratch_dir
    return materialized_df


def with_bounded_task_size(rows: DataFrame, task_bytes: int) -> DataFrame:
    """Return ``rows``, computed in tasks that each process about ``task_bytes`` of input files.

    A session has a fixed shuffle partition count, so partition size grows with the input. An
    override applies only while a job runs, so ``rows`` is materialized if it needs more tasks.
    """
    spark = rows.sparkSession
    num_tasks = math.ceil(file_bytes(rows) / task_bytes)
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks <= min(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return rows
    partition_settings = {
        "spark.sql.files.maxPartitionBytes": str(task_bytes),
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, partition_settings):
        return materialize(rows)


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize`` without waiting for application exit."""
    for df in dfs:
        HadoopFileSystem(df.sparkSession).remove_own(_materialized_dirs.pop(df))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so micro-batches do not leak scratch files."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        drop_materialized(materialized_df)
