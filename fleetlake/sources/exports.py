"""Typed readers for an export directory, with one ``<table>.parquet`` file or folder per table."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schemas import INPUT_SCHEMAS, require_columns
from fleetlake.storage.transaction import Transaction

BYTES_PER_BATCH = 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw telemetry, including each reading's ``received_at`` timestamp."""
    return read_table(spark, data_dir, "vehicle_telemetry")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the backfill loads recovered from the vehicles' data loggers.

    The file schema is validated first, since an explicit schema reads missing columns as nulls.
    """
    actual_schema = spark.read.parquet(f"{data_dir}/backfill_readings.parquet").schema
    require_columns(actual_schema, INPUT_SCHEMAS["backfill_readings"])
    return read_table(spark, data_dir, "backfill_readings")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream an exported table in micro-batches of up to ``bytes_per_batch`` (minimum one file)."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # The file stream source rejects a single file path but accepts a glob that matches one.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)


def bind_store_to_input(tx: Transaction, df: DataFrame) -> None:
    """Bind a store to a fingerprint of the input file paths and total size; reject other inputs."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        str(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    ]
    listing = "\n".join([*sorted(df.inputFiles()), *sizes])
    tx.claim("the input", hashlib.sha256(listing.encode()).hexdigest()[:16])
