"""Inventory of a store's tables, chunks and files, in the schemas that catalog reports expect."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    lit,
    regexp_extract,
    timestamp_seconds,
    when,
    xxhash64,
)

from fleetlake.functions.times import MINUTE, SECOND, time_bucket
from fleetlake.operators.catalog import Catalog
from fleetlake.schemas import BIGINT, BOOLEAN, INPUT_SCHEMAS, STRING, schema
from fleetlake.storage.files import HadoopFileSystem
from fleetlake.storage.snapshot import Snapshot, create_metadata_df
from fleetlake.storage.tables import COMPACTION_LOG, READINGS

POLICIES_MARK = "policies"


def has_raw_chunk(snapshot: Snapshot, time_column: str) -> Column:
    """Check whether the readings table has a chunk covering the timestamp in ``time_column``."""
    return snapshot.in_chunks_of(READINGS, snapshot.segments(READINGS), time_column)


def is_compressed(snapshot: Snapshot) -> Column:
    """Check whether a reading's chunk is compacted. Late rows make it due for compaction again."""
    uncompacted = [
        segment for segment in snapshot.segments(READINGS) if not segment.compacted
    ]
    return (~snapshot.in_chunks_of(READINGS, uncompacted, "chunk_start")).alias(
        "is_compressed"
    )


def readings_by_tier(snapshot: Snapshot) -> DataFrame:
    """Return all stored readings with their storage ``tier``: ``hot`` or ``cold``."""
    segments = snapshot.segments(READINGS)
    hot = snapshot.scan(
        READINGS, [segment for segment in segments if not segment.cold_root]
    )
    cold = snapshot.scan(
        READINGS, [segment for segment in segments if segment.cold_root]
    )
    return hot.withColumn("tier", lit("hot")).union(
        cold.withColumn("tier", lit("cold"))
    )


def store_catalog(snapshot: Snapshot) -> Catalog:
    """Build the store's catalog. File sizes come from a listing run on the Spark executors."""
    current_chunk_start = time_bucket(snapshot.chunk_width(READINGS), "range_start")
    compactions = (
        snapshot.read(COMPACTION_LOG)
        .withColumn("entry_id", xxhash64("write_id", "range_start"))
        .withColumn("chunk_id", _chunk_id(lit(READINGS.name), current_chunk_start))
    )
    return Catalog(
        tables=_tables(snapshot),
        chunks=_build_chunk_catalog(snapshot),
        files=_files(snapshot),
        compactions=compactions.select(INPUT_SCHEMAS["compaction_log"].names),
    )


def find_orphan_files(snapshot: Snapshot, written_before: datetime) -> DataFrame:
    """Return the ``path`` and ``total_bytes`` of data files that no table references.

    These are left by jobs that were killed, and by chunks that a later process replaced or
    dropped. The store's owner can delete them. Set ``written_before`` earlier than the start
    of any running job, because its uncommitted files are not in the manifest yet either.
    """
    spark = snapshot.spark
    root = snapshot.root
    segments = snapshot.manifest.segments
    tier_roots = sorted(
        {root, *(segment.cold_root for segment in segments if segment.cold_root)}
    )
    files = spark.read.load(tier_roots, "binaryFile", recursiveFileLookup=True)
    folder = regexp_extract("path", r"/(write=\w+/chunk=-?\d+)/[^/]+\z", 1)
    referenced_folders = create_metadata_df(
        spark,
        [(f"write={segment.write}/chunk={segment.chunk}",) for segment in segments],
        schema(folder=STRING),
    )
    return (
        files.withColumn("folder", folder)
        .filter((col("folder") != "") & (col("modificationTime") < lit(written_before)))
        .join(referenced_folders, "folder", "left_anti")
        .select("path", col("length").alias("total_bytes"))
    )


def readings_disk_usage(snapshot: Snapshot) -> DataFrame:
    """Return row and byte totals per ``chunk_start`` for all raw files, including orphans."""
    tier_roots = {
        snapshot.root,
        *(segment.cold_root for segment in snapshot.segments(READINGS)),
    } - {None}
    folders = sorted(f"{root}/{READINGS.name}" for root in tier_roots)
    existing_folders = list(filter(HadoopFileSystem(snapshot.spark).names, folders))
    readings = snapshot.spark.read.load(
        existing_folders, "parquet", READINGS.schema, recursiveFileLookup=True
    )
    chunk_start = time_bucket(snapshot.chunk_width(READINGS), "time").alias(
        "chunk_start"
    )
    files = readings.groupBy(
        chunk_start, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return files.groupBy("chunk_start").agg(
        F.sum("count").alias("rows_on_disk"), F.sum("file_size").alias("bytes_on_disk")
    )


def _chunk_id(table_name: Column | str, range_start: Column | str) -> Column:
    return xxhash64(table_name, range_start).alias("chunk_id")


def _tables(snapshot: Snapshot) -> DataFrame:
    saved_policies = snapshot.mark(POLICIES_MARK, {})
    policy_seconds = {
        name: None if value is None else int(value)
        for name, value in saved_policies.items()
    }
    readings_policies = (
        policy_seconds.get("compact_after"),
        policy_seconds.get("drop_after"),
        MINUTE // SECOND,
        policy_seconds.get("start_offset"),
        policy_seconds.get("end_offset"),
    )
    no_policies = (None,) * len(readings_policies)
    rows = [
        (name, width, *(readings_policies if name == READINGS.name else no_policies))
        for name, width in snapshot.manifest.widths.items()
    ]
    return create_metadata_df(snapshot.spark, rows, INPUT_SCHEMAS["table_catalog"])


def _build_chunk_catalog(snapshot: Snapshot) -> DataFrame:
    segments = create_metadata_df(
        snapshot.spark,
        [
            (
                segment.table,
                segment.chunk,
                segment.seconds,
                segment.compacted,
                bool(segment.cold_root),
            )
            for segment in snapshot.manifest.segments
        ],
        schema(
            table_name=STRING,
            chunk=BIGINT,
            seconds=BIGINT,
            compacted=BOOLEAN,
            cold=BOOLEAN,
        ),
    )
    range_start = timestamp_seconds("chunk")
    return (
        segments.groupBy("table_name", "chunk", "seconds")
        .agg(
            bool_and("compacted").alias("is_compressed"), bool_and("cold").alias("cold")
        )
        .select(
            _chunk_id("table_name", range_start),
            "table_name",
            when(col("cold"), "cold").otherwise("hot").alias("chunk_schema"),
            concat_ws("_", "table_name", col("chunk").cast("string")).alias(
                "chunk_name"
            ),
            range_start.alias("range_start"),
            timestamp_seconds(col("chunk") + col("seconds")).alias("range_end"),
            "is_compressed",
        )
    )


def _files(snapshot: Snapshot) -> DataFrame:
    def list_table_files(name: str) -> DataFrame:
        files = snapshot.files(
            segment for segment in snapshot.manifest.segments if segment.table == name
        )
        return files.select(
            xxhash64("path").alias("file_id"),
            _chunk_id(lit(name), "chunk_start"),
            col("length").alias("total_bytes"),
        )

    return reduce(
        DataFrame.union,
        map(list_table_files, {READINGS.name, *snapshot.manifest.widths}),
    )
