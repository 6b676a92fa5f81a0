"""Storage reports over a catalog of tables, chunks, files and compactions.

Files and log entries are the large inputs. They are aggregated to one row per chunk before any
join, so a chunk that holds most of the files does not cause join skew.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when

from fleetlake.functions.numbers import floor_div, percent_saved
from fleetlake.functions.text import pretty_size, qualified_name
from fleetlake.functions.times import SECOND, micros, micros_between
from fleetlake.policies import MIN_REFRESH_BUCKETS

SMALL_FILE_BYTES = 1024**2

_FILE_STAT_COLUMNS = ["file_count", "small_files", "total_bytes"]


@dataclass(frozen=True)
class Catalog:
    """The four catalog tables, from an export or from ``inventory.store_catalog``."""

    tables: DataFrame
    chunks: DataFrame
    files: DataFrame
    compactions: DataFrame


def _matches_table(name: str) -> Column:
    return col("table_name") == name


def get_chunk_file_stats(catalog: Catalog) -> DataFrame:
    """Add ``file_count``, ``small_files`` and ``total_bytes`` to every chunk (0 if no files)."""
    file_stats = catalog.files.groupBy("chunk_id").agg(
        count("*").alias("file_count"),
        count_if(col("total_bytes") < SMALL_FILE_BYTES).alias("small_files"),
        F.sum("total_bytes").alias("total_bytes"),
    )
    return catalog.chunks.join(file_stats, "chunk_id", "left").fillna(
        0, _FILE_STAT_COLUMNS
    )


def _compacted_bytes(catalog: Catalog) -> DataFrame:
    """Sum bytes before and after successful compactions per chunk, deduplicating log entries."""
    return (
        catalog.compactions.filter(col("after_bytes").isNotNull())
        .select("entry_id", "chunk_id", "before_bytes", "after_bytes")
        .distinct()
        .groupBy("chunk_id")
        .agg(
            F.sum("before_bytes").alias("before_bytes"),
            F.sum("after_bytes").alias("after_bytes"),
        )
    )


def list_chunks(catalog: Catalog, ended_by: datetime | None = None) -> DataFrame:
    """List chunks with their qualified name, time range, compression state, file count and size.

    If ``ended_by`` is given, include only chunks that end at or before it.
    """
    chunks = get_chunk_file_stats(catalog)
    if ended_by is not None:
        chunks = chunks.filter(col("range_end") <= lit(ended_by))
    return chunks.select(
        "chunk_id",
        "table_name",
        qualified_name(col("chunk_schema"), col("chunk_name")).alias("qualified_name"),
        "range_start",
        "range_end",
        "is_compressed",
        "file_count",
        "total_bytes",
    )


def list_chunk_states(catalog: Catalog, table_name: str) -> DataFrame:
    """List the name, time range and compression state of a table's chunks, newest first."""
    return (
        catalog.chunks.filter(_matches_table(table_name))
        .select("chunk_name", "range_start", "range_end", "is_compressed")
        .orderBy(desc("range_start"))
    )


def get_table_size(catalog: Catalog, table_name: str) -> DataFrame:
    """Return a table's chunk count and human-readable size.

    The result is empty if the table is not in the catalog or has no chunks.
    """
    return (
        get_chunk_file_stats(catalog)
        .filter(_matches_table(table_name))
        .join(catalog.tables, "table_name", "left_semi")
        .groupBy("table_name")
        .agg(count("*").alias("num_chunks"), F.sum("total_bytes").alias("total_bytes"))
        .select(
            "table_name", "num_chunks", pretty_size("total_bytes").alias("total_size")
        )
    )


def savings(catalog: Catalog, table_name: str) -> DataFrame:
    """Return one row of before/after sizes and percent saved for a table's compressed chunks."""
    before, after = col("before"), col("after")
    return (
        catalog.chunks.filter(_matches_table(table_name) & col("is_compressed"))
        .join(_compacted_bytes(catalog), "chunk_id")
        .agg(F.sum("before_bytes").alias("before"), F.sum("after_bytes").alias("after"))
        .select(
            pretty_size("before").alias("before"),
            pretty_size("after").alias("after"),
            percent_saved(before, after).alias("pct_saved"),
        )
    )


def summarize_storage_health(catalog: Catalog) -> DataFrame:
    """Report chunk, file and small-file counts, size and compression savings per catalog table."""

    def sum_compressed(column: str) -> Column:
        return F.sum(when(col("is_compressed"), col(column)))

    pct_saved = percent_saved(
        sum_compressed("before_bytes"), sum_compressed("after_bytes")
    )
    table_stats = (
        get_chunk_file_stats(catalog)
        .join(_compacted_bytes(catalog), "chunk_id", "left")
        .groupBy("table_name")
        .agg(
            count("*").alias("num_chunks"),
            count_if("is_compressed").alias("compressed_chunks"),
            *(F.sum(column).alias(column) for column in _FILE_STAT_COLUMNS),
            pct_saved.alias("pct_saved"),
        )
    )
    summary = catalog.tables.select("table_name").join(
        table_stats, "table_name", "left"
    )
    return summary.fillna(0, ["num_chunks", "compressed_chunks", *_FILE_STAT_COLUMNS])


def plan_chunk_actions(catalog: Catalog, as_of: datetime) -> DataFrame:
    """Label each chunk ``drop``, ``compact`` or ``keep`` according to its table's policies."""
    age_seconds = floor_div(micros_between("range_end", lit(as_of)), micros(SECOND))
    action = (
        when(age_seconds >= col("drop_after_seconds"), "drop")
        .when(
            ~col("is_compressed") & (age_seconds >= col("compress_after_seconds")),
            "compact",
        )
        .otherwise("keep")
    )
    with_policies = get_chunk_file_stats(catalog).join(
        catalog.tables, "table_name", "left"
    )
    return with_policies.select(
        "chunk_id", "table_name", action.alias("action"), "total_bytes"
    )


def check_refresh_policies(catalog: Catalog) -> DataFrame:
    """Validate each table's refresh policy and return its window length and status.

    The status is ``ok``, ``too_small``, ``bad_bucket`` or ``no_rollup``.
    """
    bucket_seconds = col("bucket_seconds")
    window_seconds = col("start_offset_seconds") - col("end_offset_seconds")
    status = (
        when(bucket_seconds.isNull(), "no_rollup")
        .when(bucket_seconds <= 0, "bad_bucket")
        .when(
            floor_div(window_seconds, MIN_REFRESH_BUCKETS) < bucket_seconds, "too_small"
        )
        .otherwise("ok")
    )
    return catalog.tables.select(
        "table_name", window_seconds.alias("window_seconds"), status.alias("status")
    )
