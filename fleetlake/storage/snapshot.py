"""Snapshot reads of a store's tables at a single manifest version."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_seconds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from fleetlake.functions.times import SECOND, in_half_open_range, time_bucket
from fleetlake.schemas import BIGINT, STRING, TIMESTAMP, schema
from fleetlake.session import session_settings
from fleetlake.storage.manifest import Manifest
from fleetlake.storage.segments import Segment
from fleetlake.storage.tables import Table

# The schema required by Spark's binaryFile source. File content is read only if selected.
_FILE_LISTING_SCHEMA = (
    StructType()
    .add("path", STRING, nullable=False)
    .add("modificationTime", TIMESTAMP, nullable=False)
    .add("length", BIGINT, nullable=False)
    .add("content", BinaryType())
)
# Only the DataSource V2 Parquet reader can compute counts from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def create_metadata_df(
    spark: SparkSession, rows: Iterable[tuple], row_schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so reading it needs no Python worker."""
    records = [dict(zip(row_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(row_schema))
    return spark.createDataFrame(arrow_table, row_schema).coalesce(1)


class Snapshot:
    """A consistent view of all tables in a store."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest) -> None:
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a marker that a job saved with its data, or ``default`` if it is not set."""
        return self.manifest.marks.get(name, default)

    def chunk_width(self, table: Table) -> timedelta:
        """Return the table's chunk width in this store, or its declared width if it is new."""
        seconds = self.manifest.widths.get(table.name)
        return table.chunk_width if seconds is None else seconds * SECOND

    def segments(
        self, table: Table, start: datetime | None = None, end: datetime | None = None
    ) -> list[Segment]:
        """Return the segments whose chunks overlap ``[start, end)``, oldest chunk first."""
        overlapping = (
            segment
            for segment in self.manifest.segments
            if segment.table == table.name
            and (start is None or not segment.ends_by(start))
            and (end is None or segment.starts_before(end))
        )
        return sorted(overlapping, key=lambda segment: (segment.chunk, segment.write))

    def chunk_of(self, table: Table, time_col: str | None) -> Column:
        """Return the start of the chunk containing ``time_col``, in epoch seconds."""
        if table.time_column is None:
            return lit(0).cast("bigint")
        return unix_seconds(time_bucket(self.chunk_width(table), time_col))

    def in_chunks_of(
        self, table: Table, segments: Iterable[Segment], time_col: str | None
    ) -> Column:
        """Return a predicate for whether ``time_col`` is in the chunk of any of ``segments``."""
        return self.chunk_of(table, time_col).isin(
            {segment.chunk for segment in segments}
        )

    def rows_per_chunk(self, table: Table, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` per chunk. Collects one row per chunk to the driver."""
        return dict(
            df.groupBy(self.chunk_of(table, table.time_column)).count().collect()
        )

    def stored_rows_per_chunk(
        self, table: Table, segments: list[Segment]
    ) -> dict[int, int]:
        """Count rows per chunk in ``segments`` (must be non-empty), reading only file footers."""
        chunk_counts = defaultdict(int)
        with session_settings(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            stored_df = self.scan(table, segments, "write", "chunk")
            for _, chunk, row_count in (
                stored_df.groupBy("write", "chunk").count().collect()
            ):
                chunk_counts[chunk] += row_count
        return chunk_counts

    def read(
        self, table: Table, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the rows in ``[start, end)``, adding a ``chunk_start`` column.

        Chunks outside the range are pruned before file listing, so the cost scales with the range
        rather than the table size.
        """
        df = self.scan(table, self.segments(table, start, end))
        if start is None and end is None:
            return df
        return df.where(in_half_open_range(table.time_column, start, end))

    def scan(
        self, table: Table, segments: Iterable[Segment], *metadata_cols: str
    ) -> DataFrame:
        """Read ``segments``, including any Spark file metadata columns in ``metadata_cols``.

        A filter on the added ``chunk_start`` column prunes partitions.
        """
        return self._load("parquet", table.schema, segments, metadata_cols)

    def files(self, segments: Iterable[Segment]) -> DataFrame:
        """List each data file's ``path``, ``length`` and ``chunk_start`` from storage."""
        return self._load("binaryFile", _FILE_LISTING_SCHEMA, segments, ()).drop(
            "content"
        )

    def _load(
        self,
        file_format: str,
        row_schema: StructType,
        segments: Iterable[Segment],
        metadata_cols: tuple,
    ) -> DataFrame:
        paths_by_tier = defaultdict(list)
        for segment in segments:
            paths_by_tier[segment.table_folder(self.root)].append(
                segment.folder(self.root)
            )
        if not paths_by_tier:
            return create_metadata_df(
                self.spark, [], schema(row_schema, chunk_start=TIMESTAMP)
            )
        read_schema = schema(row_schema, write=STRING, chunk=BIGINT)
        exprs = [
            "* EXCEPT (write, chunk)",
            *metadata_cols,
            "timestamp_seconds(chunk) AS chunk_start",
        ]
        # Cap listing parallelism; Spark would otherwise launch one task per directory.
        num_cores = str(self.spark.sparkContext.defaultParallelism)
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores
        }
        with session_settings(self.spark, listing_settings):
            tier_dfs = [
                self.spark.read.load(
                    paths, file_format, read_schema, basePath=base
                ).selectExpr(exprs)
                for base, paths in paths_by_tier.items()
            ]
        return reduce(DataFrame.union, tier_dfs)
