"""Table definitions, including the core tables of every telemetry store."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, StructType

from fleetlake.functions.times import DAY, HOUR
from fleetlake.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    READING,
    STRING,
    TIMESTAMP,
    schema,
)


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Rows are partitioned into chunks by ``time_column``; a table without one is a single chunk with
    any number of files. ``chunk_width`` applies on the first write and is then persisted in the
    store. ``key`` lists the primary key columns, if any.
    """

    name: str
    schema: StructType
    time_column: str | None = None
    chunk_width: timedelta = HOUR
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return self.schema.fieldNames()


@dataclass(frozen=True)
class WriteLayout:
    """Partitioning and sort options for a write.

    Each file is sorted by ``order``. Setting ``sorted_ranges`` also sorts across files by range
    partitioning the rows into that many equal-sized ranges. Setting ``chunk_tasks`` instead assigns
    each chunk to a single task, by chunk number modulo that count. ``options`` are passed to the
    Parquet writer.
    """

    order: Sequence[Column | str] = ()
    sorted_ranges: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    chunk_tasks: int | None = None


# Each reading comes from a historical load, a feed message or a backlog batch. ``original_time``
# is set when the timestamp was corrected for a clock error.
READINGS = Table(
    "vehicle_telemetry",
    schema(
        READING,
        received_at=TIMESTAMP,
        load_id=BIGINT,
        message_id=BIGINT,
        batch_no=BIGINT,
        original_time=TIMESTAMP,
    ),
    "time",
)

# Store sums and counts instead of means so that partial aggregates can be merged.
ROLLUP = Table(
    "telemetry_1min",
    schema(
        bucket=TIMESTAMP,
        vehicle_id=BIGINT,
        speed_sum=DOUBLE,
        speed_count=BIGINT,
        max_speed=DOUBLE,
        temp_sum=DOUBLE,
        temp_count=BIGINT,
        min_fuel_pct=DOUBLE,
        reading_count=BIGINT,
    ),
    "bucket",
    key=("bucket", "vehicle_id"),
)

LOADS = Table(
    "loads",
    schema(
        load_id=BIGINT,
        row_count=BIGINT,
        missing_time=BIGINT,
        missing_vehicle=BIGINT,
        incomplete_rows=BIGINT,
        accepted=BOOLEAN,
        stored_ranges=ArrayType(schema(start=TIMESTAMP, end=TIMESTAMP)),
    ),
    key=("load_id",),
)

QUARANTINE = Table(
    "quarantine",
    schema(message_id=BIGINT, received_at=TIMESTAMP, reason=STRING, payload=STRING),
    "received_at",
    DAY,
    key=("message_id",),
)

SEEN_MESSAGES = Table(
    "seen_messages",
    schema(message_id=BIGINT, received_at=TIMESTAMP),
    "received_at",
    key=("message_id",),
)

COMPACTION_LOG = Table(
    "compaction_log",
    schema(
        write_id=STRING,
        range_start=TIMESTAMP,
        compacted_at=TIMESTAMP,
        before_bytes=BIGINT,
        after_bytes=BIGINT,
    ),
)

RETENTION_LOG = Table(
    "retention_log", schema(range_start=TIMESTAMP, dropped_at=TIMESTAMP)
)

PANELS = Table(
    "panels",
    schema(panel=STRING, time=TIMESTAMP, metric=STRING, value=DOUBLE),
    key=("panel", "time", "metric"),
)

CORE_TABLES = (
    READINGS,
    ROLLUP,
    LOADS,
    QUARANTINE,
    COMPACTION_LOG,
    RETENTION_LOG,
    PANELS,
)
