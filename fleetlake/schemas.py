"""Explicit schemas for the input tables. Schema inference is not used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


MEASURES = ("speed_kph", "fuel_pct", "engine_temp", "latitude", "longitude")

READING = schema(time=TIMESTAMP, vehicle_id=BIGINT, **dict.fromkeys(MEASURES, DOUBLE))
READING_COLUMNS = tuple(READING.names)

INPUT_SCHEMAS = {
    "vehicle_telemetry": schema(READING, received_at=TIMESTAMP),
    "backfill_readings": schema(schema(load_id=BIGINT), READING),
    "telemetry_messages": schema(
        message_id=BIGINT, received_at=TIMESTAMP, payload=STRING
    ),
    "route_positions": schema(
        time=TIMESTAMP, vehicle_id=BIGINT, latitude=DOUBLE, longitude=DOUBLE
    ),
    "panel_requests": schema(
        request_id=BIGINT,
        requested_at=TIMESTAMP,
        vehicle_id=BIGINT,
        range_from=TIMESTAMP,
        range_to=TIMESTAMP,
    ),
    "table_catalog": schema(
        table_name=STRING,
        chunk_seconds=BIGINT,
        compress_after_seconds=BIGINT,
        drop_after_seconds=BIGINT,
        bucket_seconds=BIGINT,
        start_offset_seconds=BIGINT,
        end_offset_seconds=BIGINT,
    ),
    "chunk_catalog": schema(
        chunk_id=BIGINT,
        table_name=STRING,
        chunk_schema=STRING,
        chunk_name=STRING,
        range_start=TIMESTAMP,
        range_end=TIMESTAMP,
        is_compressed=BOOLEAN,
    ),
    "chunk_files": schema(file_id=BIGINT, chunk_id=BIGINT, total_bytes=BIGINT),
    "compaction_log": schema(
        entry_id=BIGINT,
        chunk_id=BIGINT,
        compacted_at=TIMESTAMP,
        before_bytes=BIGINT,
        after_bytes=BIGINT,
    ),
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_columns(actual: StructType, expected: StructType) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
