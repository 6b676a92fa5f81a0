"""Helpers for building small test inputs and collecting results as Python values."""

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from fleetlake.schemas import INPUT_SCHEMAS


def at(text):
    """Parse a UTC timestamp. Time-only strings use 2025-03-11, the default as-of date."""
    timestamp_str = text if " " in text else f"2025-03-11 {text}"
    return datetime.fromisoformat(timestamp_str).replace(tzinfo=timezone.utc)


def make_reading(
    time, vehicle=1, speed=None, fuel=None, temp=None, position=(None, None), **more
):
    """Build a telemetry record. ``received_at`` defaults to the event time."""
    time = at(time) if isinstance(time, str) else time
    return {
        "time": time,
        "vehicle_id": vehicle,
        "speed_kph": speed,
        "fuel_pct": fuel,
        "engine_temp": temp,
        "latitude": position[0],
        "longitude": position[1],
        "received_at": time,
        **more,
    }


def crowd(time):
    """Generate readings for enough vehicles to produce files much larger than those with a few rows."""
    return [
        make_reading(time, vehicle_id, speed=vehicle_id**0.5)
        for vehicle_id in range(20_000)
    ]


def make_arrow_table(rows, table="vehicle_telemetry"):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table]))


def make_df(spark, rows, table="vehicle_telemetry"):
    return spark.createDataFrame(make_arrow_table(rows, table))


def write_export(folder, files=1, **tables):
    """Write each input table round-robin across ``files`` Parquet files. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True)
        for file_index in range(files):
            rows = tables.get(name, [])[file_index::files]
            pq.write_table(
                make_arrow_table(rows, name), table_dir / f"part-{file_index}.parquet"
            )
    return str(folder)


def collect_records(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect ``columns`` (default: all) as sorted tuples, or sorted scalars if one column is given."""
    rows = [
        tuple(record.values())
        for record in collect_records(df.select(*(columns or ["*"])))
    ]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(root, table):
    """Return the set of Parquet files on disk under the table's directory."""
    return set(Path(root.removeprefix("file:"), table.name).rglob("*.parquet"))
