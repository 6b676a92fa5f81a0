"""Validate and normalize readings before they are stored."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    raise_error,
)

from fleetlake.functions.numbers import clamp
from fleetlake.schemas import MEASURES, READING, require_columns

# Bounds and decimal places of stored measures. Fuel has no upper bound; coordinates are unbounded.
STORED_BOUNDS = {
    "speed_kph": (0.0, 120.0),
    "fuel_pct": (0.0, None),
    "engine_temp": (70.0, 120.0),
}
STORED_DECIMALS = {
    "speed_kph": 1,
    "fuel_pct": 2,
    "engine_temp": 1,
    "latitude": 6,
    "longitude": 6,
}


def enforce_schema(df: DataFrame) -> DataFrame:
    """Enforce the readings schema on ``df``.

    A missing column or type mismatch raises ``SchemaError`` immediately. A null ``time`` or
    ``vehicle_id`` fails the job at execution time, avoiding an extra pass. Measures may be null.
    """
    require_columns(df.schema, READING)
    return df.withColumns(
        {
            name: coalesce(name, raise_error(lit(f"a reading has no {name}")))
            for name in ("time", "vehicle_id")
        }
    )


def audit_loads(history: DataFrame) -> DataFrame:
    """Count rows with nulls per load. A load is ``accepted`` if no time or vehicle ID is null."""
    require_columns(history.schema, READING)
    counts = history.groupBy("load_id").agg(
        count("*").alias("row_count"),
        count_if(isnull("time")).alias("missing_time"),
        count_if(isnull("vehicle_id")).alias("missing_vehicle"),
        count_if(greatest(*map(isnull, MEASURES))).alias("incomplete_rows"),
    )
    return counts.withColumn(
        "accepted", col("missing_time") + col("missing_vehicle") == 0
    )


def normalize(
    df: DataFrame,
    bounds: Mapping[str, tuple[float | None, float | None]] = STORED_BOUNDS,
    decimals: Mapping[str, int] = STORED_DECIMALS,
) -> DataFrame:
    """Clamp raw logger values, then round half away from zero. Nulls are preserved."""
    clamped = df.withColumns({name: clamp(col(name), *bounds[name]) for name in bounds})
    return clamped.withColumns(
        {name: F.round(name, decimals[name]) for name in decimals}
    )
