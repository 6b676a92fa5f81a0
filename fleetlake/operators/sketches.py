"""Approximate fleet statistics from fixed-size sketches."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)
from pyspark.sql.types import BinaryType

from fleetlake.functions.sensors import SENSOR_RANGES
from fleetlake.functions.times import DAY, HOUR, time_bucket
from fleetlake.schemas import BIGINT, TIMESTAMP, schema
from fleetlake.storage.tables import Table

# 2**14 registers take at most 16 kB and have a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

HOURLY_ACTIVITY = Table(
    "hourly_activity",
    schema(hour_start=TIMESTAMP, readings=BIGINT, vehicle_sketch=BinaryType()),
    "hour_start",
    28 * DAY,
    key=("hour_start",),
)


def hourly_activity(readings: DataFrame) -> DataFrame:
    """Return the reading count and a HyperLogLog sketch of vehicle IDs for each hour."""
    return readings.groupBy(time_bucket(HOUR, "time").alias("hour_start")).agg(
        count("*").alias("readings"),
        hll_sketch_agg("vehicle_id", HLL_PRECISION).alias("vehicle_sketch"),
    )


def active_vehicles(activity: DataFrame, width: timedelta) -> DataFrame:
    """Roll up ``hourly_activity`` to reading counts and estimated distinct vehicles per period.

    ``width`` must be a whole number of hours.
    """
    return activity.groupBy(time_bucket(width, "hour_start").alias("period_start")).agg(
        F.sum("readings").alias("readings"),
        hll_sketch_estimate(hll_union_agg("vehicle_sketch")).alias("vehicles"),
    )


def hourly_percentiles(readings: DataFrame) -> DataFrame:
    """Return the non-null value count and approximate ``QUANTILES`` per hour and sensor."""
    measure_stats = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            percentile_approx(
                measure, list(QUANTILES.values()), PERCENTILE_ACCURACY
            ).alias("at"),
        )
        for measure in SENSOR_RANGES
    ]
    return (
        readings.groupBy(time_bucket(HOUR, "time").alias("hour_start"))
        .agg(array(*measure_stats).alias("measures"))
        .select("hour_start", inline("measures"))
        .filter(col("value_count") > 0)
        .withColumns({name: col("at")[index] for index, name in enumerate(QUANTILES)})
        .drop("at")
    )
