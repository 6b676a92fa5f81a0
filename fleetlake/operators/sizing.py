"""Evaluate candidate chunk widths and refresh windows against the data."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from fleetlake.functions.numbers import floor_div
from fleetlake.functions.times import EPOCH, HOUR, MINUTE, bucket_number, micros
from fleetlake.operators.rollup import refresh_read_count
from fleetlake.policies import Policies, RefreshPolicy


def compare_chunk_widths(
    readings: DataFrame,
    widths_in_hours: Sequence[int],
    as_of: datetime,
    policies: Policies,
) -> DataFrame:
    """Return the chunk count, largest chunk size and policy impact for each candidate width.

    ``overdue_rows`` are past the retention age but retained because their chunk has not expired.
    The readings are aggregated once, and the metrics for every width are derived from those counts.
    """

    def cutoff_micros(age: timedelta | None) -> Column:
        return lit(None if age is None else micros(as_of - age - EPOCH)).cast("bigint")

    compact_cutoff = cutoff_micros(policies.compact_after)
    drop_cutoff = cutoff_micros(policies.drop_after)
    step_hours = math.gcd(*widths_in_hours)
    width = explode(lit(sorted(set(widths_in_hours)))).alias("width_hours")
    width_hours = col("width_hours")
    row_count = col("rows")
    chunk_end = col("end")
    chunks = (
        readings.groupBy(
            (bucket_number(step_hours * HOUR, "time") * step_hours).alias("hour")
        )
        .agg(
            count("*").alias("rows"),
            count_if(unix_micros("time") < drop_cutoff).alias("old"),
        )
        .select("*", width)
        .withColumn(
            "end",
            (floor_div(col("hour"), width_hours) + 1) * width_hours * micros(HOUR),
        )
        .groupBy("width_hours", "end")
        .agg(F.sum("rows").alias("rows"), F.sum("old").alias("old"))
    )
    all_widths = readings.sparkSession.range(0, 1, 1, 1).select(width)
    return (
        chunks.unionByName(all_widths, allowMissingColumns=True)
        .groupBy("width_hours")
        .agg(
            count("end").alias("chunks"),
            F.max("rows").alias("largest_chunk_rows"),
            count_if(chunk_end <= compact_cutoff).alias("compressible_chunks"),
            F.sum(when(chunk_end <= compact_cutoff, row_count)).alias(
                "compressible_rows"
            ),
            F.sum(when(chunk_end > drop_cutoff, col("old"))).alias("overdue_rows"),
        )
        .fillna(0)
    )


def compare_refresh_windows(
    readings: DataFrame,
    start_offsets_in_minutes: Sequence[int],
    end_offset: timedelta,
    as_of: datetime,
) -> DataFrame:
    """Return one row per candidate start offset, simulating a refresh every minute up to ``as_of``.

    The ``readings`` column counts the readings covered by a window with no lower bound.
    ``missed_readings`` is how many of those the candidate omits from the rollup, and ``rows_read``
    is the total number of rows read across its refreshes.
    """

    def build_metrics(offset_minutes: int) -> Column:
        read_count = refresh_read_count(
            as_of, RefreshPolicy(offset_minutes * MINUTE, end_offset)
        )
        return struct(
            lit(offset_minutes).alias("start_offset_minutes"),
            count("*").alias("readings"),
            count_if(read_count == 0).alias("missed_readings"),
            coalesce(F.sum(read_count), lit(0)).alias("rows_read"),
        )

    eligible = readings.filter(
        refresh_read_count(as_of, RefreshPolicy(None, end_offset)) > 0
    )
    candidates = array(*map(build_metrics, start_offsets_in_minutes)).alias(
        "candidates"
    )
    return eligible.agg(candidates).select(inline("candidates"))
