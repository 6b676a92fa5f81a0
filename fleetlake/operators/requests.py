"""Evaluate a log of dashboard requests in a single batch job.

Implemented naively, each operator is a range join that pairs every request with every row in its
range. All three use equi-joins instead, with a few rows per request regardless of range length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    unix_micros,
    when,
)

from fleetlake.functions.numbers import ceil_div, floor_div
from fleetlake.functions.sensors import (
    TIE_BREAKERS,
    extract_measure,
    latest_reading_key,
)
from fleetlake.functions.times import DAY, MINUTE, bucket_number, micros
from fleetlake.operators.joins import join_raw, skew_safe_lookup_join
from fleetlake.operators.panels import DEFAULT_RANGE
from fleetlake.operators.running import running_max, running_sum
from fleetlake.operators.runs import SLICE
from fleetlake.schemas import MEASURES
from fleetlake.storage.scratch import materialize

# Ranges are decomposed into aligned blocks of 1, 8, 64, ... minutes, up to about 23 days.
_FAN_OUT = 8
_BLOCK_MINUTES = [_FAN_OUT**level for level in range(6)]


def _with_range_bounds(requests: DataFrame) -> DataFrame:
    """Add ``lo`` and ``hi`` in microseconds. The range defaults to the hour before the request."""
    hi = unix_micros(coalesce("range_to", "requested_at"))
    lo = coalesce(unix_micros("range_from"), hi - micros(DEFAULT_RANGE))
    return requests.withColumns({"lo": lo, "hi": hi})


def answer_requests(requests: DataFrame, rollup: DataFrame) -> DataFrame:
    """Aggregate the rollup rows whose minute starts within each request's inclusive range.

    A request without a vehicle covers the whole fleet. The rollup is pre-aggregated once into
    blocks of several sizes, and each distinct query reads at most 14 blocks of each size.
    """
    aggregates = [
        F.sum("points").alias("points"),
        F.sum("readings").alias("readings"),
        F.max("max_speed").alias("max_speed"),
        F.min("min_fuel_pct").alias("min_fuel_pct"),
        F.max("max_engine_temp").alias("max_engine_temp"),
    ]
    vehicle_minutes = rollup.select(
        "vehicle_id",
        bucket_number(MINUTE, "bucket").alias("minute"),
        lit(1).alias("points"),
        col("reading_count").alias("readings"),
        "max_speed",
        "min_fuel_pct",
        col("avg_engine_temp").alias("max_engine_temp"),
    )
    fleet_minutes = vehicle_minutes.groupBy("minute").agg(*aggregates)
    # Fleet-wide rows have a null vehicle_id, so wrap it in a struct to get a null-safe join key.
    scope = struct("vehicle_id").alias("scope")
    minute = col("minute")
    size = col("size")
    blocks = (
        vehicle_minutes.unionByName(fleet_minutes, allowMissingColumns=True)
        .withColumns({"scope": scope, "largest": floor_div(minute, _BLOCK_MINUTES[-1])})
        .repartition("scope", "largest")
        .withColumn("size", explode(lit(_BLOCK_MINUTES)))
        .groupBy("scope", "largest", "size", floor_div(minute, size).alias("block"))
        .agg(*aggregates)
    )

    query_key = ["scope", "first_minute", "end_minute"]
    queries = _with_range_bounds(requests).select(
        "request_id",
        scope,
        ceil_div(col("lo"), micros(MINUTE)).alias("first_minute"),
        (floor_div(col("hi"), micros(MINUTE)) + 1).alias("end_minute"),
    )
    # Spark's size estimate ignores the explode, so hint a sort-merge join to prevent a broadcast.
    query_results = (
        _split_into_blocks(queries.select(query_key).distinct())
        .join(blocks.hint("merge"), ["scope", "size", "block"])
        .groupBy(query_key)
        .agg(*aggregates)
    )
    responses = skew_safe_lookup_join(queries, query_results, query_key, "left").drop(
        *query_key
    )
    return responses.fillna(0, ["points", "readings"])


def _split_into_blocks(queries: DataFrame) -> DataFrame:
    """Split ``[first_minute, end_minute)`` into the largest aligned blocks, one row per block."""

    def index_range(start: Column, end: Column) -> Column:
        return when(start < end, sequence(start, end - 1)).otherwise(array())

    size, first, end, covered_from = map(col, ("size", "first", "end", "covered_from"))
    next_parent = when(size < _BLOCK_MINUTES[-1], first + pmod(-first, lit(_FAN_OUT)))
    covered_until = greatest(covered_from, end - pmod(end, lit(_FAN_OUT)))
    uncovered = concat(
        index_range(first, covered_from), index_range(covered_until, end)
    )
    return (
        queries.withColumn("size", explode(lit(_BLOCK_MINUTES)))
        .withColumn("first", ceil_div(col("first_minute"), size))
        .withColumn("end", floor_div(col("end_minute"), size))
        .withColumn("covered_from", least(next_parent, end))
        .withColumn("block", explode(uncovered))
    )


def join_readings_as_of_request(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each vehicle request to the latest reading both taken and received by request time.

    This is an as-of join. Readings and requests are unioned into one timeline per vehicle, and
    the latest reading is forward-filled along it.
    """
    vehicle_requests = requests.filter(col("vehicle_id").isNotNull()).select(
        "request_id", "vehicle_id", unix_micros("requested_at").alias("moment")
    )
    timestamp = col("moment")
    minute = (timestamp - pmod(timestamp, lit(micros(MINUTE)))).alias("minute")
    request_minutes = materialize(
        vehicle_requests.groupBy("vehicle_id", minute).count()
    )
    # Exact timestamps do not matter in a minute with no requests, so reduce its readings to one.
    reading_events = (
        readings.withColumn("moment", unix_micros(greatest("time", "received_at")))
        .withColumn("minute", minute)
        .transform(join_raw, request_minutes, ["vehicle_id", "minute"], "left")
        .select(
            "vehicle_id",
            when(isnull("count"), col("minute")).otherwise(timestamp).alias("moment"),
            latest_reading_key(*TIE_BREAKERS).alias("best"),
        )
    )
    timeline = (
        reading_events.unionByName(vehicle_requests, allowMissingColumns=True)
        .groupBy("moment", "vehicle_id")
        .agg(F.max("best").alias("best"), count("request_id").alias("requests"))
    )
    time_slice = floor_div(timestamp, micros(SLICE))
    filled = running_max(
        materialize(timeline), ["best"], [timestamp], time_slice, ["vehicle_id"]
    )
    as_of_readings = filled.filter(col("requests") > 0)
    latest_reading = col("best")
    return vehicle_requests.join(
        as_of_readings, ["vehicle_id", "moment"], "left"
    ).select(
        "request_id",
        "vehicle_id",
        latest_reading["time"].alias("time"),
        *(extract_measure(latest_reading, measure) for measure in MEASURES),
    )


def chunks_per_request(requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count the ``chunks`` that each request must scan and sum their ``total_bytes``.

    The chunks overlapping a range are those that start by the range's end, minus those that end
    by its start. Both are computed as running totals over one timeline.
    """
    ranges = _with_range_bounds(requests).filter(col("lo") <= col("hi"))
    chunk_ranges = materialize(
        chunks.select(
            unix_micros("range_start").alias("start"),
            unix_micros("range_end").alias("end"),
            lit(1).cast("bigint").alias("chunks"),
            col("total_bytes").alias("bytes"),
        )
    )
    is_inverted = col("start") > col("end")
    metrics = ["chunks", "bytes"]

    def unpivot_bounds(add_col: str, subtract_col: str) -> Column:
        return stack(lit(2), lit(1), add_col, lit(-1), subtract_col).alias(
            "sign", "moment"
        )

    request_bounds = ranges.select("request_id", unpivot_bounds("hi", "lo"))
    timeline = (
        chunk_ranges.filter(~is_inverted)
        .select(unpivot_bounds("start", "end"), *metrics)
        .union(request_bounds.select("sign", "moment", lit(0), lit(0)))
        .groupBy("sign", "moment")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    time_slice = floor_div(col("moment"), micros(SLICE))
    totals = running_sum(timeline, metrics, ["moment"], time_slice, ["sign"])
    signed_totals = (
        request_bounds.join(totals, ["sign", "moment"])
        .select(
            "request_id", *((col("sign") * col(name)).alias(name) for name in metrics)
        )
        .union(_match_inverted_chunks(ranges, chunk_ranges.filter(is_inverted)))
        .union(requests.select("request_id", lit(0), lit(0)))
    )
    return signed_totals.groupBy("request_id").agg(
        F.sum("chunks").alias("chunks_read"),
        (chunk_ranges.count() - F.sum("chunks")).alias("chunks_skipped"),
        F.sum("bytes").alias("bytes_read"),
    )


def _match_inverted_chunks(ranges: DataFrame, chunk_ranges: DataFrame) -> DataFrame:
    """Match invalid catalog rows with ``end < start``, which running totals would miscount."""
    month = micros(30 * DAY)
    lo, hi = col("lo"), col("hi")
    months = sequence(floor_div(lo, month), floor_div(hi, month))
    return (
        ranges.withColumn("month", explode(months))
        .join(chunk_ranges.withColumn("month", floor_div(col("end"), month)), "month")
        .filter((col("start") <= hi) & (col("end") > lo))
        .select("request_id", "chunks", "bytes")
    )
