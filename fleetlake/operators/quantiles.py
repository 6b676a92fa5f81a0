"""Exact percentiles of groups that are too large to sort or collect."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exists,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from fleetlake.functions.numbers import ceil_div, floor_div
from fleetlake.operators.joins import join_raw
from fleetlake.operators.running import running_sum
from fleetlake.storage.scratch import materialize

# Log-scale bins are 0.4% wide, so fewer than 23,000 bins cover the full 64-bit range.
_BINS_PER_LOG_UNIT = 256
_VALUES_PER_BLOCK = 2**20


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    percentiles: Mapping[str, int],
    counters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each group's ``count``, named ``percentiles`` of ``value_col`` and ``counters``.

    ``value_col`` must be an integer column, and neither it nor the keys may be null. Uses the
    nearest-rank method: percentile ``p`` of ``n`` values is the value at 1-based rank
    ``ceil(n * p / 100)``. Each counter counts the rows that satisfy its condition.

    ``df`` is scanned twice. The first pass builds a histogram and finds the bin containing each
    percentile. The second sorts only the values in those bins, so very few rows are shuffled.
    """
    counters = {"count": lit(True), **(counters or {})}
    magnitude = log1p(F.abs(col(value_col).cast("double")))
    binned = df.withColumn(
        "bin", floor(signum(value_col) * magnitude * _BINS_PER_LOG_UNIT)
    )
    bin_key = [*keys, "bin"]

    bin_window = Window.partitionBy(keys).orderBy("bin")
    group_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks = {
        name: ceil_div(col("count") * percent, 100)
        for name, percent in percentiles.items()
    }
    contains_target_rank = exists(
        array(*ranks.values()),
        lambda rank: rank.between(col("below") + 1, col("through")),
    )
    target_bins = materialize(
        binned.groupBy(bin_key)
        .agg(*(count_if(condition).alias(name) for name, condition in counters.items()))
        .withColumn("through", F.sum("count").over(bin_window))
        .withColumn("below", col("through") - col("count"))
        .withColumns({name: F.sum(name).over(group_window) for name in counters})
        .filter(contains_target_rank)
    )

    candidates = (
        join_raw(binned, target_bins, bin_key, "left_semi")
        .groupBy(*bin_key, value_col)
        .agg(count("*").alias("reached"))
    )
    block = floor_div(col(value_col), _VALUES_PER_BLOCK)
    ranked = running_sum(candidates, ["reached"], [value_col], block, bin_key)
    position = col("below") + col("reached")
    return (
        ranked.join(target_bins, bin_key)
        .groupBy(*keys, *counters)
        .agg(
            *(
                F.min(when(position >= ranks[name], col(value_col))).alias(name)
                for name in ranks
            )
        )
    )
