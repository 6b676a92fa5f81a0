"""Running and moving aggregates that keep window partitions small regardless of series length."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    struct,
)

from fleetlake.functions.numbers import floor_div
from fleetlake.functions.times import DAY, MINUTE, bucket_number


def running_sum(
    rows: DataFrame,
    columns: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Replace ``columns``, which must be non-null, with their inclusive cumulative sums.

    ``order`` must be unique within ``keys``, and ``block`` must be non-decreasing in that order.
    Rows are summed within each block, then offset by the total of the preceding blocks. A window
    partition therefore holds either one block or one row per block, never the whole series.
    """

    def add_offset(block_sum: Column, offset: Column) -> Column:
        return block_sum + coalesce(offset, lit(0))

    return _with_running_aggregate(
        rows.withColumn("block", block), columns, order, keys, F.sum, add_offset
    )


def running_max(
    rows: DataFrame,
    columns: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Like ``running_sum``, but compute the cumulative maximum. Nulls are ignored."""
    return _with_running_aggregate(
        rows.withColumn("block", block), columns, order, keys, F.max, greatest
    )


def _with_running_aggregate(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[Column | str],
    keys: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    block_key = [*keys, "block"]
    block_window = (
        Window.partitionBy(block_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    block_totals = df.groupBy(block_key).agg(
        *(aggregate(name).alias(name) for name in columns)
    )
    preceding = struct(
        *(aggregate(name).over(preceding_window).alias(name) for name in columns)
    )
    return (
        df.withColumns({name: aggregate(name).over(block_window) for name in columns})
        .join(
            block_totals.select(*block_key, preceding.alias("before")),
            block_key,
            "left",
        )
        .withColumns(
            {name: combine(col(name), col("before")[name]) for name in columns}
        )
        .select(df.drop("block").columns)
    )


def with_minute_window_columns(
    df: DataFrame,
    columns: Callable[[WindowSpec], dict[str, Column]],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window ``columns`` to a DataFrame with one row per ``vehicle_id`` and minute ``bucket``.

    ``columns`` receives a window ordered by minute number and sets range frames on it of at most
    ``before`` minutes preceding and ``after`` minutes following. Each window partition covers one
    vehicle and day, plus the rows it needs replicated from adjacent days.
    """
    minute = col("minute")
    minutes_per_day = DAY // MINUTE
    target_days = sequence(
        floor_div(minute - after, minutes_per_day),
        floor_div(minute + before, minutes_per_day),
    )
    return (
        df.withColumn("minute", bucket_number(MINUTE, "bucket"))
        .withColumn("day", explode(target_days))
        .withColumns(columns(Window.partitionBy("vehicle_id", "day").orderBy("minute")))
        .filter(col("day") == floor_div(minute, minutes_per_day))
        .drop("minute", "day")
    )
