"""Global row positions and running sums from per-partition totals, with no single-task sort."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

_IDS_PER_PARTITION = 2**33


def range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort ``df`` into evenly sized range partitions and add the partition ID as ``part``.

    Partition boundaries are sampled, so materialize the result before using it more than once.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn("part", spark_partition_id())


def row_index_in_partition() -> Column:
    """Return the zero-based row index in a partition. Use directly after ``range_partition``."""
    return monotonically_increasing_id() % _IDS_PER_PARTITION


def with_partition_offsets(
    df: DataFrame, **sums: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add the ``sums`` over all preceding partitions to each row, and also return grand totals.

    One row per partition is collected to the driver and broadcast.
    """
    aggregates = [expr.alias(name) for name, expr in sums.items()]
    offsets, totals = [], dict.fromkeys(sums, 0)
    for row in sorted(df.groupBy("part").agg(*aggregates).collect()):
        offsets.append({"part": row.part, **totals})
        totals = {name: totals[name] + row[name] for name in sums}
    fields = ", ".join(f"{name}: bigint" for name in sums)
    offsets_array = from_json(
        lit(json.dumps(offsets)), f"array<struct<part: int, {fields}>>"
    )
    offsets_df = df.sparkSession.tvf.inline(offsets_array)
    return df.join(broadcast(offsets_df), "part"), totals
