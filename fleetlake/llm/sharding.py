"""Split a corpus into contiguous shards of approximately equal byte size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
)

from fleetlake.llm.documents import (
    alias_passthrough_columns,
    text_or_empty,
    restore_columns_with_results,
)
from fleetlake.llm.scratch import save
from fleetlake.operators.ranges import range_partition, with_partition_offsets

RECORD_OVERHEAD_BYTES = 16


def record_size() -> Column:
    """Return a document's record size in bytes: its UTF-8 text, if any, plus a fixed header."""
    return octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame, n_shards: int, size_column: str | None = None
) -> DataFrame:
    """Add ``size``, ``shard`` and a consecutive ``slot`` within the shard, in ``doc_id`` order.

    Rows are range-partitioned by ID, and each partition's running size is offset by the totals of
    the preceding partitions. A document is assigned to the shard whose byte range contains its
    midpoint, so no shard deviates from the target size by more than the largest document. Sizes
    come from ``record_size`` unless ``size_column`` is given, in which case ``text`` is optional.

    Null and empty texts count only the header, a null size counts as one byte, and a text larger
    than the target size may leave a shard empty. Null IDs sort first. Rows with the same ID are
    adjacent, smallest first. Empty input produces an empty result, and input columns with the same
    name as an output column are overwritten.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    input_cols = ("doc_id", size_column or "text")
    size = (
        greatest(col(size_column).cast("bigint"), lit(1))
        if size_column
        else record_size()
    )
    # Break ties by input partition ID so that duplicate rows can span several range partitions.
    with_sizes = alias_passthrough_columns(docs, input_cols).withColumns(
        {"weight": size, "origin": spark_partition_id()}
    )
    sort_cols = ["doc_id", "weight", "origin"]
    running_window = (
        Window.partitionBy("part")
        .orderBy(sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        "part_bytes": F.sum("weight").over(running_window),
        "part_rows": count("*").over(running_window),
    }
    partitioned = save(
        range_partition(with_sizes, sort_cols).withColumns(running_totals)
    )
    with_offsets, totals = with_partition_offsets(
        partitioned, bytes=F.sum("weight"), rows=count("*")
    )

    doubled_midpoint = 2 * (col("bytes") + col("part_bytes")) - col("weight")
    scaled_midpoint = doubled_midpoint.cast("decimal(20,0)") * n_shards
    shard = call_function(
        "div", scaled_midpoint, lit(max(2 * totals["bytes"], 1))
    ).cast("int")
    sharded = with_offsets.withColumns(
        {"shard": shard, "place": col("rows") + col("part_rows")}
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("place").alias("first_place"))
    return restore_columns_with_results(
        docs,
        sharded.join(broadcast(shard_starts), "shard"),
        input_cols,
        size=col("weight"),
        shard=col("shard"),
        slot=col("place") - col("first_place"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one ``shard=N`` partition directory per shard to ``path``, which must not exist.

    A large shard may be written by several tasks. Reading its files in filename order yields the
    rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
