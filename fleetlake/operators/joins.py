"""Lookup joins that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, spark_partition_id

MAX_BROADCAST_ROWS = 1_000_000
SALTS = 16


def skew_safe_lookup_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table``, an aggregate with one row per key, avoiding straggler tasks.

    Adaptive query execution (AQE) broadcasts ``table`` if it is small, and otherwise splits skewed
    partitions. It can only split a join that shuffles both sides itself, and an aggregate is
    already partitioned by its keys. The rebalance hint discards that partitioning.
    """
    return rows.join(table.hint("rebalance"), keys, how)


def join_raw(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may contain duplicates, to a narrow, already materialized ``table``.

    A small table is broadcast. Otherwise the keys are salted, because duplicates compress so well
    that AQE, which measures partitions in bytes, is slow to detect the skew. The salt is derived
    from the input partition ID, so it is stable across task retries.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), keys, how)
    salted = rows.withColumn("salt", spark_partition_id() % SALTS)
    replicated = table.withColumn("salt", explode(lit(list(range(SALTS)))))
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")
