"""Salted joins and hash bucketing for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fleetlake.session import estimated_bytes

MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 128
SALTS_PER_PARTITION = 4


def n_rows() -> Column:
    """Count the rows in a group as ``n_rows``, the column that ``salted_join`` expects."""
    return count("*").alias("n_rows")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``rows`` to ``table``, salting hot keys to distribute their rows across tasks.

    ``counts`` defaults to ``table`` and has one row per key, with its row count in ``n_rows``. The
    ``MAX_HOT_KEYS`` most frequent keys are salted with a hash of ``salt_columns``. Any other key
    holds less than 0.1% of the rows and is left to adaptive query execution.

    If ``may_broadcast`` is set and the table's files fit within the session's broadcast threshold,
    a broadcast join is used instead.
    """
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    if may_broadcast and estimated_bytes(table) <= conf.autoBroadcastJoinThreshold():
        return rows.join(broadcast(table.drop("n_rows")), keys, how)

    max_salts = SALTS_PER_PARTITION * conf.numShufflePartitions()
    hot_keys = broadcast(
        (table if counts is None else counts)
        .filter(col("n_rows") > ROWS_PER_SALT)
        .orderBy(desc("n_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            least(ceil(col("n_rows") / ROWS_PER_SALT), lit(max_salts)).alias("salts")
        )
    )
    n_salts = coalesce("salts", lit(1))
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "salt", pmod(xxhash64(*salt_columns), n_salts)
    )
    replicated = table.join(hot_keys, keys, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined = salted.drop("salts").join(
        replicated.drop("salts", "n_rows"), [*keys, "salt"], how
    )
    return joined.drop("salt")


def hash_bucket(
    total_size: int | None, bucket_size: int, *keys: Column | str
) -> Column:
    """Hash ``keys`` into ``ceil(total_size / bucket_size)`` buckets, with a minimum of one."""
    return pmod(
        xxhash64(*keys), lit(max(math.ceil((total_size or 0) / bucket_size), 1))
    )
