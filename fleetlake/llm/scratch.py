"""Intermediate tables materialized to shared cluster storage so they survive executor loss."""

from typing import Self

from pyspark.sql import DataFrame

from fleetlake.session import session_settings
from fleetlake.storage.scratch import drop_materialized, materialize

_STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # A step's shuffle files are never read again once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers use several times the batch size in memory, and text lengths vary too much
    # for a row-based limit.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def save(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for the lifetime of the application and read it back."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


class ScratchTables:
    """Context manager that tracks temporary tables and drops them on exit."""

    def __init__(self) -> None:
        self._tables: set[DataFrame] = set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._tables)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and read it back, truncating its lineage and giving it a known size."""
        table = save(df)
        self._tables.add(table)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Drop tables returned by ``save`` without waiting for the context to exit."""
        drop_materialized(*tables)
        self._tables.difference_update(tables)
