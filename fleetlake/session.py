"""Spark session creation, temporary config overrides, size estimation and scoped caching."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Periodic jobs reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression costs more than a dashboard query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``.

    The library works in any session: no result depends on the session's time zone.
    """
    options = {**_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("fleetlake").config(map=options).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, derived from the input files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def file_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``, unaffected by joins or filters."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    )
    file_rels = (
        rel for rel in relations if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return sum(rel.sizeInBytes() for rel in file_rels)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` inside the block. Lineage is preserved, so lost partitions are recomputed."""
    cache_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(rows.sparkSession, cache_settings):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
