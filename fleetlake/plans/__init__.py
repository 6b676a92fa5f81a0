"""Predefined jobs over an export. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables also take ``root``, the store directory. It defaults to a new directory
under ``spark.checkpoint.dir``; pass the same path again to resume or rerun the job. Jobs that
depend on the current time take ``as_of``.

Each module has a matching ``<module>_sql`` with equivalent DuckDB reference queries for the tests.
"""
