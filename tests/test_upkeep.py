"""Compaction, retention, archiving and rechunking."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from fleetlake.functions.times import HOUR
from fleetlake.operators.compaction import (
    archive_chunks,
    compact_aged,
    compact_chunks,
    rechunk,
)
from fleetlake.plans import tables, tables_sql
from fleetlake.plans.catalog import stored_table_health
from fleetlake.plans.steps import AS_OF
from tests.compare import assert_same_rows, run_sql
from tests.rows import at, values


def test_forced_compaction_preserves_rows_in_every_chunk(spark, awkward_export):
    report_df = tables.compact_all(spark, awkward_export)
    expected_sql = f"""
        SELECT range_start AS chunk_start, row_count, vehicles, true AS is_compressed
        FROM ({tables_sql.CHUNKED_WRITE})
    """
    actual_df = report_df.filter("before_bytes > 0 AND after_bytes > 0").select(
        report_df.columns[:4]
    )
    assert_same_rows(actual_df, run_sql(expected_sql, awkward_export))
