"""Backlog compaction skips range-partition sampling for chunks that fit in a single task."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from fleetlake.functions.times import EPOCH, HOUR, MINUTE
from fleetlake.operators.compaction import compact_aged
from fleetlake.plans.catalog import live_sql_session
from fleetlake.plans.steps import AS_OF
from tests.compare import assert_same_rows, run_sql, get_reference_sql
from tests.rows import at, make_reading, write_export


def spy(method_name):
    return patch.object(
        DataFrame,
        method_name,
        autospec=True,
        side_effect=getattr(DataFrame, method_name),
    )


def backlog(step=HOUR):
    """Build rows for 21 small chunks (one pre-epoch), with null speeds and every row duplicated."""
    starts = [EPOCH - HOUR, *(at("08:00:00") - n * step for n in range(20))]
    return 2 * [
        make_reading(start + n * MINUTE, vehicle=n % 3, speed=n or None)
        for start in starts
        for n in range(9)
    ]


def test_live_session_compacts_without_sampling(spark, tmp_path):
    late_reading = make_reading("07:30:00", received_at=AS_OF)
    export = write_export(tmp_path, vehicle_telemetry=[*backlog(), late_reading])
    with spy("repartitionByRange") as repartition_spy:
        actual_df = live_sql_session(spark, export)
    assert_same_rows(actual_df, run_sql(get_reference_sql(live_sql_session), export))
    assert not repartition_spy.called
