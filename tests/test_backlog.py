"""Tests for rate-limited backlog draining."""

import time
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fleetlake.plans.streams import stream_backlog_drain
from fleetlake.sources.exports import read_telemetry
from tests.compare import assert_same_rows
from tests.rows import at, make_reading, values, write_export


def assert_backlog_drained(drained_df, source_df, rate_limit):
    assert_same_rows(drained_df.select(source_df.columns), source_df)
    arrival_bounds = F.min("received_at"), F.max("received_at")
    batch_numbers, batch_sizes, min_arrivals, max_arrivals = zip(
        *values(drained_df.groupBy("batch_no").agg(count("*"), *arrival_bounds)),
        strict=True
    )
    assert batch_numbers == tuple(range(1, -(-source_df.count() // rate_limit) + 1))
    assert max(batch_sizes) <= rate_limit
    assert all(
        prev_max <= next_min
        for prev_max, next_min in zip(max_arrivals, min_arrivals[1:], strict=False)
    )


def test_large_file_is_split_into_batches_at_default_rate(spark, small_export):
    assert_backlog_drained(
        stream_backlog_drain(spark, small_export),
        read_telemetry(spark, small_export),
        500,
    )


def test_batches_start_at_least_a_second_apart(spark, tmp_path, monkeypatch):
    start_times = []

    def fake_append_readings(_tx, _batch):
        start_times.append(time.time())
        return 1

    monkeypatch.setattr(
        "fleetlake.streaming.backlog.append_readings", fake_append_readings
    )
    export = write_export(tmp_path, vehicle_telemetry=[make_reading("10:00:00")] * 4)
    stream_backlog_drain(spark, export, rows_per_second=1)
    assert len(start_times) == 4
    assert min(later - earlier for earlier, later in pairwise(start_times)) > 0.9
    with pytest.raises(ValueError, match="at least one row"):
        stream_backlog_drain(spark, export, rows_per_second=0)
