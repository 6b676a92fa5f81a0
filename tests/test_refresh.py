"""Test the stored rollup with refreshes, late-arriving rows, compaction and retention."""

import random
from collections import Counter

import pytest

from fleetlake.functions.times import DAY, HOUR, MINUTE, SECOND, floor_timestamp
from fleetlake.operators.compaction import compact_chunks, rechunk
from fleetlake.operators.rollup import (
    finish,
    reconcile,
    refresh_read_count,
    rollup_readings,
)
from fleetlake.plans.steps import AS_OF
from fleetlake.policies import Policies, RefreshPolicy
from tests.rows import at, make_df, make_reading, values


def test_refresh_window_must_span_at_least_two_buckets():
    for start, end in [(2 * MINUTE, 10 * SECOND), (MINUTE, 10 * MINUTE)]:
        with pytest.raises(ValueError, match="fewer than 2"):
            RefreshPolicy(start, end)
    assert RefreshPolicy(3 * MINUTE, MINUTE).window(AS_OF) == (
        at("11:57:30"),
        at("11:59:30"),
    )
    assert RefreshPolicy(None, None).window(AS_OF) == (None, None)


def test_policies_serialization_round_trip():
    policies = Policies(
        RefreshPolicy(None, 0 * SECOND), compact_after=None, drop_after=DAY
    )
    assert Policies.from_seconds(policies.to_seconds()) == policies


@pytest.mark.parametrize(
    ("policy", "every"),
    [
        (RefreshPolicy(), MINUTE),
        (RefreshPolicy(200 * SECOND, 45 * SECOND), 7 * MINUTE),
        (RefreshPolicy(5 * MINUTE, 0 * SECOND), 25 * SECOND),
        (RefreshPolicy(None, None), MINUTE),
    ],
)
def test_refresh_read_count_matches_simulated_refreshes(spark, policy, every):
    rng = random.Random(3)
    event_times = [AS_OF - rng.randrange(-120, 1800, 5) * SECOND for _ in range(400)]
    rows = [
        make_reading(t, received_at=t + rng.randrange(-60, 700, 5) * SECOND)
        for t in event_times
    ]

    expected_counts, rows_read = {}, 0
    for refresh_time in (AS_OF - i * every for i in reversed(range(100))):
        start, end = policy.window(refresh_time)
        bucket_counts = Counter(
            floor_timestamp(r["time"], MINUTE)
            for r in rows
            if r["received_at"] <= refresh_time
        )
        for bucket, count in bucket_counts.items():
            if (not start or start <= bucket) and (not end or bucket + MINUTE <= end):
                expected_counts[bucket] = count
                rows_read += count

    read_counts_df = make_df(spark, rows).withColumn(
        "reads", refresh_read_count(AS_OF, policy, every)
    )
    rollup_df = rollup_readings(read_counts_df.filter("reads > 0"))
    assert dict(values(rollup_df, "bucket", "reading_count")) == expected_counts
    assert sum(values(read_counts_df, "reads")) == rows_read


def test_reconcile_detects_each_mismatch_type(spark):
    cases = [
        ("match", {}, {}),
        ("match", {"temp": 90}, {"temp": 90 + 1e-10}),
        ("stale", {"temp": 90}, {"temp": 90.001}),
        ("stale", {"temp": 90}, {}),
        ("stale", {"fuel": 1}, {"fuel": 2}),
        ("stale", {}, {"speed": 0}),
        ("missing", {}, None),
        ("rollup_only", None, {}),
    ]

    def make_input_df(index):
        fields_by_vehicle = {vehicle: case[index] for vehicle, case in enumerate(cases)}
        rows = [
            make_reading("10:00:00", v, **fields)
            for v, fields in fields_by_vehicle.items()
            if fields is not None
        ]
        return make_df(spark, rows)

    statuses = values(
        reconcile(make_input_df(1), rollup_readings(make_input_df(2))),
        "vehicle_id",
        "status",
    )
    assert statuses == list(enumerate(case[0] for case in cases))
