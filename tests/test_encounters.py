"""Tests that encounter detection finds every pair and shuffles the positions only once."""

import random

import pytest

from fleetlake.functions.times import SECOND
from fleetlake.operators import encounters
from fleetlake.plans.vehicles import vehicle_encounters
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)
from tests.rows import at, make_df, make_reading, values, write_export

BASE_POSITION = (48.1, 11.6)


@pytest.fixture(scope="module")
def crowded_export(tmp_path_factory):
    """Write synthetic vehicle clusters that span the faces, edges and corners of many 3D grid cells."""
    jitter = random.Random(1).uniform
    rows = [
        make_reading(
            at("1969-12-31 23:59:30") + 10 * time_slot * SECOND,
            vehicle_id,
            position=(lat + jitter(-0.009, 0.009), lon + jitter(-0.009, 0.009)),
        )
        for time_slot, (lat, lon) in enumerate(
            [BASE_POSITION, (0, 0), (0, 90), (-35, -135), (89.99, 0)]
        )
        for vehicle_id in range(150)
    ]
    return write_export(
        tmp_path_factory.mktemp("crowded"), files=2, vehicle_telemetry=rows * 2
    )


@pytest.fixture
def not_stored(monkeypatch):
    monkeypatch.setattr(encounters, "materialize", lambda df: df)


def test_every_close_pair_is_counted_once(spark, crowded_export):
    expected = run_sql(get_reference_sql(vehicle_encounters), crowded_export)
    assert expected.num_rows > 1000
    assert_same_rows(vehicle_encounters(spark, crowded_export), expected)


def test_ignores_rows_missing_time_vehicle_or_position(spark):
    invalid_rows = [
        *(
            make_reading(None, vehicle_id, position=BASE_POSITION)
            for vehicle_id in (1, 2)
        ),
        make_reading("10:00:00", None, position=BASE_POSITION),
        make_reading("10:00:00", 3),
        make_reading("10:00:00", 2, position=(float("nan"), 11.6)),
    ]
    valid_rows = [
        make_reading("10:00:05", vehicle_id, position=BASE_POSITION)
        for vehicle_id in (1, 2)
    ]
    actual = values(
        encounters.find_encounters(make_df(spark, (invalid_rows + valid_rows) * 2))
    )
    assert actual == [(1, 2, at("10:00:00"), at("10:00:00"), 1, 0)]
    assert not values(encounters.find_encounters(make_df(spark, [])))


def test_positions_are_shuffled_before_exploding_into_grid_cells(
    spark, crowded_export, not_stored
):
    plan_tokens = (
        get_physical_plan(vehicle_encounters(spark, crowded_export))
        .partition("\n\n")[0]
        .split()
    )
    operators = [
        token
        for token in reversed(plan_tokens)
        if token in ("Scan", "Exchange", "Generate")
    ]
    assert operators == ["Scan", "Exchange", "Exchange", *["Generate"] * 4, "Exchange"]


def test_partition_count_scales_with_input_size(
    spark, crowded_export, not_stored, monkeypatch
):
    monkeypatch.setattr(encounters, "file_bytes", lambda df: 37 * encounters.TASK_BYTES)
    assert ", 37), REPARTITION_BY_NUM" in get_physical_plan(
        vehicle_encounters(spark, crowded_export)
    )
