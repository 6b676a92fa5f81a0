from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit, struct

from fleetlake.functions.geo import great_circle_km, is_valid_position
from fleetlake.functions.numbers import ceil_div, clamp, floor_div, percent_saved
from fleetlake.functions.text import pretty_size, qualified_name
from fleetlake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    ceil_timestamp,
    floor_timestamp,
    time_bucket,
    utc_date,
    utc_hour,
)
from tests.rows import at, make_df, make_reading, collect_records

FORMATTED_SIZES = {
    0: "0 bytes",
    10_239: "10239 bytes",
    10_240: "10 kB",
    10_752: "11 kB",
    10_485_247: "10239 kB",
    10_485_248: "10 MB",
    20 * 1024**3: "20 GB",
    20 * 1024**4: "20 TB",
    2**63 - 1: "8192 PB",
    None: None,
}


def evaluate(spark, expressions):
    columns = [expression.alias(f"c{i}") for i, expression in enumerate(expressions)]
    return list(collect_records(spark.range(1).select(columns))[0].values())


def bigint(value):
    return lit(value).cast("bigint")


@pytest.mark.parametrize(
    ("width", "time", "start"),
    [
        (MINUTE, "11:55:00", "11:55:00"),
        (MINUTE, "11:55:59.999999", "11:55:00"),
        (HOUR, "1969-12-31 23:59:59.999999", "1969-12-31 23:00:00"),
        (DAY, "23:59:59", "00:00:00"),
        (MINUTE, "9000-01-01 00:00:59.999999", "9000-01-01 00:00:00"),
        (timedelta(milliseconds=250), "11:00:00.6", "11:00:00.5"),
    ],
)
def test_time_buckets_are_start_inclusive_and_utc_aligned(spark, width, time, start):
    assert evaluate(spark, [time_bucket(width, lit(at(time)))]) == [at(start)]
    assert floor_timestamp(at(time), width) == at(start)
    assert ceil_timestamp(at(time), width) == at(start) + (time != start) * width


def test_time_bucket_rejects_zero_width(spark):
    with pytest.raises(ValueError, match="positive"):
        time_bucket(timedelta(0), "time")


def test_date_and_hour_are_extracted_in_utc(spark):
    time = lit(at("1969-12-31 23:30:00"))
    assert evaluate(spark, [utc_date(time), utc_hour(time)]) == [date(1969, 12, 31), 23]


def test_integer_division_is_exact_for_negative_and_large_values(spark):
    numbers = [-7, -6, 0, 7, 2**62 + 1]
    assert evaluate(spark, [floor_div(bigint(n), 3) for n in numbers]) == [
        n // 3 for n in numbers
    ]
    assert evaluate(spark, [ceil_div(bigint(n), 3) for n in numbers]) == [
        -(-n // 3) for n in numbers
    ]


def test_clamp_preserves_nulls(spark):
    inputs = [lit(value).cast("double") for value in (-1, 5, 11, None)]
    assert evaluate(spark, [clamp(value, 0.0, 10.0) for value in inputs]) == [
        0,
        5,
        10,
        None,
    ]


def test_percent_saved_rounds_ties_away_from_zero(spark):
    cases = {
        (5_677_056, 1_736_704): 69.4,
        (2000, 1999): 0.1,
        (2000, 2001): -0.1,
        (2001, 2000): 0.0,
        (100, 150): -50.0,
        (8 * 10**18, 2 * 10**18): 75.0,
        (0, 5): None,
        (None, None): None,
    }
    actual = evaluate(
        spark, [percent_saved(bigint(before), bigint(after)) for before, after in cases]
    )
    assert actual == list(cases.values())


def test_pretty_size_uses_smallest_unit_that_fits(spark):
    sizes_df = spark.createDataFrame(
        [(size,) for size in FORMATTED_SIZES], "size bigint"
    )
    assert (
        dict(sizes_df.select("size", pretty_size("size")).collect()) == FORMATTED_SIZES
    )


def test_qualified_name_leaves_only_simple_identifiers_unquoted(spark):
    cases = {
        "_a1": "s._a1",
        "select": "s.select",
        "1a": 's."1a"',
        "Ab": 's."Ab"',
        'a"b': 's."a""b"',
        "é": 's."é"',
        "a\n": 's."a\n"',
        "": 's.""',
    }
    actual = evaluate(spark, [qualified_name(lit("s"), lit(name)) for name in cases])
    assert actual == list(cases.values())


def test_is_valid_position_never_returns_null(spark):
    cases = {
        (0, 1): True,
        (-90, 180): True,
        (0, 0): False,
        (91, 0): False,
        (1, None): False,
    }
    df = make_df(
        spark, [make_reading("11:00:00", position=position) for position in cases]
    )
    assert [row[0] for row in df.select(is_valid_position()).collect()] == list(
        cases.values()
    )


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    def make_point(longitude):
        return struct(lit(0.0).alias("latitude"), lit(longitude).alias("longitude"))

    distances = [
        great_circle_km(make_point(179.5), make_point(-179.5)),
        great_circle_km(make_point(0.0), make_point(180.0)),
    ]
    assert evaluate(spark, distances) == pytest.approx([111.195, 20015.087], abs=1e-3)
