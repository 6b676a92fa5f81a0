"""Tests for the storage reports, using a small catalog with hand-computed expected results."""

import pytest

from fleetlake.functions.times import HOUR
from fleetlake.plans import catalog
from fleetlake.plans.steps import AS_OF
from fleetlake.schemas import INPUT_SCHEMAS
from tests.rows import at, values, write_export


def chunk(chunk_id, table, start, is_compressed):
    return (
        chunk_id,
        table,
        "store",
        f"c{chunk_id}",
        at(start),
        at(start) + HOUR,
        is_compressed,
    )


CATALOG_ROWS = {
    "table_catalog": [
        ("vehicle_telemetry", 3600, 3630, 604_800, 60, 180, 60),
        ("no files", 3600, None, 2**62, 60, 120, 10),
        ("no chunks", 3600, None, None, None, 60, 600),
    ],
    "chunk_catalog": [
        chunk(1, "vehicle_telemetry", "2025-03-04 11:00:00", True),
        chunk(2, "vehicle_telemetry", "10:00:00", False),
        chunk(3, "vehicle_telemetry", "11:00:00", False),
        chunk(4, "no files", "2020-01-01 00:00:00", False),
        chunk(5, "unlisted", "2020-01-01 00:00:00", False),
    ],
    "chunk_files": [(1, 1, 1_048_576), (2, 2, 1024), (3, 2, None), (4, 99, 7)],
    "compaction_log": [
        (1, 1, AS_OF, 4_194_304, 1_048_576),
        (1, 1, AS_OF, 4_194_304, 1_048_576),
        (2, 1, AS_OF, 999_999, None),
        (3, 2, AS_OF, 999_999, 1),
    ],
    "panel_requests": [
        (1, AS_OF, None, None, None),
        (2, AS_OF, 7, at("10:30:00"), at("11:00:00")),
        (3, AS_OF, None, at("11:00:00"), at("11:00:00")),
        (4, AS_OF, None, at("10:40:00"), at("10:20:00")),
    ],
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    tables = {
        name: [dict(zip(INPUT_SCHEMAS[name].names, row, strict=True)) for row in rows]
        for name, rows in CATALOG_ROWS.items()
    }
    return write_export(tmp_path_factory.mktemp("catalog"), **tables)


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        ("vehicle_telemetry", [(3, "1025 kB")]),
        ("no files", [(1, "0 bytes")]),
        ("no chunks", []),
        ("unlisted", []),
    ],
)
def test_summary_requires_cataloged_table_with_chunks(spark, export, table, expected):
    summary_df = catalog.table_summary(spark, export, table=table)
    assert values(summary_df, "num_chunks", "total_size") == expected


def test_savings_count_successful_rewrites_of_compressed_chunks_once(spark, export):
    assert values(catalog.compression_savings(spark, export)) == [
        ("4096 kB", "1024 kB", 75.0)
    ]
    assert values(catalog.compression_savings(spark, export, table="no files")) == [
        (None,) * 3
    ]


def test_health_report_has_one_row_per_cataloged_table(spark, export):
    assert values(catalog.storage_health_report(spark, export)) == [
        ("no chunks", 0, 0, 0, 0, 0, None),
        ("no files", 1, 0, 0, 0, 0, None),
        ("vehicle_telemetry", 3, 1, 3, 1, 1_049_600, 75.0),
    ]


def test_policy_age_threshold_is_inclusive_and_disabled_when_null(spark, export):
    actions_by_chunk = dict(
        values(catalog.maintenance_plan(spark, export), "chunk_id", "action")
    )
    assert actions_by_chunk == {
        1: "drop",
        2: "compact",
        3: "keep",
        4: "keep",
        5: "keep",
    }


def test_refresh_policy_accepts_two_bucket_window(spark, export):
    assert values(catalog.refresh_policy_check(spark, export)) == [
        ("no chunks", -540, "no_rollup"),
        ("no files", 110, "too_small"),
        ("vehicle_telemetry", 120, "ok"),
    ]


def test_chunk_pruning_treats_chunk_start_as_inclusive_and_end_as_exclusive(
    spark, export
):
    report = values(catalog.chunk_exclusion_report(spark, export))
    assert report == [(1, 1, 2, 0), (2, 2, 1, 1024), (3, 1, 2, 0), (4, 0, 3, 0)]
