import json

import pytest
from pyspark.sql.functions import lit
from fleetlake.functions.times import MINUTE
from fleetlake.operators.compaction import compact_chunks
from fleetlake.operators.conform import enforce_schema, normalize
from fleetlake.plans.steps import AS_OF
from fleetlake.schemas import MEASURES, SchemaError
from fleetlake.sources.exports import read_history
from fleetlake.storage import transaction
from tests.rows import at, make_df, make_reading, values

HISTORY = [
    make_reading("08:00:00", load_id=1),
    make_reading("10:00:00", load_id=1),
    make_reading("10:00:00", load_id=1),
    make_reading("11:00:00", load_id=1),
    make_reading("10:30:00", load_id=2),
    make_reading("2020-01-01 00:00:00", vehicle=None, load_id=2),
]


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    df = make_df(spark, []).drop("fuel_pct").withColumn("time", lit("noon"))
    with pytest.raises(
        SchemaError, match="time should be timestamp but is string; fuel_pct"
    ):
        enforce_schema(df)


def test_read_history_rejects_files_with_missing_column(spark, tmp_path):
    df = make_df(spark, HISTORY, "backfill_readings").drop("latitude")
    df.write.parquet(str(tmp_path / "backfill_readings.parquet"))
    with pytest.raises(SchemaError, match="latitude"):
        read_history(spark, str(tmp_path))


def test_normalize_clamps_then_rounds_and_is_idempotent(spark):
    raw_rows = [
        make_reading("10:00:00", 1, 0.25, 2.675, 69.0, (-1.0000005, 181.0)),
        make_reading("10:00:00", 1, 255.0, 127.499, None),
    ]
    normalized_df = normalize(make_df(spark, raw_rows))
    expected = [(0.3, 2.68, 70.0, -1.000001, 181.0), (120.0, 127.5, None, None, None)]
    assert (
        values(normalized_df, *MEASURES)
        == values(normalize(normalized_df), *MEASURES)
        == expected
    )
