"""DuckDB SQL equivalents of the ingest jobs."""

from fleetlake.plans import steps_sql as sql
from fleetlake.schemas import MEASURES

_TIME_FORMAT = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
_MEASURE_VALUES = ", ".join(
    f"try_cast(doc ->> '{name}' AS DOUBLE) AS {name}" for name in MEASURES
)
_INVALID_MEASURE_TYPE = " OR ".join(
    f"json_type(doc, '{name}') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"
    for name in MEASURES
)
_PARSED = f"""
    SELECT message_id, received_at, payload,
           try_cast(doc ->> 'time' AS TIMESTAMPTZ) AS time,
           try_cast(doc ->> 'vehicle_id' AS BIGINT) AS vehicle_id,
           {_MEASURE_VALUES},
           CASE
               WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
               WHEN time IS NULL OR NOT regexp_full_match(doc ->> 'time', '{_TIME_FORMAT}')
                   THEN 'bad_time'
               WHEN vehicle_id IS NULL OR json_type(doc, 'vehicle_id') NOT IN ('BIGINT', 'UBIGINT')
                   THEN 'bad_vehicle'
               WHEN {_INVALID_MEASURE_TYPE} THEN 'bad_measure'
           END AS reason
    FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS doc FROM telemetry_messages)
"""


def _history_query(hours: int) -> str:
    return f"""
        SELECT load_id, {sql.READING}, {sql.HOUR} AS chunk_start
        FROM ({sql.ACCEPTED_HISTORY})
        WHERE time >= {sql.AS_OF} - INTERVAL {hours} HOUR AND time < {sql.AS_OF}
    """


def _clamp_and_round(
    column: str, decimals: int, low: str = "NULL", high: str = "NULL"
) -> str:
    clamped_decimal = (
        f"greatest(least({column}, {high}), {low})::VARCHAR::DECIMAL(38, 20)"
    )
    rounded = f"round({clamped_decimal}, {decimals})::VARCHAR::DOUBLE"
    return f"CASE WHEN {column} IS NOT NULL THEN {rounded} END AS {column}"


CONFORM_READINGS = """
    SELECT load_id, count(*) AS row_count,
           count(*) - count(time) AS missing_time,
           count(*) - count(vehicle_id) AS missing_vehicle,
           count(*) - count(speed_kph + fuel_pct + engine_temp + latitude + longitude)
               AS incomplete_rows,
           missing_time = 0 AND missing_vehicle = 0 AS accepted
    FROM backfill_readings GROUP BY load_id
"""

NORMALIZE_READINGS = f"""
    SELECT load_id, time, vehicle_id,
           {_clamp_and_round("speed_kph", 1, "0", "120")},
           {_clamp_and_round("fuel_pct", 2, "0")},
           {_clamp_and_round("engine_temp", 1, "70", "120")},
           {_clamp_and_round("latitude", 6)},
           {_clamp_and_round("longitude", 6)}
    FROM backfill_readings
"""

BACKFILL_INGEST = _history_query(192)

STREAM_INGEST = f"""
    SELECT message_id, {sql.READING}, {sql.HOUR} AS chunk_start
    FROM ({_PARSED}) WHERE reason IS NULL
"""

MESSAGE_QUARANTINE = f"""
    SELECT message_id, received_at, reason, payload FROM ({_PARSED}) WHERE reason IS NOT NULL
"""

BACKFILL_THEN_STREAM = f"""
    SELECT chunk_start, vehicle_id, count(load_id) AS backfilled, count(message_id) AS streamed,
           min(time) AS first_time, max(time) AS last_time
    FROM ({_history_query(4)} UNION ALL BY NAME {STREAM_INGEST})
    GROUP BY ALL
"""

TELEMETRY_END_TO_END = f"""
    WITH loaded AS ({BACKFILL_INGEST} UNION ALL BY NAME {STREAM_INGEST}),
    retained AS (SELECT * FROM loaded WHERE NOT {sql.IS_EXPIRED})
    {sql.dashboard_panels("loaded", "retained")}
    UNION ALL
    SELECT 'raw_rows', chunk_start, 'fleet', count(*) FROM retained GROUP BY chunk_start
    UNION ALL
    SELECT 'rollup_readings', chunk_start, 'fleet', count(*) FROM loaded GROUP BY chunk_start
"""
