"""Shared DuckDB SQL fragments. All assume the UTC time zone."""

AS_OF = "TIMESTAMPTZ '2025-03-11 12:00:30+00'"
HOUR = "date_trunc('hour', time)"
MINUTE = "date_trunc('minute', time)"
READING = "time, vehicle_id, speed_kph, fuel_pct, engine_temp, latitude, longitude"
TIEBREAK_ORDER = (
    "fuel_pct NULLS LAST, speed_kph NULLS LAST, engine_temp NULLS LAST,"
    " latitude NULLS LAST, longitude NULLS LAST"
)
IN_LAST_HOUR = f"{MINUTE} BETWEEN {AS_OF} - INTERVAL 1 HOUR AND {AS_OF}"
IS_AGED = f"{HOUR} + INTERVAL 1 HOUR <= {AS_OF} - INTERVAL 1 HOUR"
IS_EXPIRED = f"{HOUR} + INTERVAL 1 HOUR <= {AS_OF} - INTERVAL 7 DAY"
VALID_POSITION = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    " AND NOT (latitude = 0 AND longitude = 0)"
)
REQUEST_RANGES = """
    SELECT request_id, vehicle_id, coalesce(range_to, requested_at) AS hi,
           coalesce(range_from, hi - INTERVAL 1 HOUR) AS lo
    FROM panel_requests
"""
ACCEPTED_HISTORY = """
    SELECT * FROM backfill_readings
    WHERE load_id NOT IN (
        SELECT load_id FROM backfill_readings WHERE time IS NULL OR vehicle_id IS NULL
    )
"""
ROLLUP_AGGREGATES = """
    avg(speed_kph) AS avg_speed, max(speed_kph) AS max_speed, avg(engine_temp) AS avg_engine_temp,
    min(fuel_pct) AS min_fuel_pct, count(*) AS reading_count
"""


def minute_rollup(predicate: str = "true", source: str = "vehicle_telemetry") -> str:
    """Build the minute rollup query over the rows of ``source`` that match ``predicate``."""
    return f"""
        SELECT {MINUTE} AS bucket, vehicle_id, {ROLLUP_AGGREGATES}
        FROM {source} WHERE {predicate} GROUP BY ALL
    """


def format_size(size: str) -> str:
    """Build an expression that formats the byte count ``size`` as human-readable text."""
    branches = "".join(f"""
        WHEN ({size} + {1024**power // 2}) // {1024**power} < 10240 OR '{unit}' = 'PB'
        THEN (({size} + {1024**power // 2}) // {1024**power}) || ' {unit}'
        """ for power, unit in enumerate(("bytes", "kB", "MB", "GB", "TB", "PB")))
    return f"CASE {branches} END"


def dashboard_panels(rollup_source: str, raw_source: str) -> str:
    """Build the long-format dashboard query from the sources of the rollup and the raw table."""
    return f"""
        SELECT 'speed' AS panel, bucket AS time, vehicle_id::VARCHAR AS metric, avg_speed AS value
        FROM ({minute_rollup(IN_LAST_HOUR, rollup_source)})
        UNION ALL
        SELECT 'engine_temp', bucket, 'fleet', max(avg_engine_temp)
        FROM ({minute_rollup(IN_LAST_HOUR, rollup_source)}) GROUP BY bucket
        UNION ALL
        SELECT 'recent_count', {AS_OF}, 'fleet', count(*)
        FROM {raw_source} WHERE time > {AS_OF} - INTERVAL 5 MINUTE
        UNION ALL
        SELECT 'low_fuel', time, vehicle_id::VARCHAR, fuel_pct
        FROM {raw_source} WHERE fuel_pct < 15
        QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY time DESC, fuel_pct) = 1
    """


def numbered_runs(points_query: str, gap_seconds: int, same: str = "true") -> str:
    """Sessionize points per vehicle, starting a new ``run`` after a gap or a change in ``same``."""
    return f"""
        SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY vehicle_id ORDER BY time) AS run
        FROM (
            SELECT *, time - lag(time) OVER w > INTERVAL {gap_seconds} SECOND
                      OR ({same}) <> lag({same}) OVER w AS starts_run
            FROM ({points_query}) WINDOW w AS (PARTITION BY vehicle_id ORDER BY time)
        )
    """
