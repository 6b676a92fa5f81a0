"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from fleetlake.plans import steps_sql as sql

_NOT_FUTURE = "time <= received_at + INTERVAL 1 MINUTE"


def _latest_non_null(column: str, *required_columns: str) -> str:
    required_columns = required_columns or (column,)
    all_non_null = " AND ".join(f"t.{name} IS NOT NULL" for name in required_columns)
    tiebreak = ", ".join(f"t.{name}" for name in required_columns)
    return f"first(t.{column} ORDER BY time DESC, {tiebreak}) FILTER ({all_non_null}) AS {column}"


STREAM_PANELS = sql.dashboard_panels("vehicle_telemetry", "vehicle_telemetry")

STREAM_VEHICLE_STATE = f"""
    SELECT vehicle_id, max(time) AS last_seen, count(*) AS readings,
           {_latest_non_null("speed_kph")}, {_latest_non_null("fuel_pct")}, {_latest_non_null("engine_temp")},
           {_latest_non_null("latitude", "latitude", "longitude")},
           {_latest_non_null("longitude", "latitude", "longitude")}
    FROM vehicle_telemetry t GROUP BY vehicle_id
"""

STREAM_SLIDING_COUNTS = f"""
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS reading_count
    FROM (SELECT {sql.MINUTE} - to_minutes(unnest(range(5))) AS window_start FROM vehicle_telemetry)
    GROUP BY window_start
"""

STREAM_ACTIVITY_SESSIONS = f"""
    SELECT vehicle_id, min(time) AS start_time, max(time) AS end_time, count(*) AS reading_count,
           max(speed_kph) AS max_speed, min(fuel_pct) AS min_fuel_pct
    FROM ({sql.numbered_runs("SELECT * FROM vehicle_telemetry", 300)})
    GROUP BY vehicle_id, run
"""

STREAM_ROLLUP = sql.minute_rollup()

STREAM_ROLLUP_WATERMARK = f"""
    WITH usable AS (
        SELECT *, received_at::DATE AS batch FROM vehicle_telemetry WHERE {_NOT_FUTURE}
    ), batches AS (
        SELECT batch, max(max(time)) OVER (
                   ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) - INTERVAL 10 MINUTE AS watermark
        FROM usable GROUP BY batch
    ), kept AS (
        SELECT * FROM usable JOIN batches USING (batch)
        WHERE watermark IS NULL OR {sql.MINUTE} + INTERVAL 1 MINUTE > watermark
    )
    {sql.minute_rollup(source="kept")}
"""

STREAM_LOW_FUEL_CROSSINGS = f"""
    WITH accepted AS (
        SELECT vehicle_id, time, fuel_pct FROM vehicle_telemetry
        WHERE fuel_pct BETWEEN 0 AND 100 AND {_NOT_FUTURE}
        QUALIFY coalesce(time > max(time) OVER (
            PARTITION BY vehicle_id ORDER BY received_at, time, fuel_pct
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), true)
    ), crossings AS (
        SELECT * FROM accepted
        QUALIFY (fuel_pct < 15)
            <> lag(fuel_pct < 15, 1, false) OVER (PARTITION BY vehicle_id ORDER BY time)
    )
    SELECT vehicle_id, time AS opened_at, fuel_pct,
           lead(time) OVER (PARTITION BY vehicle_id ORDER BY time) AS closed_at
    FROM crossings QUALIFY fuel_pct < 15
"""
