"""DuckDB reference queries for the dashboard jobs."""

from fleetlake.plans import steps_sql as sql

_LAST_HOUR = sql.minute_rollup(sql.IN_LAST_HOUR)

SPEED_SERIES = f"""
    SELECT bucket AS time, vehicle_id::VARCHAR AS metric, avg_speed FROM ({_LAST_HOUR})
"""

FLEET_MAX_ENGINE_TEMP = f"""
    SELECT bucket AS time, max(avg_engine_temp) AS max_engine_temp FROM ({_LAST_HOUR}) GROUP BY ALL
"""

READINGS_LAST_5M = f"""
    SELECT count(*) FILTER (time > {sql.AS_OF} - INTERVAL 5 MINUTE) AS count FROM vehicle_telemetry
"""

LOW_FUEL_ALERT = """
    SELECT vehicle_id, time, fuel_pct FROM vehicle_telemetry WHERE fuel_pct < 15
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY time DESC, fuel_pct) = 1
"""

AVG_SPEED_LAST_HOUR_RAW = f"""
    SELECT bucket, vehicle_id, avg_speed
    FROM ({sql.minute_rollup(f"time > {sql.AS_OF} - INTERVAL 1 HOUR")})
"""

AVG_SPEED_LAST_HOUR_ROLLUP = f"""
    SELECT bucket, vehicle_id, avg_speed
    FROM ({sql.minute_rollup()}) WHERE bucket > {sql.AS_OF} - INTERVAL 1 HOUR
"""

LATEST_READINGS = f"""
    SELECT vehicle_id,
           row_number() OVER (PARTITION BY vehicle_id ORDER BY time DESC, {sql.TIEBREAK_ORDER})::INTEGER
               AS recency,
           time, speed_kph, fuel_pct, engine_temp, latitude, longitude
    FROM vehicle_telemetry QUALIFY recency <= 10
"""

FLEET_STATUS_NOW = f"""
    SELECT vehicle_id, last_seen, last_seen <= {sql.AS_OF} - INTERVAL 5 MINUTE AS silent,
           level AS fuel_pct, fuel_time, coalesce(level < 15, false) AS low_now
    FROM (
        SELECT vehicle_id, max(time) AS last_seen,
               first(fuel_pct ORDER BY time DESC, fuel_pct) FILTER (fuel_pct BETWEEN 0 AND 100)
                   AS level,
               max(time) FILTER (fuel_pct BETWEEN 0 AND 100) AS fuel_time
        FROM vehicle_telemetry WHERE time <= {sql.AS_OF} GROUP BY vehicle_id
    )
"""

SPEED_SERIES_GAPFILL = f"""
    WITH known AS (
        SELECT vehicle_id, bucket, avg_speed AS speed FROM ({_LAST_HOUR}) WHERE speed IS NOT NULL
    ), grid AS (
        SELECT vehicle_id,
               date_trunc('minute', {sql.AS_OF}) - to_minutes(unnest(range(60))) AS bucket
        FROM (SELECT DISTINCT vehicle_id FROM known)
    )
    SELECT g.vehicle_id, g.bucket,
           a.speed + if(
               a.bucket = g.bucket, 0,
               (b.speed - a.speed) * epoch(g.bucket - a.bucket) / epoch(b.bucket - a.bucket)
           ) AS avg_speed,
           CASE WHEN a.bucket = g.bucket THEN 'observed'
                WHEN a.bucket < b.bucket THEN 'interpolated'
                ELSE 'none' END AS source
    FROM grid g
    ASOF LEFT JOIN known a ON a.vehicle_id = g.vehicle_id AND a.bucket <= g.bucket
    ASOF LEFT JOIN known b ON b.vehicle_id = g.vehicle_id AND b.bucket >= g.bucket
"""

SPEED_CHART_DOWNSAMPLE = """
    SELECT vehicle_id, time_bucket(INTERVAL 15 MINUTE, time) AS slot_start,
           min(time) AS first_time, first(speed_kph ORDER BY time, speed_kph DESC) AS first_speed,
           max(time) AS last_time, last(speed_kph ORDER BY time, speed_kph) AS last_speed,
           first(time ORDER BY speed_kph, time) AS min_speed_time, min(speed_kph) AS min_speed,
           first(time ORDER BY speed_kph DESC, time) AS max_speed_time, max(speed_kph) AS max_speed
    FROM vehicle_telemetry WHERE speed_kph BETWEEN 0 AND 120 GROUP BY ALL
"""

ENGINE_TEMP_MOVING_STATS = f"""
    SELECT vehicle_id, bucket,
           avg(engine_temp) OVER (PARTITION BY vehicle_id, bucket) AS avg_engine_temp,
           avg(engine_temp) OVER quarter_hour AS moving_avg,
           max(engine_temp) OVER quarter_hour AS moving_max,
           count(*) OVER quarter_hour AS window_readings
    FROM (SELECT *, {sql.MINUTE} AS bucket FROM vehicle_telemetry)
    WHERE engine_temp BETWEEN 70 AND 120
    WINDOW quarter_hour AS (
        PARTITION BY vehicle_id ORDER BY bucket RANGE INTERVAL 14 MINUTE PRECEDING
    )
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, bucket) = 1
"""

HOTTEST_VEHICLES_PER_HOUR = f"""
    SELECT hour_start,
           row_number() OVER (PARTITION BY hour_start ORDER BY peak_temp DESC, vehicle_id)::INTEGER
               AS place,
           vehicle_id, peak_temp, peak_time
    FROM (
        SELECT {sql.HOUR} AS hour_start, vehicle_id, max(engine_temp) AS peak_temp,
               first(time ORDER BY engine_temp DESC, time) AS peak_time
        FROM vehicle_telemetry WHERE engine_temp BETWEEN 70 AND 120 GROUP BY ALL
    )
    QUALIFY place <= 5
"""

PANEL_REQUEST_ANSWERS = f"""
    WITH asked AS ({sql.REQUEST_RANGES}), minutes AS ({sql.minute_rollup()}),
    covered AS (
        SELECT request_id, m.* FROM asked a JOIN minutes m
            ON a.vehicle_id = m.vehicle_id AND bucket BETWEEN lo AND hi
        UNION ALL
        SELECT request_id, m.* FROM asked a JOIN minutes m
            ON a.vehicle_id IS NULL AND bucket BETWEEN lo AND hi
    )
    SELECT request_id, count(bucket) AS points, coalesce(sum(reading_count), 0)::BIGINT AS readings,
           max(max_speed) AS max_speed, min(min_fuel_pct) AS min_fuel_pct,
           max(avg_engine_temp) AS max_engine_temp
    FROM asked LEFT JOIN covered USING (request_id) GROUP BY request_id
"""

READING_AT_REQUEST_TIME = f"""
    SELECT request_id, r.vehicle_id, time, speed_kph, fuel_pct, engine_temp, latitude, longitude
    FROM panel_requests r LEFT JOIN vehicle_telemetry t
        ON t.vehicle_id = r.vehicle_id AND time <= requested_at AND received_at <= requested_at
    WHERE r.vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY time DESC, {sql.TIEBREAK_ORDER}) = 1
"""
