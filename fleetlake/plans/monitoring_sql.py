"""DuckDB SQL equivalents of the monitoring jobs that produce exact results."""

from fleetlake.plans import steps_sql as sql

INGEST_THROUGHPUT = """
    SELECT date_trunc('minute', received_at) AS arrival_minute, count(*) AS row_count,
           count(DISTINCT vehicle_id) AS vehicles, count(*) / 60 AS rows_per_second,
           sum(count(*)) OVER (ORDER BY arrival_minute)::BIGINT AS total_rows
    FROM vehicle_telemetry GROUP BY arrival_minute
"""

ARRIVAL_LAG_REPORT = """
    SELECT arrival_hour, count(*) AS readings,
           count(*) FILTER (seconds > 600) AS late_readings,
           count(*) FILTER (seconds < 0) AS early_readings,
           list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS p50_lag,
           list(seconds ORDER BY seconds)[(count(*) * 99 + 99) // 100] AS p99_lag,
           max(seconds) AS max_lag
    FROM (
        SELECT date_trunc('hour', received_at) AS arrival_hour,
               (epoch_us(received_at) - epoch_us(time)) / 1e6 AS seconds
        FROM vehicle_telemetry
    )
    GROUP BY arrival_hour
"""

CHATTY_VEHICLES_APPROX = """
    SELECT received_at::DATE AS day, vehicle_id, count(*) AS readings,
           sum(count(*)) OVER (PARTITION BY day)::BIGINT AS day_readings
    FROM vehicle_telemetry GROUP BY day, vehicle_id
    QUALIFY readings * 100 >= day_readings * 2
"""

SENSOR_QUALITY_PROFILE = f"""
    SELECT vehicle_id, time::DATE AS day, count(*) AS readings,
           count(*) - count(DISTINCT time) AS repeats,
           count(*) - count(speed_kph) AS null_speed,
           count(*) - count(fuel_pct) AS null_fuel,
           count(*) - count(engine_temp) AS null_temp,
           count(*) FILTER (speed_kph NOT BETWEEN 0 AND 120 OR fuel_pct NOT BETWEEN 0 AND 100
                            OR engine_temp NOT BETWEEN 70 AND 120) AS out_of_range,
           count(*) - count(*) FILTER ({sql.VALID_POSITION}) AS bad_position
    FROM vehicle_telemetry GROUP BY ALL
"""

REPORTING_GAPS = """
    SELECT vehicle_id, lag(time) OVER (PARTITION BY vehicle_id ORDER BY time) AS gap_start,
           time AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM vehicle_telemetry QUALIFY gap_seconds > 60
"""

_TEMPERATURES = """
    SELECT vehicle_id, time, max(engine_temp) AS engine_temp
    FROM vehicle_telemetry WHERE engine_temp IS NOT NULL GROUP BY ALL
"""

STUCK_SENSOR_RUNS = f"""
    SELECT vehicle_id, min(time) AS start_time, max(time) AS end_time, engine_temp,
           count(*) AS points
    FROM ({sql.numbered_runs(_TEMPERATURES, 60, same="engine_temp")})
    GROUP BY vehicle_id, run, engine_temp
    HAVING end_time - start_time >= INTERVAL 120 SECOND
"""
