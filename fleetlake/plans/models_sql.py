"""DuckDB SQL equivalents of the models that have a closed-form solution."""

from fleetlake.plans import steps_sql as sql

# Quadratic regression by orthogonalization: fit on speed, then on the residual of squared speed.
FUEL_BURN_MODEL = f"""
    WITH minutes AS (
        {sql.minute_rollup("speed_kph BETWEEN 0 AND 120 AND fuel_pct BETWEEN 0 AND 100")}
    ), examples AS (
        SELECT m.vehicle_id, m.avg_speed AS s, p.min_fuel_pct - m.min_fuel_pct AS burn
        FROM minutes m JOIN minutes p
            ON p.vehicle_id = m.vehicle_id AND p.bucket + INTERVAL 1 MINUTE = m.bucket
        WHERE burn BETWEEN 0 AND 1
    ), orthogonal AS (
        SELECT vehicle_id, burn, s - avg(s) OVER () AS u,
               s * s - avg(s * s) OVER () - regr_slope(s * s, s) OVER () * u AS v
        FROM examples
    ), fitted AS (
        SELECT vehicle_id, burn, avg(burn) OVER () + regr_slope(burn, u) OVER () * u
               + regr_slope(burn, v) OVER () * v AS expected
        FROM orthogonal
    )
    SELECT vehicle_id, count(*) AS minutes, sum(burn) AS actual_burn, sum(expected) AS expected_burn
    FROM fitted GROUP BY vehicle_id
"""

FUEL_RUNOUT_FORECAST = f"""
    WITH levels AS (
        SELECT vehicle_id, time, min(fuel_pct) AS level,
               level - lag(level) OVER (PARTITION BY vehicle_id ORDER BY time) >= 5 AS refuelled
        FROM vehicle_telemetry
        WHERE fuel_pct BETWEEN 0 AND 100
          AND time > {sql.AS_OF} - INTERVAL 1 HOUR AND time <= {sql.AS_OF}
        GROUP BY vehicle_id, time
    ), remaining AS (
        SELECT *, epoch(time - max(time) OVER (PARTITION BY vehicle_id)) / 3600 AS hours FROM levels
        QUALIFY coalesce(time >= max(time) FILTER (refuelled) OVER (PARTITION BY vehicle_id), true)
    )
    SELECT vehicle_id, count(*) AS points, arg_max(level, time) AS fuel_pct,
           -regr_slope(level, hours) AS burn_per_hour,
           CASE WHEN burn_per_hour > 0.01 THEN greatest((fuel_pct - 15) / burn_per_hour, 0) END
               AS hours_to_low,
           CASE WHEN burn_per_hour > 0.01 THEN fuel_pct / burn_per_hour END AS hours_to_empty
    FROM remaining GROUP BY vehicle_id HAVING count(DISTINCT level) >= 3
"""

SENSOR_ANOMALY_SCORES = f"""
    WITH standardised AS (
        SELECT vehicle_id, bucket, avg_speed, avg_engine_temp,
               (avg_speed - avg(avg_speed) OVER ()) / nullif(stddev_pop(avg_speed) OVER (), 0) AS a,
               (avg_engine_temp - avg(avg_engine_temp) OVER ())
                   / nullif(stddev_pop(avg_engine_temp) OVER (), 0) AS b,
               corr(avg_speed, avg_engine_temp) OVER () AS r
        FROM ({sql.minute_rollup()}) WHERE avg_speed IS NOT NULL AND avg_engine_temp IS NOT NULL
    )
    SELECT vehicle_id, bucket, avg_speed, avg_engine_temp,
           CASE WHEN 1 - r * r > 1e-12 THEN (a * a - 2 * r * a * b + b * b) / (1 - r * r) END
               AS score,
           coalesce(score > 13.8, false) AS is_anomaly
    FROM standardised
"""
