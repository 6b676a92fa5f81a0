"""DuckDB SQL equivalents of the rollup jobs."""

from fleetlake.plans import steps_sql as sql

ROLLUP_1MIN = sql.minute_rollup()

ROLLUP_AT_WIDTH = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket, vehicle_id, {sql.ROLLUP_AGGREGATES}
    FROM vehicle_telemetry GROUP BY ALL
"""

ROLLUP_COARSER_LEVELS = f"""
    SELECT width_minutes, time_bucket(to_minutes(width_minutes), time) AS bucket, vehicle_id,
           {sql.ROLLUP_AGGREGATES}
    FROM (SELECT *, unnest([5, 60, 1440]) AS width_minutes FROM vehicle_telemetry)
    GROUP BY ALL
"""

ROLLUP_REFRESH = sql.minute_rollup("""
    received_at < TIMESTAMPTZ '2025-03-06 00:00:30+00'
    OR time >= TIMESTAMPTZ '2025-03-05 23:59:00+00' AND time < TIMESTAMPTZ '2025-03-10 08:40:00+00'
""")

ROLLUP_LATE_DATA = sql.minute_rollup(f"""
    {sql.MINUTE} <= {sql.AS_OF} - INTERVAL 150 SECOND
    AND received_at <= least({sql.MINUTE} + INTERVAL 570 SECOND, {sql.AS_OF})
""")

ROLLUP_REFRESH_POLICY = f"""
    SELECT * FROM ({ROLLUP_LATE_DATA}) WHERE bucket >= {sql.AS_OF} - INTERVAL 12 MINUTE
"""

_STALE_ROLLUP_FILTER = (
    "received_at <= time + INTERVAL 10 MINUTE AND time < '2025-03-11 11:59:00+00'"
)

ROLLUP_RECONCILE = f"""
    SELECT bucket, vehicle_id,
           CASE WHEN stored.reading_count IS NULL THEN 'missing'
                WHEN raw.reading_count IS NULL THEN 'rollup_only'
                WHEN raw.reading_count = stored.reading_count THEN 'match'
                ELSE 'stale' END AS status,
           raw.reading_count AS raw_count, stored.reading_count AS rollup_count
    FROM ({sql.minute_rollup(f"NOT {sql.IS_EXPIRED}")}) AS raw
    FULL JOIN ({sql.minute_rollup(_STALE_ROLLUP_FILTER)}) AS stored USING (bucket, vehicle_id)
"""

ROLLUP_AFTER_RETENTION = f"""
    SELECT {sql.MINUTE} AS bucket, vehicle_id, {sql.ROLLUP_AGGREGATES},
           NOT {sql.IS_EXPIRED} AS raw_available
    FROM vehicle_telemetry GROUP BY ALL
"""

BACKFILL_ROLLUP_REPAIR = f"""
    SELECT {sql.MINUTE} AS bucket, vehicle_id, {sql.ROLLUP_AGGREGATES}, count(load_id) > 0 AS repaired
    FROM (SELECT * FROM vehicle_telemetry UNION ALL BY NAME {sql.ACCEPTED_HISTORY})
    GROUP BY ALL
"""

# Refreshes run at 30 seconds past each minute and are numbered by epoch minute.
REFRESH_WINDOW_REVIEW = f"""
    WITH offsets(minutes) AS (VALUES (3), (10), (60), (1440)),
    runs AS (
        SELECT unnest([3, 10, 60, 1440]) AS minutes,
               (epoch({sql.MINUTE}) / 60)::BIGINT AS bucket,
               greatest(bucket + 2, ceil((epoch_us(received_at) - 30e6) / 60e6)::BIGINT)
                   AS first_run,
               floor(epoch({sql.AS_OF}) / 60)::BIGINT AS last_run
        FROM vehicle_telemetry
    ), reads AS (
        SELECT minutes, greatest(least(bucket + minutes - 1, last_run) - first_run + 1, 0) AS times
        FROM runs WHERE first_run <= last_run
    )
    SELECT minutes AS start_offset_minutes, count(times) AS readings,
           count(*) FILTER (times = 0) AS missed_readings,
           coalesce(sum(times), 0)::BIGINT AS rows_read
    FROM offsets LEFT JOIN reads USING (minutes) GROUP BY minutes
"""

_CLOCK_SKEWED_POINTS = """
    SELECT vehicle_id, time, epoch_us(min(received_at)) - epoch_us(time) AS lag_micros
    FROM vehicle_telemetry GROUP BY vehicle_id, time
    HAVING lag_micros < -60000000 OR time < TIMESTAMPTZ '2000-01-01 00:00:00+00'
"""
CLOCK_SKEW_REPAIR = f"""
    WITH shifts AS (
        SELECT vehicle_id, time, min(lag_micros) OVER (PARTITION BY vehicle_id, run) AS shift
        FROM ({sql.numbered_runs(_CLOCK_SKEWED_POINTS, 60)})
    )
    SELECT date_trunc('minute', time + to_microseconds(coalesce(shift, 0))) AS bucket, vehicle_id,
           {sql.ROLLUP_AGGREGATES}, count(shift) AS moved_readings
    FROM vehicle_telemetry LEFT JOIN shifts USING (vehicle_id, time) GROUP BY ALL
"""
