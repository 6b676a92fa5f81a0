"""DuckDB reference queries for the table jobs."""

from fleetlake.plans import steps_sql as sql

CHUNKED_WRITE = f"""
    SELECT {sql.HOUR} AS range_start, {sql.HOUR} + INTERVAL 1 HOUR AS range_end,
           count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicles,
           min(time) AS first_time, max(time) AS last_time
    FROM vehicle_telemetry GROUP BY ALL
"""

TIME_RANGE_SCAN = f"""
    SELECT {sql.READING} FROM vehicle_telemetry WHERE time > {sql.AS_OF} - INTERVAL 30 MINUTE
"""

TELEMETRY_SCAN = f"""
    SELECT {sql.READING}, {sql.HOUR} AS chunk_start,
           max(received_at) OVER (PARTITION BY {sql.HOUR}) < TIMESTAMPTZ '2025-03-11 11:30:00+00'
               AS is_compressed
    FROM vehicle_telemetry
"""

COMPACT_AGED = f"""
    SELECT {sql.READING}, {sql.HOUR} AS chunk_start, {sql.IS_AGED} AS is_compressed
    FROM vehicle_telemetry
"""

RETENTION_DROP = f"""
    SELECT {sql.READING}, {sql.HOUR} AS chunk_start
    FROM vehicle_telemetry WHERE NOT {sql.IS_EXPIRED}
"""

MAINTENANCE_CYCLE = f"""
    WITH readings AS (
        SELECT vehicle_id, {sql.HOUR} AS chunk_start, {sql.MINUTE} AS bucket,
               CASE WHEN {sql.IS_EXPIRED} THEN 'dropped'
                    WHEN {sql.IS_AGED} THEN 'compressed'
                    ELSE 'fresh' END AS state,
               received_at <= {sql.AS_OF} - INTERVAL 15 MINUTE
               OR bucket BETWEEN {sql.AS_OF} - INTERVAL 10 MINUTE
                             AND {sql.AS_OF} - INTERVAL 2 MINUTE AS summarised
        FROM vehicle_telemetry
    )
    SELECT chunk_start, state, count(*) FILTER (state <> 'dropped') AS raw_rows,
           count(DISTINCT (bucket, vehicle_id)) FILTER (summarised) AS rollup_rows,
           count(*) FILTER (summarised) AS rollup_readings
    FROM readings GROUP BY chunk_start, state
"""

RECHUNK_TABLE = f"""
    SELECT {sql.HOUR} AS chunk_start, date_trunc('day', time) AS old_chunk_start,
           count(*) AS row_count,
           date_trunc('day', time) + INTERVAL 25 HOUR <= {sql.AS_OF} AS compressible_before,
           {sql.IS_AGED} AS compressible_after
    FROM vehicle_telemetry GROUP BY ALL
"""

COLD_TIER_ARCHIVE = f"""
    SELECT {sql.HOUR} AS chunk_start, vehicle_id,
           if({sql.HOUR} + INTERVAL 1 HOUR <= {sql.AS_OF} - INTERVAL 3 DAY, 'cold', 'hot') AS tier,
           count(*) AS reading_count, avg(speed_kph) AS avg_speed
    FROM vehicle_telemetry GROUP BY ALL
"""

READINGS_UPSERT = f"""
    SELECT {sql.READING}, received_at FROM vehicle_telemetry
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, time ORDER BY received_at DESC, {sql.TIEBREAK_ORDER}
    ) = 1
"""

CHUNK_WIDTH_REVIEW = f"""
    WITH widths(width_hours) AS (VALUES (1), (4), (12), (24)),
    placed AS (
        SELECT width_hours,
               time_bucket(to_hours(width_hours), time) + to_hours(width_hours) AS chunk_end,
               count(*) AS n, count(*) FILTER (time < {sql.AS_OF} - INTERVAL 7 DAY) AS old_rows
        FROM (SELECT time, unnest([1, 4, 12, 24]) AS width_hours FROM vehicle_telemetry)
        GROUP BY ALL
    )
    SELECT width_hours, count(n) AS chunks, coalesce(max(n), 0) AS largest_chunk_rows,
           count(*) FILTER (chunk_end <= {sql.AS_OF} - INTERVAL 1 HOUR) AS compressible_chunks,
           sum(if(chunk_end <= {sql.AS_OF} - INTERVAL 1 HOUR, n, 0))::BIGINT AS compressible_rows,
           sum(if(chunk_end > {sql.AS_OF} - INTERVAL 7 DAY, old_rows, 0))::BIGINT AS overdue_rows
    FROM widths LEFT JOIN placed USING (width_hours) GROUP BY width_hours
"""

SCHEDULED_SPACE_RECLAIM_ROWS = f"""
    WITH present AS (
        SELECT run_at, {sql.HOUR} AS chunk_start, chunk_start + INTERVAL 1 HOUR AS chunk_end,
               days > -1 AND received_at <= run_at - INTERVAL 1 DAY AS was_there
        FROM vehicle_telemetry,
             (SELECT days, {sql.AS_OF} + to_days(days::INTEGER) AS run_at FROM range(-1, 2) t(days))
        WHERE received_at <= run_at AND NOT (was_there AND chunk_end <= run_at - INTERVAL 8 DAY)
    )
    SELECT run_at, chunk_start,
           CASE WHEN chunk_end <= run_at - INTERVAL 7 DAY THEN 'dropped'
                WHEN chunk_end > run_at - INTERVAL 1 HOUR THEN 'kept'
                WHEN bool_and(was_there) AND chunk_end <= run_at - INTERVAL 25 HOUR THEN 'kept'
                ELSE 'compacted' END AS action,
           count(*) AS rows_before, if(action = 'dropped', 0, count(*)) AS rows_on_disk
    FROM present GROUP BY run_at, chunk_start, chunk_end
"""
