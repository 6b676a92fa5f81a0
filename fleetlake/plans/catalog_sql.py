"""DuckDB reference queries for the catalog reports."""

from fleetlake.plans import steps_sql as sql

_CHUNKS_WITH_SIZES = """
    SELECT c.*, count(file_id) AS file_count,
           count(*) FILTER (f.total_bytes < 1048576) AS small_files,
           coalesce(sum(f.total_bytes), 0)::BIGINT AS total_bytes
    FROM chunk_catalog c LEFT JOIN chunk_files f USING (chunk_id) GROUP BY ALL
"""
_COMPACTIONS = """
    SELECT DISTINCT table_name, l.* FROM compaction_log l JOIN chunk_catalog USING (chunk_id)
    WHERE is_compressed AND after_bytes IS NOT NULL
"""
_PERCENT_SAVED = """
    sign(sum(before_bytes - after_bytes))
    * ((10000 * abs(sum(before_bytes - after_bytes)) // nullif(sum(before_bytes), 0) + 5) // 10)
    / 10
"""


def _quote_identifier(name: str) -> str:
    return f"""
        if(regexp_full_match({name}, '[a-z_][a-z0-9_]*'), {name},
           '"' || replace({name}, '"', '""') || '"')
    """


TABLE_SUMMARY = f"""
    SELECT table_name, count(*) AS num_chunks, {sql.format_size("sum(total_bytes)")} AS total_size
    FROM ({_CHUNKS_WITH_SIZES}) JOIN table_catalog USING (table_name)
    WHERE table_name = 'vehicle_telemetry' GROUP BY table_name
"""

CHUNK_DETAIL = """
    SELECT chunk_name, range_start, range_end, is_compressed
    FROM chunk_catalog WHERE table_name = 'vehicle_telemetry'
"""

COMPRESSION_SAVINGS = f"""
    SELECT {sql.format_size("sum(before_bytes)")} AS "before",
           {sql.format_size("sum(after_bytes)")} AS "after",
           {_PERCENT_SAVED} AS pct_saved
    FROM ({_COMPACTIONS}) WHERE table_name = 'vehicle_telemetry'
"""

CHUNK_INVENTORY = f"""
    SELECT chunk_id, table_name,
           {_quote_identifier("chunk_schema")} || '.' || {_quote_identifier("chunk_name")} AS qualified_name,
           range_start, range_end, is_compressed, file_count, total_bytes
    FROM ({_CHUNKS_WITH_SIZES})
"""

STORAGE_HEALTH_REPORT = f"""
    WITH savings AS (
        SELECT table_name, {_PERCENT_SAVED} AS pct_saved FROM ({_COMPACTIONS}) GROUP BY table_name
    )
    SELECT table_name, count(chunk_id) AS num_chunks,
           count(*) FILTER (is_compressed) AS compressed_chunks,
           coalesce(sum(file_count), 0)::BIGINT AS file_count,
           coalesce(sum(small_files), 0)::BIGINT AS small_files,
           coalesce(sum(total_bytes), 0)::BIGINT AS total_bytes,
           pct_saved
    FROM table_catalog
    LEFT JOIN ({_CHUNKS_WITH_SIZES}) USING (table_name)
    LEFT JOIN savings USING (table_name)
    GROUP BY table_name, pct_saved
"""

MAINTENANCE_PLAN = f"""
    SELECT chunk_id, table_name,
           CASE WHEN epoch({sql.AS_OF} - range_end) >= drop_after_seconds THEN 'drop'
                WHEN epoch({sql.AS_OF} - range_end) >= compress_after_seconds AND NOT is_compressed
                    THEN 'compact'
                ELSE 'keep' END AS action,
           total_bytes
    FROM ({_CHUNKS_WITH_SIZES}) LEFT JOIN table_catalog USING (table_name)
"""

REFRESH_POLICY_CHECK = """
    SELECT table_name, start_offset_seconds - end_offset_seconds AS window_seconds,
           CASE WHEN bucket_seconds IS NULL THEN 'no_rollup'
                WHEN bucket_seconds <= 0 THEN 'bad_bucket'
                WHEN window_seconds < 2 * bucket_seconds THEN 'too_small'
                ELSE 'ok' END AS status
    FROM table_catalog
"""

CHUNK_EXCLUSION_REPORT = f"""
    WITH chunks AS (SELECT * FROM ({_CHUNKS_WITH_SIZES}) WHERE table_name = 'vehicle_telemetry')
    SELECT request_id, count(chunk_id) AS chunks_read,
           (SELECT count(*) FROM chunks) - count(chunk_id) AS chunks_skipped,
           coalesce(sum(total_bytes), 0)::BIGINT AS bytes_read
    FROM ({sql.REQUEST_RANGES})
    LEFT JOIN chunks ON lo <= hi AND range_start <= hi AND range_end > lo
    GROUP BY request_id
"""

_LAST_DAY = f"BETWEEN {sql.AS_OF} - INTERVAL 24 HOUR AND {sql.AS_OF}"

ADHOC_SQL_VIEWS = f"""
    WITH hours AS (
        SELECT {sql.HOUR} AS hour_start,
               count(*) FILTER (time {_LAST_DAY}) AS readings,
               count(DISTINCT vehicle_id) FILTER (time {_LAST_DAY}) AS vehicles,
               max(speed_kph) FILTER ({sql.MINUTE} {_LAST_DAY}) AS max_speed
        FROM vehicle_telemetry GROUP BY ALL
    ), sizes AS (
        SELECT range_start AS hour_start, {sql.format_size("sum(total_bytes)")} AS chunk_size
        FROM ({_CHUNKS_WITH_SIZES}) WHERE table_name = 'vehicle_telemetry' GROUP BY range_start
    )
    SELECT * FROM hours LEFT JOIN sizes USING (hour_start) WHERE readings > 0
"""

LIVE_SQL_SESSION = f"""
    SELECT stage::INTEGER AS stage, statement, vehicle_id,
           count(*) AS readings, max(speed_kph) AS max_speed
    FROM vehicle_telemetry, range(1, 5) stages(stage),
         (VALUES ('recent'), ('raw'), ('rollup')) statements(statement)
    WHERE (stage > 1 OR received_at <= {sql.AS_OF} - INTERVAL 15 MINUTE)
      AND (statement <> 'recent' OR time > {sql.AS_OF} - INTERVAL 30 MINUTE)
      AND (statement <> 'raw' OR stage < 4 OR NOT {sql.IS_EXPIRED})
    GROUP BY ALL
"""
