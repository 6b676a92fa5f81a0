"""DuckDB reference queries for the vehicle analytics jobs that have exact results."""

from fleetlake.plans import steps_sql as sql

_TEMPERATURES = """
    SELECT vehicle_id, time, max(engine_temp) AS celsius
    FROM vehicle_telemetry WHERE engine_temp BETWEEN 70 AND 120 GROUP BY ALL
"""
_POSITIONS = f"""
    SELECT vehicle_id, time, latitude, longitude,
           floor(latitude * 100)::INTEGER AS y, floor(longitude * 100)::INTEGER AS x
    FROM vehicle_telemetry WHERE {sql.VALID_POSITION}
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, time ORDER BY latitude, longitude) = 1
"""

OVERHEAT_EPISODES = f"""
    SELECT vehicle_id, min(time) AS start_time, max(time) AS end_time, count(*) AS points,
           max(celsius) AS peak_temp
    FROM ({sql.numbered_runs(_TEMPERATURES, 60, same="celsius > 105")})
    WHERE celsius > 105 GROUP BY vehicle_id, run
"""

FUEL_LEVEL_JUMPS = """
    SELECT vehicle_id, time, lag(time) OVER w AS previous_time,
           lag(min(fuel_pct)) OVER w AS fuel_before, min(fuel_pct) AS fuel_after,
           CASE WHEN fuel_after - fuel_before >= 5 THEN 'refuel'
                WHEN fuel_after - fuel_before <= -5 THEN 'loss' END AS kind
    FROM vehicle_telemetry WHERE fuel_pct BETWEEN 0 AND 100
    GROUP BY vehicle_id, time
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY time)
    QUALIFY kind IS NOT NULL
"""

TRIP_SUMMARY = f"""
    WITH legs AS (
        SELECT *, epoch(time - lag(time) OVER w) / 3600 AS hours,
               pow(sin(radians(latitude - lag(latitude) OVER w) / 2), 2)
               + cos(radians(latitude)) * cos(radians(lag(latitude) OVER w))
                 * pow(sin(radians(longitude - lag(longitude) OVER w) / 2), 2) AS haversine,
               2 * 6371 * asin(sqrt(least(haversine, 1))) AS km
        FROM ({sql.numbered_runs(_POSITIONS, 300)})
        WINDOW w AS (PARTITION BY vehicle_id, run ORDER BY time)
    )
    SELECT vehicle_id, min(time) AS start_time, max(time) AS end_time,
           arg_min(latitude, time) AS start_latitude, arg_min(longitude, time) AS start_longitude,
           arg_max(latitude, time) AS end_latitude, arg_max(longitude, time) AS end_longitude,
           count(*) AS points, coalesce(sum(km) FILTER (km / hours <= 250), 0) AS distance_km
    FROM legs GROUP BY vehicle_id, run
"""

VEHICLE_DAILY_USAGE = """
    WITH points AS (
        SELECT vehicle_id, time, max(speed_kph) AS speed,
               epoch(lead(time) OVER (PARTITION BY vehicle_id ORDER BY time) - time) AS to_next,
               if(to_next <= 60, to_next, 0) AS held
        FROM vehicle_telemetry WHERE speed_kph BETWEEN 0 AND 120 GROUP BY vehicle_id, time
    )
    SELECT vehicle_id, time::DATE AS day,
           sum(if(speed > 0, held, 0)) AS moving_seconds,
           sum(if(speed = 0, held, 0)) AS idle_seconds,
           sum(if(speed > 100, held, 0)) AS speeding_seconds,
           sum(speed * held / 3600) AS distance_km
    FROM points GROUP BY ALL
"""

TRAFFIC_GRID = f"""
    SELECT cell_y, cell_x, hour_of_day, sum(n)::BIGINT AS readings, count(*) AS vehicles,
           avg(speed) AS avg_speed
    FROM (
        SELECT floor(latitude * 100)::INTEGER AS cell_y, floor(longitude * 100)::INTEGER AS cell_x,
               hour(time)::INTEGER AS hour_of_day, vehicle_id,
               count(*) AS n, avg(speed_kph) AS speed
        FROM vehicle_telemetry WHERE speed_kph BETWEEN 0 AND 120 AND {sql.VALID_POSITION}
        GROUP BY ALL
    )
    GROUP BY ALL
"""

STOP_SITES = f"""
    WITH RECURSIVE cells AS (
        SELECT floor(latitude * 1000)::INTEGER AS y, floor(longitude * 1000)::INTEGER AS x,
               count(DISTINCT vehicle_id) AS vehicles
        FROM vehicle_telemetry WHERE speed_kph = 0 AND {sql.VALID_POSITION}
        GROUP BY ALL HAVING vehicles >= 3
    ), reach AS (
        SELECT y AS cell_y, x AS cell_x, vehicles, y, x FROM cells
        UNION
        SELECT cell_y, cell_x, r.vehicles, c.y, c.x
        FROM reach r JOIN cells c
            ON c.y BETWEEN r.y - 1 AND r.y + 1 AND c.x BETWEEN r.x - 1 AND r.x + 1
    )
    SELECT cell_y, cell_x, vehicles, min(y) AS site_y, first(x ORDER BY y, x) AS site_x,
           count(*) AS site_cells
    FROM reach GROUP BY ALL
"""

TRAVEL_TIMES_FROM_HUB = f"""
    WITH RECURSIVE visits AS (
        SELECT vehicle_id, y, x, min(time) AS entered, max(time) AS last_seen
        FROM ({sql.numbered_runs(_POSITIONS, 60, same="[y, x]")})
        GROUP BY vehicle_id, run, y, x
    ), moves AS (
        SELECT y, x, lead(y) OVER w AS to_y, lead(x) OVER w AS to_x,
               epoch_us(lead(entered) OVER w) - epoch_us(entered) AS micros
        FROM visits WINDOW w AS (PARTITION BY vehicle_id ORDER BY entered)
        QUALIFY lead(entered) OVER w - last_seen <= INTERVAL 60 SECOND
            AND abs(to_y - y) <= 1 AND abs(to_x - x) <= 1
    ), edges AS MATERIALIZED (
        SELECT y, x, to_y, to_x, list(micros ORDER BY micros)[(count(*) + 1) // 2] AS weight
        FROM moves GROUP BY y, x, to_y, to_x
    ), hubs AS (
        SELECT y, x FROM visits GROUP BY y, x
        QUALIFY row_number() OVER (
            PARTITION BY floor(y / 100), floor(x / 100)
            ORDER BY count(DISTINCT vehicle_id) DESC, y, x
        ) = 1
    ), best(cell_y, cell_x, travel_micros) USING KEY (cell_y, cell_x) AS (
        SELECT y, x, 0::BIGINT FROM hubs
        UNION ALL
        SELECT to_y, to_x, min(b.travel_micros + weight)
        FROM best b JOIN edges ON y = b.cell_y AND x = b.cell_x
        LEFT JOIN recurring.best known ON known.cell_y = to_y AND known.cell_x = to_x
        WHERE known.travel_micros IS NULL OR b.travel_micros + weight < known.travel_micros
        GROUP BY to_y, to_x
    )
    SELECT * FROM best
"""

VEHICLE_ENCOUNTERS = f"""
    WITH slots AS (
        SELECT vehicle_id, time_bucket(INTERVAL 10 SECOND, time) AS slot,
               radians(latitude) AS north, radians(longitude) AS east
        FROM ({_POSITIONS})
        QUALIFY row_number() OVER (PARTITION BY vehicle_id, slot ORDER BY time) = 1
    ), close_slots AS (
        SELECT a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b, slot,
               2 * 6371000 * asin(sqrt(least(1, sin((b.north - a.north) / 2) ** 2
                   + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))) AS metres
        FROM slots a JOIN slots b USING (slot) WHERE a.vehicle_id < b.vehicle_id AND metres <= 250
    ), marked AS (
        SELECT *, slot - lag(slot) OVER (PARTITION BY vehicle_a, vehicle_b ORDER BY slot)
                  > INTERVAL 60 SECOND AS starts_run
        FROM close_slots
    ), numbered AS (
        SELECT *, count(*) FILTER (starts_run)
                  OVER (PARTITION BY vehicle_a, vehicle_b ORDER BY slot) AS run
        FROM marked
    )
    SELECT vehicle_a, vehicle_b, min(slot) AS start_time, max(slot) AS end_time,
           count(*) AS slots, min(metres) AS min_distance_m
    FROM numbered GROUP BY vehicle_a, vehicle_b, run
"""
