"""Generators for a small edge-case export. All data, including malformed payloads, is synthetic.

Values are sampled from short lists of boundary values, so ties, exact thresholds, duplicates and
nulls are common. Time series span midnight, the epoch, the retention cutoff and the current time.
"""

import json
import random
from datetime import timedelta

from fleetlake.schemas import INPUT_SCHEMAS, MEASURES
from tests.rows import at, make_reading

START_TIMES = (
    "1969-12-31 23:52:00",
    "2025-03-04 11:50:00",
    "2025-03-05 23:50:00",
    "2025-03-09 23:45:00",
    "2025-03-11 10:55:00",
    "2025-03-11 11:43:00",
)
VEHICLES = (1, 2, 0, -7, 2**40)
STEP_SECONDS = (
    0,
    0,
    1e-6,
    9.999999,
    10,
    10,
    10,
    20,
    30,
    30,
    60,
    60,
    60.000001,
    300,
    300.000001,
)
LAG_SECONDS = (
    0,
    0,
    0,
    0,
    1,
    1,
    30,
    570,
    600,
    600.000001,
    -60,
    -60.000001,
    90_000,
    -86_400,
)
SPEEDS = (None, -1.0, 0.0, 0.0, 0.0, 0.1, 50.0, 100.0, 100.1, 120.0, 255.0)
FUELS = (None, -1.0, 0.0, 9.75, 10.0, 14.5, 14.99, 15.0, 15.5, 20.0, 100.0, 127.5)
TEMPS = (None, -40.0, 70.0, 90.0, 105.0, 105.1, 120.0, 215.0)
BAD_POSITIONS = ((None, None), (0.0, 0.0), (91.0, 181.0), (0.001, None), (-90.0, 180.0))


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    return {
        "vehicle_telemetry": readings,
        "backfill_readings": _generate_backfill_readings(rng, readings),
        "telemetry_messages": _generate_messages(rng, readings),
        "panel_requests": _generate_panel_requests(rng, readings),
        **_generate_catalog_tables(rng),
    }


def _generate_readings(rng):
    rows = []
    for vehicle in VEHICLES:
        for start in START_TIMES:
            event_time = at(start)
            temp = 90.0
            north = 0
            east = 0
            for _ in range(25):
                event_time += timedelta(seconds=rng.choice(STEP_SECONDS))
                temp = rng.choice(TEMPS) if rng.random() < 0.25 else temp
                north = north + rng.randint(-2, 2)
                east = east + rng.randint(-2, 2)
                position = rng.choice(
                    [(north / 2000, east / 2000)] * 30 + list(BAD_POSITIONS)
                )
                received_at = max(event_time, at("2025-03-03 06:00:00"))
                received_at += timedelta(seconds=rng.choice(LAG_SECONDS))
                fuel = None if vehicle == 0 else rng.choice(FUELS)
                row = make_reading(
                    event_time, vehicle, rng.choice(SPEEDS), fuel, temp, position
                )
                rows.append({**row, "received_at": received_at})
    rows += rng.sample(rows, 40)
    rows += [
        make_reading(boundary, vehicle=9)
        for boundary in ("11:00:30", "11:30:30", "11:55:30", "12:00:30")
    ]
    rng.shuffle(rows)
    return rows


def _generate_backfill_readings(rng, readings):
    rows = [{**row, "load_id": rng.randint(1, 8)} for row in rng.sample(readings, 120)]
    rows += [
        make_reading(None, load_id=1),
        make_reading("2020-01-01 00:00:00", vehicle=None, load_id=2),
        make_reading(None, vehicle=None, load_id=9),
        make_reading(
            "08:00:30", 3, 0.25, 2.675, 119.95, (-1.0000005, 0.0000005), load_id=3
        ),
        make_reading("2025-03-03 12:00:30", 3, 120.04, 100.005, 69.99, load_id=3),
        make_reading("12:00:30", 3, load_id=4),
    ]
    return rows + rows[:5]


def _generate_messages(rng, readings):
    def make_payload(row, **overrides):
        fields = {name: row[name] for name in ("vehicle_id", *MEASURES)}
        return json.dumps({"time": row["time"].isoformat(), **fields, **overrides})

    first = readings[0]
    payloads = [make_payload(row) for row in rng.sample(readings, 80)]
    payloads += [
        None,
        "",
        "[1]",
        "{}",
        make_payload(first)[:-1],
        make_payload(first),
        make_payload(first),
    ]
    payloads += [
        make_payload(first, time="2025-02-30T00:00:00Z"),
        make_payload(first, vehicle_id="7"),
    ]
    payloads += [
        make_payload(first, fuel_pct="12"),
        make_payload(first, note={"time": "né"}),
    ]
    rows = [
        {"message_id": message_id, "received_at": at("11:00:00"), "payload": payload}
        for message_id, payload in enumerate(payloads)
    ]
    rows += rows[::4] + rows[-8:]
    rng.shuffle(rows)
    return rows


def _generate_panel_requests(rng, readings):
    def sample_timestamp():
        timestamp = rng.choice(readings)[rng.choice(("time", "received_at"))]
        return rng.choice((timestamp, timestamp.replace(second=0, microsecond=0)))

    return [
        {
            "request_id": request_id,
            "requested_at": sample_timestamp(),
            "vehicle_id": rng.choice((None, None, 404, *VEHICLES)),
            "range_from": rng.choice((None, sample_timestamp(), sample_timestamp())),
            "range_to": rng.choice((None, sample_timestamp(), sample_timestamp())),
        }
        for request_id in range(200)
    ]


def _generate_catalog_tables(rng):
    tables = [
        ("vehicle_telemetry", 3600, 3600, 604800, 60, 600, 60),
        ("Vehicle_Telemetry", 3600, None, 30, 60, 120, 10),
        ("vehicle_telemetry ", 3600, 0, None, 0, 180, 60),
        ("no chunks", 60, None, None, None, 60, 600),
        ("tür.sensor", 60, 3630, None, 60, None, 60),
    ]
    table_names = ("vehicle_telemetry",) * 4 + (
        "Vehicle_Telemetry",
        "vehicle_telemetry ",
        "gone",
    )
    identifiers = (
        "plain_1",
        "_x",
        "1st",
        'say "hi"',
        "Ünï",
        "",
        "a b",
        "select",
        "line\n",
    )
    chunks = []
    for chunk_id in range(40):
        start = at(rng.choice(START_TIMES)).replace(minute=0)
        end = start + timedelta(hours=rng.choice((1, 1, 1, 24, 0, -1)))
        name_fields = (
            rng.choice(table_names),
            rng.choice(identifiers),
            rng.choice(identifiers),
        )
        chunks.append((chunk_id, *name_fields, start, end, rng.random() < 0.5))
    sizes = (None, 0, 1, 1048575, 1048576, 2**40)
    files = [(file_id, rng.randint(5, 45), rng.choice(sizes)) for file_id in range(120)]
    log_entries = [
        (
            n,
            rng.randint(0, 45),
            at("10:00:00"),
            rng.choice(sizes[1:]),
            rng.choice(sizes),
        )
        for n in range(80)
    ]
    rows_by_table = {
        "table_catalog": tables,
        "chunk_catalog": chunks,
        "chunk_files": files,
        "compaction_log": log_entries + log_entries[:20],
    }
    return {
        name: [dict(zip(INPUT_SCHEMAS[name].names, row, strict=True)) for row in rows]
        for name, rows in rows_by_table.items()
    }
