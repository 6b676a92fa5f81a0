"""Test payload validation. All payloads, valid and invalid, are synthetic."""

import pytest

from fleetlake.sources.messages import parse_messages
from tests.rows import at, make_df, collect_records


def payload(time='"2025-03-11T10:00:00Z"', vehicle="7", more=""):
    return f'{{"time": {time}, "vehicle_id": {vehicle}{more}}}'


CASES = {
    None: [
        payload(),
        f" \n\t{payload()}\r\n",
        payload(vehicle="-9223372036854775808"),
        payload(more=', "speed_kph": 5, "fuel_pct": null, "engine_temp": 1e2'),
        payload(more=', "latitude": 123456789012345678901234567890'),
        payload(more=', "Speed_kph": "x", "note": {"speed_kph": "x", "time": []}'),
        payload(more=', "fault": "x", "parts": 1'),
        payload(time='"2024-02-29T23:59:59.999999-23:59"'),
        '{"\\u0074ime":"2025-03-11T10:00:00\\u005a","vehicle_id":0}',
    ],
    "malformed": [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        f"[{payload()}]",
        payload()[:-1],
        payload() + "}",
        payload() + " trailing",
        payload() + payload(),
        payload() + "," + payload(),
        payload() + "]}",
        payload() + '], "parts": [{}, ' + payload(),
        payload() + ', "other": 1',
        payload() + ', "other": {}',
        payload().replace('"', "'"),
        payload(more=","),
        payload(vehicle="007"),
        payload(more=', "speed_kph": NaN'),
        payload(more=', "note": [1, }'),
        payload(more=', "note": "bad \\x escape"'),
        payload(more=', "note": "raw\ttab"'),
        payload(more=" /* comment */"),
    ],
    "bad_time": [
        "{}",
        '{"Time": "2025-03-11T10:00:00Z", "vehicle_id": 7}',
        '{"inner": {"time": "2025-03-11T10:00:00Z"}, "vehicle_id": "x"}',
        payload(time="null", vehicle="null"),
        payload(time="1741687200"),
        payload(time='["2025-03-11T10:00:00Z"]'),
        payload(time='"2025-03-11T10:00:00"'),
        payload(time='"2025-03-11 10:00:00Z"'),
        payload(time='"2025-03-11T10:00:00z"'),
        payload(time='"2025-03-11T10:00:00Z\\n"'),
        payload(time='"2025-03-11T10:00:00.Z"'),
        payload(time='"2025-03-11T10:00:00.1234567Z"'),
        payload(time='"2025-03-11T10:00:00+0200"'),
        payload(time='"2025-03-11T10:00:00+02:60"'),
        payload(time='"2025-02-29T10:00:00+02:00"'),
        payload(time='"2025-03-11T24:00:00Z"'),
        payload(time='"2025-03-11T10:00:60Z"'),
    ],
    "bad_vehicle": [
        '{"time": "2025-03-11T10:00:00Z"}',
        '{"fuel_pct": "x", "vehicle_id": [7], "time": "2025-03-11T10:00:00Z"}',
        *(
            payload(vehicle=text)
            for text in ("null", '"7"', '""', "7.0", "7e0", "true", "{}")
        ),
        payload(vehicle="9223372036854775808"),
    ],
    "bad_measure": [
        '{"fuel_pct": {"error": [1]}, "vehicle_id": 7, "time": "2025-03-11T10:00:00Z"}',
        *(
            payload(more=f', "longitude": {text}')
            for text in (
                '"1.5"',
                '"NaN"',
                '"Infinity"',
                '""',
                '"null"',
                "false",
                "[]",
                "[1]",
                "{}",
            )
        ),
    ],
}


def parse_payloads(spark, payloads):
    rows = [
        {"message_id": message_id, "payload": text}
        for message_id, text in enumerate(payloads)
    ]
    return collect_records(
        parse_messages(make_df(spark, rows, "telemetry_messages")).orderBy("message_id")
    )


@pytest.mark.parametrize("reason", CASES)
def test_reports_first_matching_rejection_reason(spark, reason):
    actual = {
        row["payload"]: row["reason"] for row in parse_payloads(spark, CASES[reason])
    }
    assert actual == dict.fromkeys(CASES[reason], reason)


def test_preserves_values_and_applies_timezone_offsets(spark):
    east, west = parse_payloads(
        spark,
        [
            payload(
                '"2025-03-11T15:45:00.5+05:45"',
                "9007199254740993",
                ', "speed_kph": 255',
            ),
            payload(
                '"1969-12-31T23:29:59.000001-00:30"', more=', "latitude": 36.353948'
            ),
        ],
    )
    assert (east["time"], east["vehicle_id"]) == (at("10:00:00.5"), 9007199254740993)
    assert (east["speed_kph"], east["fuel_pct"]) == (255.0, None)
    assert (west["time"], west["latitude"]) == (
        at("1969-12-31 23:59:59.000001"),
        36.353948,
    )


def test_parses_fields_after_long_string_value(spark):
    (row,) = parse_payloads(
        spark, [payload(more=f', "note": "{"ü" * 200_000}", "fuel_pct": 3.5')]
    )
    assert (row["reason"], row["fuel_pct"]) == (None, 3.5)
