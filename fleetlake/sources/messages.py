"""Parse the feed's JSON payloads into readings, with a rejection reason for invalid messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    substring,
    timestamp_micros,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from fleetlake.functions.times import MINUTE, micros
from fleetlake.schemas import BIGINT, DOUBLE, MEASURES, STRING, schema

_TIME_FORMAT = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"

_PAYLOAD_SCHEMA = schema(
    time=STRING, vehicle_id=BIGINT, **dict.fromkeys(MEASURES, DOUBLE)
)
_ENVELOPE_SCHEMA = schema(parts=ArrayType(_PAYLOAD_SCHEMA), fault=STRING)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the seven reading columns and ``reason``, which is null for a valid message.

    ``reason`` is the first failed check: ``malformed`` (not exactly one JSON object),
    ``bad_time`` (not a valid ISO timestamp with a zone), ``bad_vehicle`` (not a 64-bit integer)
    or ``bad_measure`` (neither a number nor null). Invalid payloads never fail the job.
    """
    # Spark's parsers ignore anything after the first JSON value. To detect trailing text, parse the
    # payload in an array between two sentinels derived from its own hash, which it cannot forge.
    checksum = xxhash64("payload")
    sentinel = concat(lit('{"vehicle_id":'), checksum.cast("string"), lit("}"))
    sep = lit(",")
    envelope = concat(
        lit('{"parts":['), sentinel, sep, "payload", sep, sentinel, lit("]}")
    )
    # The generator ensures each payload is parsed once rather than in every pushed-down filter.
    parsed = messages.select(
        "*", inline(array(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)))
    )
    header, message, footer = (get("parts", index) for index in range(3))
    flattened = parsed.withColumns(
        {name: message[name] for name in _PAYLOAD_SCHEMA.names}
    )

    # Corrupt records are rare; reparse them as variants to distinguish syntax from type errors.
    sentinels_match = when(
        isnull("fault"),
        (header["vehicle_id"] == checksum) & (footer["vehicle_id"] == checksum),
    ).otherwise(
        try_variant_get(try_parse_json(envelope), "$.parts[2].vehicle_id", "bigint")
        == checksum
    )
    is_single_object = (sentinels_match & col("payload").rlike(r"\A\s*\{")).eqNullSafe(
        True
    )
    reason = (
        when(~is_single_object, "malformed")
        .when(isnull("time"), "bad_time")
        .when(isnull("vehicle_id"), "bad_vehicle")
        .when(isnotnull("fault"), "bad_measure")
    )
    typed = flattened.withColumn("time", _parse_time(col("time")))
    return typed.withColumn("reason", reason).drop("parts", "fault")


def _parse_time(text: Column) -> Column:
    """Parse an ISO timestamp or return null. Spark alone only supports offsets up to 18 hours."""
    sign, hours, minutes = (
        substring(text, *span) for span in ((-6, 1), (-5, 2), (-2, 2))
    )
    offset = (hours.cast("bigint") * 60 + minutes.cast("bigint")) * micros(MINUTE)
    local_time = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    utc_micros = unix_micros(local_time) - when(sign == "+", offset).otherwise(-offset)
    timestamp = when(text.endswith("Z"), text.try_cast("timestamp"))
    return when(
        text.rlike(_TIME_FORMAT), timestamp.otherwise(timestamp_micros(utc_micros))
    )
