"""Telemetry messages to typed readings.

A message is identified by (topic_partition, log_offset); exact copies of a
row are one message, while a payload sent again under a new offset is a
separate message.  Payloads are parsed with from_json against a fixed
schema; every field is type-checked, so a field of the wrong JSON type gives
null instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import parse_local_iso_utc
from ..schemas import NUMBER_FIELDS

# Output order of the nine reading fields.
FIELD_ORDER = ("trip_id", "driver_id", "vehicle_id", "lat", "lon", "speed", "status", "fare", "timestamp")

MESSAGE_KEY = ("topic_partition", "log_offset")

# Payload schema for from_json: numbers as double (a JSON string, boolean or
# object in a number field reads as null), text fields as VARIANT so that
# their JSON type can be checked (from_json would turn a number into text).
PAYLOAD_FIELDS = ", ".join(
    f"`{f}`: {'double' if f in NUMBER_FIELDS else 'variant'}" for f in FIELD_ORDER
)


# Messages of which a task sorts out the copies, some 100 MB of memory.
MESSAGES_PER_TASK = 250_000


def distinct_messages(msgs: DataFrame) -> DataFrame:
    """One row per (topic_partition, log_offset)."""
    return msgs.dropDuplicates(list(MESSAGE_KEY))


def spread_messages(msgs: DataFrame) -> DataFrame:
    """The rows of a message table or batch dealt by message into parts of bounded size.

    Copies meet in one part, so `distinct_messages` takes the parts as they
    are.  Without this, each task would sort all that it reads first, and more
    messages would mean larger tasks instead of more.
    """
    parts = -(-msgs.count() // MESSAGES_PER_TASK)
    if parts <= int(msgs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return msgs.repartition(*MESSAGE_KEY)
    return msgs.repartition(parts, *MESSAGE_KEY)


def parse_payload(payload: Column) -> Column:
    """The payload as a struct of the nine fields; null unless it is one JSON object.

    Read as the only element of an array, so that text after the object makes
    the payload malformed instead of being ignored.
    """
    parsed = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), f"array<struct<{PAYLOAD_FIELDS}>>")
    # The argument of a lambda is computed once.  Used twice in a plain expression, the payload would be parsed twice.
    return F.transform(F.array(parsed), lambda p: F.when(F.size(p) == 1, F.get(p, F.lit(0))))[0]


def typed_fields(parsed: Column) -> list[Column]:
    """The nine reading fields of a parsed payload, each null unless well typed."""
    out = []
    for f in FIELD_ORDER:
        value = parsed[f]
        if f in NUMBER_FIELDS:
            # The reader turns the texts "NaN" and "Infinity" into numbers.
            out.append(F.when(F.abs(value) < float("inf"), value).alias(f))
        else:
            is_text = F.schema_of_variant(value) == F.lit("STRING")
            out.append(F.when(is_text, value.cast("string")).alias(f))
    return out


def payload_fields(payload: Column) -> list[Column]:
    """The nine reading fields of a JSON payload text."""
    return typed_fields(parse_payload(payload))


def decode_messages(msgs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every message row (no de-duplication): key columns, `keep`, nine fields.

    The payload is parsed once per row; the fields are read from the parsed
    struct by one generator over a one-element array.  As plain projections
    the optimizer would copy the parse into every later use of a field (the
    time parser alone uses the timestamp seven times).
    """
    parsed = msgs.select(*MESSAGE_KEY, *keep, parse_payload(F.col("payload")).alias("_p"))
    fields = F.inline(F.array(F.struct(*typed_fields(F.col("_p")))))
    return parsed.select(*MESSAGE_KEY, *keep, fields)


def decode_telemetry(msgs: DataFrame) -> DataFrame:
    """Distinct messages decoded into the nine typed reading fields."""
    return decode_messages(distinct_messages(spread_messages(msgs)))


def parse_event_time(decoded: DataFrame) -> DataFrame:
    """Replace the timestamp text by event_time; drop rows whose time does not parse.

    Unfolding an array without its nulls parses each time once; a filter would
    parse it a second time.
    """
    times = F.array_compact(F.array(parse_local_iso_utc(F.col("timestamp"))))
    return decoded.select(*[c for c in decoded.columns if c != "timestamp"], F.explode(times).alias("event_time"))


def readings(msgs: DataFrame) -> DataFrame:
    """Readings: distinct, decoded messages with a valid event_time.

    Besides the reading fields the rows keep msg_key and broker_time, which
    arrival-order operators need.  Messages are made distinct before they are
    decoded: payloads take little more room in the shuffle than their fields,
    and the decoding, which is most of the work, is spread evenly over the
    tasks however the messages are stored.
    """
    return parse_event_time(decode_messages(distinct_messages(spread_messages(msgs)), keep=("msg_key", "broker_time")))
