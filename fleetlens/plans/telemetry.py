"""Telemetry jobs: messages, decoding, zones, quarantine, resends, lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import MICROS_PER_HOUR, interval_index
from ..operators import decode as dec
from ..operators import state as st
from ..operators.lake import lake_rows
from ..operators.zones import zone_nearest as nearest_zone
from ..operators.zones import zone_tag as tag_zone
from ..schemas import READING_COLUMNS
from ..session import scratch_path
from ..sources.lake import append_to_lake, pack_lake, read_lake, read_lake_day
from ..streaming.lake_ingest import start_lake_ingest
from ..streaming.message_log import read_message_log, start_message_log
from . import inputs
from .sql_parts import READINGS_CTE, with_ctes

DEFAULT_DAY = "2025-09-03"


def telemetry_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message (topic_partition, log_offset) as stored, read as a stream."""
    root = scratch_path(spark, "message-log")
    start_message_log(spark, inputs.message_stream(spark, data_dir), f"{root}/log", f"{root}/progress", available_now=True).awaitTermination()
    return read_message_log(spark, f"{root}/log")


def decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.decode_telemetry(inputs.msgs(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.readings(inputs.msgs(spark, data_dir)).select(*READING_COLUMNS)


def zone_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    r = dec.readings(inputs.msgs(spark, data_dir)).select("topic_partition", "log_offset", "lat", "lon")
    return tag_zone(r, inputs.zones(spark, data_dir))


def zone_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    r = dec.readings(inputs.msgs(spark, data_dir)).select("topic_partition", "log_offset", "lat", "lon")
    return nearest_zone(r, inputs.zones(spark, data_dir))


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.telemetry_quarantine(dec.readings(inputs.msgs(spark, data_dir)))


def telemetry_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads held by two or more distinct messages.

    Candidates are found by a SHA-256 digest first, so only 32-byte digests
    are shuffled for the whole table; the exact grouping on payload text
    runs on the (few) messages whose digest repeats.
    """
    raw = (
        inputs.msgs(spark, data_dir)
        .where(F.col("payload").isNotNull() & (F.col("payload") != ""))
        .withColumn("_h", F.sha2(F.col("payload"), 256))
    )
    slim = dec.distinct_messages(raw.select("topic_partition", "log_offset", "_h"))
    repeated = slim.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    candidates = dec.distinct_messages(raw.join(repeated, "_h", "left_semi"))
    groups = candidates.groupBy("payload").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
        F.min(F.struct("broker_time", "topic_partition", "log_offset", "msg_key")).alias("_first"),
    ).where(F.col("copies") >= 2)
    fare = dec.payload_fields(F.col("payload"))[7]
    return groups.select(
        "payload",
        F.col("_first.msg_key").alias("msg_key"),
        "copies", "first_seen", "last_seen",
        fare.isNotNull().alias("has_fare"),
    )


def _stored_lake(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "lake")
    append_to_lake(inputs.lake(spark, data_dir), path, "all")
    return path


def lake_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the readings of all messages to a lake and read it back."""
    return read_lake(spark, _stored_lake(spark, data_dir))


def lake_day_scan(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Write the lake to a fresh folder, then read back only the partition of `day`."""
    return read_lake_day(spark, _stored_lake(spark, data_dir), day)


def telemetry_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake after the ingest job has taken in the whole message stream."""
    root = scratch_path(spark, "ingest")
    messages, zones = inputs.message_stream(spark, data_dir), inputs.zones(spark, data_dir)
    start_lake_ingest(spark, messages, zones, f"{root}/lake", f"{root}/progress", available_now=True).awaitTermination()
    return read_lake(spark, f"{root}/lake")


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files of a lake to which every hour of arrivals was appended on its own."""
    path = scratch_path(spark, "hourly-lake")
    hour = interval_index(F.col("broker_time"), MICROS_PER_HOUR)
    readings = inputs.tagged(spark, data_dir).withColumn("load", F.concat(F.lit("hour-"), hour))
    hourly = lake_rows(readings, "load")
    hourly.hint("rebalance", "load").write.partitionBy("event_date", "load").parquet(path)
    return pack_lake(spark, path)


# Reference SQL (DuckDB) of the telemetry jobs, used by the tests.
DECODE_TELEMETRY_SQL = with_ctes(READINGS_CTE, body="""
SELECT topic_partition, log_offset, trip_id, driver_id, vehicle_id, lat, lon, speed, status, fare, "timestamp"
FROM decoded""")

PARSE_EVENT_TIME_SQL = with_ctes(READINGS_CTE, body="""
SELECT topic_partition, log_offset, trip_id, driver_id, vehicle_id, lat, lon, speed, status, fare, event_time
FROM readings""")

ZONE_TAG_SQL = with_ctes(READINGS_CTE, body="SELECT topic_partition, log_offset, lat, lon, zone FROM tagged")

TELEMETRY_QUARANTINE_SQL = with_ctes(READINGS_CTE, body="""
SELECT topic_partition, log_offset, vehicle_id, status, event_time,
       CASE WHEN vehicle_id IS NULL THEN 'null_vehicle' ELSE 'bad_status' END AS reason
FROM readings
WHERE vehicle_id IS NULL OR status IS NULL OR status NOT IN ('idle', 'enroute', 'on_trip')""")

TELEMETRY_RESENDS_SQL = with_ctes(READINGS_CTE, body="""
SELECT m.payload, arg_min_null(m.msg_key, (m.broker_time, m.topic_partition, m.log_offset)) AS msg_key,
       count(*) AS copies, min(m.broker_time) AS first_seen, max(m.broker_time) AS last_seen,
       bool_or(d.fare IS NOT NULL) AS has_fare
FROM msgs m JOIN decoded d USING (topic_partition, log_offset)
WHERE m.payload IS NOT NULL AND m.payload <> ''
GROUP BY m.payload
HAVING count(*) >= 2""")

LAKE_ROWS_SQL = with_ctes(READINGS_CTE, body="SELECT * FROM lake")

LAKE_COMPACTION_ROWS_SQL = with_ctes(READINGS_CTE, body="""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS "rows",
       count(DISTINCT epoch_us(broker_time) // 3600000000) AS least_files_before
FROM tagged GROUP BY 1""")

TELEMETRY_SOURCE_SQL = with_ctes(READINGS_CTE, body="SELECT msg_key, payload, topic_partition, log_offset, broker_time FROM msgs")

LAKE_DAY_SQL = with_ctes(READINGS_CTE, body=f"SELECT * FROM lake WHERE event_date = DATE '{DEFAULT_DAY}'")
