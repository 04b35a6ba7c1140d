"""Fixed vocabularies, schemas and column orders shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Vehicle statuses accepted by the vehicle state table.
STATUSES = ("idle", "enroute", "on_trip")
MOVING_STATUSES = ("enroute", "on_trip")

# Alert vocabulary of the alerts table.
LONG_IDLE = "LONG_IDLE"
UNPROFITABLE = "UNPROFITABLE"
SEVERITIES = ("INFO", "WARNING", "CRITICAL")

# The one currency of all money columns.
CURRENCY = "LKR"

# Zone name for readings that fall in no zone box.
UNKNOWN_ZONE = "Unknown"

# Header line every daily expense file must carry, in this order.
EXPENSE_HEADER = "vehicle_id,fuel_cost,maintenance_cost,distance_covered,service_flag"
EXPENSE_COLUMNS = tuple(EXPENSE_HEADER.split(","))
EXPENSE_AMOUNT_FIELDS = ("fuel_cost", "maintenance_cost", "distance_covered")

# Fields of one telemetry reading as sent by a vehicle (JSON object).
NUMBER_FIELDS = ("lat", "lon", "speed", "fare")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
    ]
)

# Column order of the telemetry lake (event_date is the partition column).
LAKE_COLUMNS = (
    "trip_id", "driver_id", "vehicle_id", "lat", "lon", "speed", "status", "fare",
    "event_time", "zone", "event_date",
)

READING_COLUMNS = (
    "topic_partition", "log_offset", "trip_id", "driver_id", "vehicle_id", "lat", "lon",
    "speed", "status", "fare", "event_time",
)

STATE_COLUMNS = (
    "vehicle_id", "driver_id", "status", "zone", "lat", "lon", "idle_since", "last_event_ts",
)

ZONE_METRIC_COLUMNS = (
    "window_start", "window_end", "zone", "active_vehicles", "on_trip_events", "idle_events",
    "enroute_events", "idle_ratio", "trips_completed", "earnings",
)

PROFIT_COLUMNS = (
    "report_date", "vehicle_id", "main_zone", "trips", "earnings", "distance_covered",
    "fuel_cost", "maintenance_cost", "total_cost", "profit", "profit_margin", "service_flag",
    "is_unprofitable",
)

# The eleven columns of the per-day profitability CSV report, in file order.
REPORT_COLUMNS = (
    "vehicle_id", "trips", "earnings", "distance_covered", "fuel_cost", "maintenance_cost",
    "total_cost", "profit", "profit_margin", "service_flag", "is_unprofitable",
)

REPORT_SCHEMA = (
    "vehicle_id string, trips long, earnings decimal(12,2), distance_covered decimal(10,2), fuel_cost decimal(12,2), "
    "maintenance_cost decimal(12,2), total_cost decimal(12,2), profit decimal(12,2), profit_margin decimal(12,4), "
    "service_flag boolean, is_unprofitable boolean"
)

ALERT_COLUMNS = (
    "alert_id", "alert_type", "severity", "vehicle_id", "zone", "message", "sim_time",
    "created_at", "resolved",
)

MONEY = T.DecimalType(12, 2)
BIG_MONEY = T.DecimalType(14, 2)
DISTANCE = T.DecimalType(10, 2)
RATIO = T.DecimalType(5, 4)
MARGIN = T.DecimalType(12, 4)
COORD = T.DecimalType(9, 6)
ALERT_SCHEMA = (
    "alert_id long, alert_type string, severity string, vehicle_id string, zone string, message string, "
    "sim_time timestamp, created_at timestamp, resolved boolean"
)

# One text line of a landed expense file.
EXPENSE_LINE_SCHEMA = "file_name string, line_no int, line string, landed_at timestamp"
