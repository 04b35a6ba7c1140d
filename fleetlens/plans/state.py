"""Vehicle state, alert and health jobs over the stored tables and the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import alerts as al
from ..operators import health as hl
from ..operators import quality as ql
from ..operators import state as st
from ..operators import views as vw
from ..schemas import STATE_COLUMNS
from . import inputs
from .sql_parts import READINGS_CTE, with_ctes


def latest_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = st.latest_per_vehicle(st.state_readings(inputs.tagged(spark, data_dir)))
    return latest.select("vehicle_id", "driver_id", "zone", "status", "lat", "lon", "last_event_ts")


def vehicle_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = st.latest_per_vehicle(st.state_readings(inputs.tagged(spark, data_dir)))
    return st.vehicle_state_merge(inputs.vehicle_state(spark, data_dir), latest).select(*STATE_COLUMNS)


def state_every_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.state_every_event(inputs.vehicle_state(spark, data_dir), inputs.tagged(spark, data_dir, reuse=True)).select(
        *STATE_COLUMNS
    )


def idle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return vw.idle_episodes(st.state_readings(inputs.tagged(spark, data_dir, reuse=True)))


def long_idle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.long_idle_alerts(inputs.vehicle_state(spark, data_dir), inputs.alert_log(spark, data_dir))


def resolve_idle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    resolved = al.resolve_idle_alerts(inputs.alert_log(spark, data_dir), inputs.vehicle_state(spark, data_dir))
    return resolved.select("alert_id", "alert_type", "vehicle_id", "resolved")


def vehicle_list(spark: SparkSession, data_dir: str, status: str | None = None) -> DataFrame:
    return vw.vehicle_list(inputs.vehicle_state(spark, data_dir), status)


def fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return vw.fleet_snapshot(inputs.vehicle_state(spark, data_dir))


def alert_feed(spark: SparkSession, data_dir: str, open_only: bool = True, limit: int = 50) -> DataFrame:
    return al.alert_feed(inputs.alert_log(spark, data_dir), open_only, limit)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ql.constraint_check(inputs.vehicle_state(spark, data_dir), inputs.alert_log(spark, data_dir))


def heartbeat_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.heartbeat_upsert(inputs.heartbeat_log(spark, data_dir))


def _beats_as_of(spark: SparkSession, data_dir: str):
    beats = inputs.heartbeat_log(spark, data_dir)
    return beats, beats.select(F.max("seen_at")).scalar()


def component_health(spark: SparkSession, data_dir: str) -> DataFrame:
    beats, as_of = _beats_as_of(spark, data_dir)
    return hl.component_health(hl.heartbeat_upsert(beats), as_of)


def system_health(spark: SparkSession, data_dir: str) -> DataFrame:
    beats, as_of = _beats_as_of(spark, data_dir)
    return hl.system_health(hl.component_health(hl.heartbeat_upsert(beats), as_of), as_of)


# Reference SQL (DuckDB) of the state, alert and health jobs, used by the tests.
HEARTBEAT_UPSERT_SQL = """
SELECT DISTINCT ON (component) component, seen_at AS last_seen, status, records_last, details
FROM heartbeat_log
ORDER BY component, seen_at DESC, records_last DESC NULLS LAST, details DESC NULLS LAST, status DESC"""

_HEALTH = """
WITH latest AS (""" + HEARTBEAT_UPSERT_SQL + """),
as_of AS (SELECT max(seen_at) AS t FROM heartbeat_log),
health AS (
  SELECT component,
         CASE WHEN epoch_us((SELECT t FROM as_of)) - epoch_us(last_seen)
                   > CAST(1000000 AS BIGINT) * CASE WHEN starts_with(component, 'batch') THEN 3000 ELSE 60 END
              THEN 'STALE' ELSE status END AS health,
         last_seen,
         sign(epoch_us((SELECT t FROM as_of)) - epoch_us(last_seen))
           * CAST((2 * abs(epoch_us((SELECT t FROM as_of)) - epoch_us(last_seen)) * 10 + 1000000) // 2000000
                  AS DECIMAL(18, 0)) / 10 AS age_seconds,
         CASE WHEN starts_with(component, 'batch') THEN 3000 ELSE 60 END AS stale_after,
         records_last, details
  FROM latest
)"""

COMPONENT_HEALTH_SQL = _HEALTH + "\nSELECT * FROM health"

SYSTEM_HEALTH_SQL = _HEALTH + """
SELECT CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE health IS DISTINCT FROM 'OK') = 0
            THEN 'healthy' ELSE 'degraded' END AS status,
       count(*) AS components, count(*) FILTER (WHERE health = 'STALE') AS stale,
       count(*) FILTER (WHERE health IS DISTINCT FROM 'OK') AS not_ok, (SELECT t FROM as_of) AS checked_at
FROM health"""

FLEET_SNAPSHOT_SQL = """
SELECT count(*) AS fleet_size, count(*) FILTER (WHERE status = 'on_trip') AS on_trip,
       count(*) FILTER (WHERE status = 'enroute') AS enroute, count(*) FILTER (WHERE status = 'idle') AS idle,
       count(*) FILTER (WHERE status IN ('on_trip', 'enroute')) AS active_vehicles,
       CASE WHEN count(*) > 0 THEN CAST((2 * count(*) FILTER (WHERE status = 'idle') * 10000 + count(*))
                                        // (2 * count(*)) AS DECIMAL(18, 0)) / 10000 END AS idle_ratio,
       CASE WHEN count(*) > 0 THEN CAST((2 * count(*) FILTER (WHERE status IN ('on_trip', 'enroute')) * 10000
                                         + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) / 10000 END AS utilization,
       max(last_event_ts) AS sim_time
FROM vehicle_state"""

_MINUTES = "CAST((2 * (epoch_us({a}) - epoch_us({b})) + 60000000) // 120000000 AS BIGINT)"

VEHICLE_LIST_SQL = f"""
SELECT row_number() OVER (ORDER BY vehicle_id) AS pos, vehicle_id, driver_id, zone, status, lat, lon,
       idle_since, last_event_ts,
       CASE WHEN idle_since IS NOT NULL THEN {_MINUTES.format(a='last_event_ts', b='idle_since')} END
         AS idle_minutes
FROM vehicle_state"""

LONG_IDLE_ALERTS_SQL = f"""
SELECT vehicle_id, 'LONG_IDLE' AS alert_type, 'WARNING' AS severity, zone,
       'Idle for ' || {_MINUTES.format(a='last_event_ts', b='idle_since')} || ' simulated minutes' AS message,
       last_event_ts AS sim_time
FROM vehicle_state s
WHERE status = 'idle' AND idle_since IS NOT NULL
  AND epoch_us(last_event_ts) - epoch_us(idle_since) >= 3600000000
  AND NOT EXISTS (SELECT 1 FROM alert_log a
                  WHERE a.alert_type = 'LONG_IDLE' AND NOT a.resolved AND a.vehicle_id = s.vehicle_id)"""

RESOLVE_IDLE_ALERTS_SQL = """
SELECT a.alert_id, a.alert_type, a.vehicle_id,
       a.resolved OR (a.alert_type = 'LONG_IDLE'
                      AND coalesce(s.status IN ('enroute', 'on_trip'), false)) AS resolved
FROM alert_log a LEFT JOIN vehicle_state s ON s.vehicle_id = a.vehicle_id"""

ALERT_FEED_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, alert_id DESC) AS pos, *
FROM alert_log WHERE NOT resolved ORDER BY created_at DESC, alert_id DESC LIMIT 50"""

LATEST_PER_VEHICLE_SQL = with_ctes(READINGS_CTE, body="""
SELECT DISTINCT ON (vehicle_id) vehicle_id, driver_id, zone, status, lat, lon, event_time AS last_event_ts
FROM valid
ORDER BY vehicle_id, event_time DESC, broker_time DESC, topic_partition DESC, log_offset DESC""")

VEHICLE_STATE_MERGE_SQL = with_ctes(READINGS_CTE, """
latest AS (
  SELECT DISTINCT ON (vehicle_id) vehicle_id, driver_id, zone, status, lat, lon, event_time AS last_event_ts
  FROM valid
  ORDER BY vehicle_id, event_time DESC, broker_time DESC, topic_partition DESC, log_offset DESC
)""", body="""
SELECT coalesce(s_vehicle_id, r_vehicle_id) AS vehicle_id,
       CASE WHEN keep THEN s_driver_id ELSE r_driver_id END AS driver_id,
       CASE WHEN keep THEN s_status ELSE r_status END AS status,
       CASE WHEN keep THEN s_zone ELSE r_zone END AS zone,
       CASE WHEN keep THEN s_lat ELSE CAST(r_lat AS DECIMAL(9, 6)) END AS lat,
       CASE WHEN keep THEN s_lon ELSE CAST(r_lon AS DECIMAL(9, 6)) END AS lon,
       CASE WHEN keep THEN s_idle_since
            WHEN s_vehicle_id IS NULL THEN CASE WHEN r_status = 'idle' THEN r_last_event_ts END
            WHEN r_status <> 'idle' THEN NULL
            WHEN s_status = 'idle' AND s_idle_since IS NOT NULL THEN s_idle_since
            ELSE r_last_event_ts END AS idle_since,
       CASE WHEN keep THEN s_last_event_ts ELSE r_last_event_ts END AS last_event_ts
FROM (
  SELECT s.vehicle_id AS s_vehicle_id, s.driver_id AS s_driver_id, s.status AS s_status, s.zone AS s_zone,
         s.lat AS s_lat, s.lon AS s_lon, s.idle_since AS s_idle_since, s.last_event_ts AS s_last_event_ts,
         r.vehicle_id AS r_vehicle_id, r.driver_id AS r_driver_id, r.status AS r_status, r.zone AS r_zone,
         r.lat AS r_lat, r.lon AS r_lon, r.last_event_ts AS r_last_event_ts,
         r.vehicle_id IS NULL OR (s.vehicle_id IS NOT NULL AND r.last_event_ts < s.last_event_ts) AS keep
  FROM vehicle_state s FULL OUTER JOIN latest r ON s.vehicle_id = r.vehicle_id
)""")

IDLE_EPISODES_SQL = with_ctes(READINGS_CTE, body=f"""
SELECT vehicle_id, min(event_time) AS idle_start, max(event_time) AS idle_end, count(*) AS readings,
       {_MINUTES.format(a='max(event_time)', b='min(event_time)')} AS idle_minutes,
       arg_min(zone, rn) AS zone,
       epoch_us(max(event_time)) - epoch_us(min(event_time)) >= 3600000000 AS reached
FROM (
  SELECT *, rn - row_number() OVER (PARTITION BY vehicle_id, status = 'idle' ORDER BY rn) AS g
  FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
                                     ORDER BY event_time, broker_time, topic_partition, log_offset) AS rn
        FROM valid)
)
WHERE status = 'idle'
GROUP BY vehicle_id, g""")
