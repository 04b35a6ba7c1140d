"""Zone metric jobs over the telemetry readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import utc_literal
from ..operators import metrics as mt
from ..operators.upsert import keyed_upsert
from ..schemas import UNKNOWN_ZONE
from ..session import materialize
from . import inputs
from .sql_parts import READINGS_CTE, ZONE_METRICS_CTE, with_ctes

UPSERT_CUTOFF = "2025-09-08T00:00:00"


def zone_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.zone_window_metrics(inputs.tagged(spark, data_dir))


def zone_approx_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.zone_approx_distincts(inputs.tagged(spark, data_dir))


def latest_zone_windows(spark: SparkSession, data_dir: str, horizon_hours: int = 2) -> DataFrame:
    metrics = materialize(spark, zone_window_metrics(spark, data_dir), "zone-metrics")
    return mt.latest_zone_windows(metrics, horizon_hours)


def latest_hour_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.latest_hour_earnings(latest_zone_windows(spark, data_dir))


def recent_zone_windows(spark: SparkSession, data_dir: str, limit: int = 24, zone: str | None = None) -> DataFrame:
    return mt.recent_zone_windows(zone_window_metrics(spark, data_dir), limit, zone)


def earnings_pivot(spark: SparkSession, data_dir: str, limit: int = 96) -> DataFrame:
    """Earnings of the most recent `limit` window rows, pivoted to one column per zone.

    The zone names come from the zone dimension (a fixed, small table).
    """
    recent = mt.recent_zone_windows(zone_window_metrics(spark, data_dir), limit=limit)
    names = sorted(r.zone for r in inputs.zones(spark, data_dir).select("zone").collect()) + [UNKNOWN_ZONE]
    return mt.earnings_pivot(recent, names)


def zone_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.zone_hour_profile(zone_window_metrics(spark, data_dir))


def zone_earnings_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs.tagged(spark, data_dir, reuse=True)
    return mt.zone_earnings_balance(t, mt.zone_window_metrics(t))


def zone_metrics_upsert(spark: SparkSession, data_dir: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Upsert windows recomputed after `cutoff` into metrics computed before it.

    Updates are limited to the (window, zone) keys that received a reading
    arriving at or after the cutoff; other keys keep their earlier values.
    """
    t = inputs.tagged(spark, data_dir, reuse=True)
    cut = utc_literal(cutoff)
    target = mt.zone_window_metrics(t.where(F.col("broker_time") < cut))
    touched = mt.with_hour_window(t.where(F.col("broker_time") >= cut)).select("window_start", "zone").distinct()
    updates = mt.zone_window_metrics(t).join(touched, ["window_start", "zone"], "left_semi")
    return keyed_upsert(target, updates, ["window_start", "zone"])


# Reference SQL (DuckDB) of the metric jobs, used by the tests.
ZONE_WINDOW_METRICS_SQL = with_ctes(READINGS_CTE, ZONE_METRICS_CTE, body="SELECT * FROM zone_metrics")

LATEST_ZONE_WINDOWS_SQL = with_ctes(READINGS_CTE, ZONE_METRICS_CTE, body="""
SELECT DISTINCT ON (zone) zone, window_start, window_end, active_vehicles,
       trips_completed AS trips_per_hour, idle_ratio, earnings
FROM zone_metrics
WHERE window_start >= (SELECT max(window_start) FROM zone_metrics) - INTERVAL 2 HOUR
ORDER BY zone, window_start DESC""")

LATEST_HOUR_EARNINGS_SQL = with_ctes(READINGS_CTE, ZONE_METRICS_CTE, body="""
SELECT coalesce(sum(earnings), 0) AS total_earnings, count(*) AS zones
FROM (
  SELECT DISTINCT ON (zone) zone, earnings FROM zone_metrics
  WHERE window_start >= (SELECT max(window_start) FROM zone_metrics) - INTERVAL 2 HOUR
  ORDER BY zone, window_start DESC
)""")

RECENT_ZONE_WINDOWS_SQL = with_ctes(READINGS_CTE, ZONE_METRICS_CTE, body="""
SELECT row_number() OVER (ORDER BY window_start DESC, zone) AS pos, *
FROM zone_metrics ORDER BY window_start DESC, zone LIMIT 24""")

ZONE_HOUR_PROFILE_SQL = with_ctes(READINGS_CTE, ZONE_METRICS_CTE, body="""
SELECT zone, CAST(hour(timezone('UTC', window_start)) AS INTEGER) AS hour_of_day, count(*) AS windows,
       sum(earnings) AS earnings, sum(trips_completed) AS trips,
       sign(sum(earnings)) * CAST((2 * abs(CAST(sum(earnings) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))
                                  AS DECIMAL(18, 0)) / 100 AS avg_earnings,
       CAST((2 * sum(idle_events) * 10000 + greatest(sum(on_trip_events + idle_events + enroute_events), 1))
            // (2 * greatest(sum(on_trip_events + idle_events + enroute_events), 1)) AS DECIMAL(18, 0)) / 10000
         AS idle_share
FROM zone_metrics GROUP BY zone, hour(timezone('UTC', window_start))""")

ZONE_EARNINGS_BALANCE_SQL = with_ctes(READINGS_CTE, ZONE_METRICS_CTE, body="""
SELECT f.event_date, coalesce(w.window_earnings, 0) AS window_earnings, f.fare_total, f.fare_rows,
       coalesce(w.window_earnings, 0) = f.fare_total AS balanced
FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
             round(coalesce(sum(CAST(fare AS DECIMAL(24, 6))), 0), 2) AS fare_total,
             count(fare) AS fare_rows
      FROM tagged GROUP BY 1) f
LEFT JOIN (SELECT CAST(timezone('UTC', window_start) AS DATE) AS event_date, sum(earnings) AS window_earnings
           FROM zone_metrics GROUP BY 1) w USING (event_date)""")
