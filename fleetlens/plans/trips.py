"""Trips, flows between zones and driven distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import trips as tr
from . import inputs
from .sql_parts import EXPENSE_CTE, READINGS_CTE, RECONCILIATION_CTE, with_ctes


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.trip_history(inputs.tagged(spark, data_dir))


def zone_trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.zone_trip_flows(trip_history(spark, data_dir))


def claimed_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances claimed in the expenses beside those driven, for every reconciled vehicle-day."""
    return tr.claimed_distance_audit(inputs.reconciliation(spark, data_dir), inputs.tagged(spark, data_dir))


# Reference SQL (DuckDB), used by the tests.
_TRIPS_CTE = """
trips AS (
  SELECT vehicle_id, trip_id, last(driver_id ORDER BY o) FILTER (WHERE driver_id IS NOT NULL) AS driver_id,
         first(event_time ORDER BY o) AS started_at,
         first(event_time ORDER BY o) FILTER (WHERE status = 'on_trip') AS picked_up_at,
         first(zone ORDER BY o) FILTER (WHERE status = 'on_trip') AS pickup_zone,
         last(event_time ORDER BY o) FILTER (WHERE fare IS NOT NULL) AS ended_at,
         last(zone ORDER BY o) FILTER (WHERE fare IS NOT NULL) AS dropoff_zone,
         round(CAST(last(fare ORDER BY o) FILTER (WHERE fare IS NOT NULL) AS DECIMAL(24, 6)), 2) AS fare
  FROM (SELECT *, (event_time, broker_time, topic_partition, log_offset) AS o FROM tagged)
  WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL
  GROUP BY vehicle_id, trip_id
)"""

TRIP_HISTORY_SQL = with_ctes(READINGS_CTE, _TRIPS_CTE, body="SELECT * FROM trips")

ZONE_TRIP_FLOWS_SQL = with_ctes(READINGS_CTE, _TRIPS_CTE, body="""
SELECT pickup_zone, dropoff_zone, CAST(hour(timezone('UTC', picked_up_at)) AS INTEGER) AS hour_of_day,
       count(*) AS trips, sum(fare) AS earnings
FROM trips WHERE picked_up_at IS NOT NULL AND ended_at IS NOT NULL GROUP BY 1, 2, 3""")

CLAIMED_DISTANCE_AUDIT_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, """
ways AS (
  SELECT event_date AS report_date, vehicle_id, coalesce(sum(111 * sqrt((lat - a) ** 2 + (lon - b) ** 2)), 0) AS driven_km
  FROM (
    SELECT *, lag(lat) OVER w AS a, lag(lon) OVER w AS b
    FROM (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM tagged WHERE lat IS NOT NULL AND lon IS NOT NULL)
    WINDOW w AS (PARTITION BY event_date, vehicle_id ORDER BY event_time, broker_time, topic_partition, log_offset)
  )
  GROUP BY 1, 2
)""", body="""
SELECT report_date, vehicle_id, distance_covered, round(driven_km, 6) AS driven_km,
       round(CASE WHEN driven_km > 0 THEN CAST(distance_covered AS DOUBLE) / driven_km END, 6) AS claim_ratio
FROM reconciled LEFT JOIN ways USING (report_date, vehicle_id)""")
