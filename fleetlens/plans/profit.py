"""Daily profitability jobs and the reports and alerts built on them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import utc_literal
from ..operators import alerts as al
from ..operators import profit as pf
from ..operators import views as vw
from ..operators.expenses import expense_days, passed_cost_rows
from ..operators.state import state_readings
from ..operators.upsert import keyed_upsert
from ..schemas import PROFIT_COLUMNS
from ..session import scratch_path
from ..sources.expense_files import stored_expense_lines
from ..sources.report import read_day_reports, write_day_reports
from ..tables import EXPENSE_LINES, table_path
from . import inputs
from .jobs import new_tables, reconcile_day_before, start_reconcile_on_arrival
from .sql_parts import EXPENSE_CTE, READINGS_CTE, RECONCILIATION_CTE, with_ctes

DEFAULT_DAY = "2025-09-03"
DEFAULT_AS_OF = "2025-09-10T06:00:00"
RERUN_CUTOFF = "2025-09-09T00:00:00"
RERUN_FROM_DAY = "2025-09-08"


def _day_lake(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lake rows of the cost days, validated costs, and the cost days."""
    lines = inputs.expense_lines(spark, data_dir)
    days = expense_days(lines)
    lake = inputs.lake(spark, data_dir, reuse=True).join(
        F.broadcast(days.withColumnRenamed("report_date", "event_date")), "event_date", "left_semi"
    )
    return lake, passed_cost_rows(lines), days


def vehicle_trip_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.vehicle_trip_earnings(inputs.lake(spark, data_dir))


def dominant_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.dominant_zone(inputs.lake(spark, data_dir))


def cost_revenue_join(spark: SparkSession, data_dir: str) -> DataFrame:
    lake, costs, days = _day_lake(spark, data_dir)
    return pf.cost_revenue_join(costs.join(F.broadcast(days), "report_date", "left_semi"), pf.vehicle_trip_earnings(lake))


def attach_main_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    lake, costs, days = _day_lake(spark, data_dir)
    joined = pf.cost_revenue_join(costs.join(F.broadcast(days), "report_date", "left_semi"), pf.vehicle_trip_earnings(lake))
    return pf.attach_main_zone(joined.select("report_date", "vehicle_id"), pf.dominant_zone(lake))


def profit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.profit_metrics(cost_revenue_join(spark, data_dir))


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.reconciliation(spark, data_dir)


def reconcile_yesterday(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the scheduled job for the UTC day before `as_of` and read the day back."""
    tables, lake = new_tables(spark, data_dir)
    if reconcile_day_before(tables, lake, inputs.expense_lines(spark, data_dir), as_of) is None:
        raise ValueError(f"expense files of the day before {as_of} are missing")
    return tables.profitability().drop("reconciled_at")


def reconcile_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the reconciliation by the arrival of expense files; the table after the last of them."""
    tables, lake = new_tables(spark, data_dir)
    arriving = stored_expense_lines(spark, table_path(data_dir, EXPENSE_LINES))
    start_reconcile_on_arrival(tables, arriving, lake, available_now=True).awaitTermination()
    return tables.profitability()


def profit_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = RERUN_CUTOFF, rerun_from: str = RERUN_FROM_DAY
) -> DataFrame:
    """Upsert a re-run of recent days into the table computed before `cutoff`."""
    msgs = inputs.msgs(spark, data_dir)
    target = inputs.reconciliation(spark, data_dir, msgs.where(F.col("broker_time") < utc_literal(cutoff)))
    updates = inputs.reconciliation(spark, data_dir).where(
        F.col("report_date") >= F.lit(_dt.date.fromisoformat(rerun_from))
    )
    return keyed_upsert(target, updates, ["report_date", "vehicle_id"]).select(*PROFIT_COLUMNS)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV report per day and read all of them back."""
    path = scratch_path(spark, "reports")
    write_day_reports(spark, vw.report_rows(inputs.reconciliation(spark, data_dir)), path)
    return read_day_reports(spark, path)


def day_profitability(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return vw.day_profitability(inputs.reconciliation(spark, data_dir), day)


def unprofitable_vehicles(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return vw.unprofitable_vehicles(inputs.reconciliation(spark, data_dir), day)


def day_summary(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return vw.day_summary(inputs.reconciliation(spark, data_dir), day)


def reconciliation_check(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return vw.reconciliation_check(inputs.reconciliation(spark, data_dir), day)


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return vw.daily_rollup(inputs.reconciliation(spark, data_dir))


def vehicle_period_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return vw.vehicle_period_profit(inputs.reconciliation(spark, data_dir))


def loss_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    return vw.loss_makers(inputs.reconciliation(spark, data_dir))


def loss_by_main_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return vw.loss_by_main_zone(vw.loss_makers(inputs.reconciliation(spark, data_dir)))


def vehicle_idle_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle spells per reconciled vehicle-day next to its earnings, cost and profit."""
    episodes = vw.idle_episodes(state_readings(inputs.tagged(spark, data_dir, reuse=True)))
    return vw.vehicle_idle_cost(inputs.reconciliation(spark, data_dir), episodes)


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of loss-making days of each vehicle, to see which vehicles are becoming unprofitable."""
    return pf.loss_streaks(inputs.reconciliation(spark, data_dir))


def zone_profit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return vw.zone_profit_share(inputs.reconciliation(spark, data_dir))


def unprofitable_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.unprofitable_alerts(inputs.reconciliation(spark, data_dir), inputs.alert_log(spark, data_dir))


# Reference SQL (DuckDB) of the profitability jobs, used by the tests.
VEHICLE_TRIP_EARNINGS_SQL = with_ctes(READINGS_CTE, body="""
SELECT event_date, vehicle_id, count(DISTINCT trip_id) AS trips,
       round(sum(CAST(fare AS DECIMAL(24, 6))), 2) AS earnings
FROM lake WHERE fare IS NOT NULL AND vehicle_id IS NOT NULL
GROUP BY event_date, vehicle_id""")

DOMINANT_ZONE_SQL = with_ctes(READINGS_CTE, body="""
SELECT event_date, vehicle_id, arg_min(zone, (-n, zone)) AS main_zone, max(n) AS zone_readings,
       sum(n) AS readings
FROM (SELECT event_date, vehicle_id, zone, count(*) AS n FROM lake WHERE vehicle_id IS NOT NULL GROUP BY ALL)
GROUP BY event_date, vehicle_id""")

DAILY_RECONCILIATION_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body="""
SELECT report_date, vehicle_id, main_zone, trips, earnings, distance_covered, fuel_cost, maintenance_cost,
       total_cost, profit, profit_margin, service_flag, is_unprofitable
FROM reconciled""")

RECONCILE_YESTERDAY_SQL = f"SELECT * FROM ({DAILY_RECONCILIATION_SQL}) WHERE report_date = DATE '2025-09-09'"

COST_REVENUE_JOIN_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body="SELECT * FROM joined")

# Each day as it was known when its last expense file landed.
RECONCILE_ON_ARRIVAL_SQL = with_ctes(
    READINGS_CTE,
    """
moments AS (
  SELECT TRY_CAST(regexp_extract(file_name, '(^|/)expenses_([0-9]{4}-[0-9]{2}-[0-9]{2})[.]csv$', 2) AS DATE) AS event_date,
         max(landed_at) AS landed_at
  FROM expense_lines GROUP BY 1
),
known AS (
  SELECT t.*, m.event_date
  FROM tagged t JOIN moments m ON CAST(timezone('UTC', event_time) AS DATE) = m.event_date AND broker_time <= landed_at
)""",
    EXPENSE_CTE,
    RECONCILIATION_CTE.replace("FROM lake ", "FROM known "),
    body="""
SELECT report_date, vehicle_id, main_zone, trips, earnings, distance_covered, fuel_cost, maintenance_cost,
       total_cost, profit, profit_margin, service_flag, is_unprofitable, landed_at AS reconciled_at
FROM reconciled JOIN moments ON report_date = event_date""")

LOSS_MAKERS_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body="""
SELECT report_date, vehicle_id, main_zone, trips, earnings, total_cost, profit, service_flag
FROM reconciled WHERE is_unprofitable""")

VEHICLE_PERIOD_PROFIT_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body="""
SELECT vehicle_id, count(*) AS days, count(*) FILTER (WHERE is_unprofitable) AS loss_days,
       sum(trips) AS trips, sum(earnings) AS earnings, sum(total_cost) AS total_cost, sum(profit) AS profit,
       count(*) FILTER (WHERE service_flag) AS service_days
FROM reconciled GROUP BY vehicle_id""")

DAILY_ROLLUP_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body="""
SELECT row_number() OVER (ORDER BY report_date DESC) AS pos, report_date, count(*) AS vehicles,
       sum(profit) AS fleet_profit, count(*) FILTER (WHERE is_unprofitable) AS unprofitable
FROM reconciled GROUP BY report_date""")

DAY_SUMMARY_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body=f"""
SELECT DATE '{DEFAULT_DAY}' AS report_date, count(*) AS vehicles,
       count(*) FILTER (WHERE is_unprofitable) AS unprofitable,
       coalesce(sum(earnings), 0) AS fleet_earnings, coalesce(sum(total_cost), 0) AS fleet_cost,
       coalesce(sum(profit), 0) AS fleet_profit
FROM reconciled WHERE report_date = DATE '{DEFAULT_DAY}'""")

DAY_PROFITABILITY_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body=f"""
SELECT row_number() OVER (ORDER BY profit, vehicle_id) AS pos, vehicle_id, trips, earnings, distance_covered,
       fuel_cost, maintenance_cost, total_cost, profit, profit_margin, service_flag, is_unprofitable
FROM reconciled WHERE report_date = DATE '{DEFAULT_DAY}'""")

UNPROFITABLE_ALERTS_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body="""
SELECT r.vehicle_id, 'UNPROFITABLE' AS alert_type, 'CRITICAL' AS severity, r.main_zone AS zone,
       'Lost ' || CAST(round(abs(r.profit), 0) AS BIGINT) || ' LKR on ' || strftime(r.report_date, '%Y-%m-%d')
         || ' (' || r.trips || ' trips)' AS message,
       timezone('UTC', CAST(r.report_date AS TIMESTAMP)) AS sim_time
FROM reconciled r
WHERE r.is_unprofitable AND NOT EXISTS (
  SELECT 1 FROM alert_log a
  WHERE a.alert_type = 'UNPROFITABLE' AND a.vehicle_id = r.vehicle_id AND a.sim_time = timezone('UTC', CAST(r.report_date AS TIMESTAMP))
)""")

ZONE_PROFIT_SHARE_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body="""
SELECT report_date, main_zone, count(*) AS vehicles, sum(earnings) AS earnings, sum(total_cost) AS total_cost,
       sum(profit) AS profit, count(*) FILTER (WHERE is_unprofitable) AS loss_makers
FROM reconciled GROUP BY report_date, main_zone""")

VEHICLE_IDLE_COST_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, """
episodes AS (
  SELECT vehicle_id, min(event_time) AS idle_start,
         CAST((2 * (epoch_us(max(event_time)) - epoch_us(min(event_time))) + 60000000) // 120000000 AS BIGINT)
           AS idle_minutes,
         epoch_us(max(event_time)) - epoch_us(min(event_time)) >= 3600000000 AS reached
  FROM (
    SELECT *, rn - row_number() OVER (PARTITION BY vehicle_id, status = 'idle' ORDER BY rn) AS g
    FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
                                       ORDER BY event_time, broker_time, topic_partition, log_offset) AS rn
          FROM valid)
  )
  WHERE status = 'idle'
  GROUP BY vehicle_id, g
),
per_day AS (
  SELECT CAST(timezone('UTC', idle_start) AS DATE) AS report_date, vehicle_id, count(*) AS n,
         sum(idle_minutes) AS minutes, count(*) FILTER (WHERE reached) AS long_n
  FROM episodes GROUP BY 1, 2
)""", body="""
SELECT r.report_date, r.vehicle_id, coalesce(p.n, 0) AS idle_episodes, coalesce(p.minutes, 0) AS idle_minutes,
       coalesce(p.long_n, 0) AS long_idle_episodes, r.trips, r.earnings, r.total_cost, r.profit, r.is_unprofitable
FROM reconciled r LEFT JOIN per_day p USING (report_date, vehicle_id)""")

LOSS_STREAKS_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body="""
SELECT vehicle_id, min(report_date) AS first_day, max(report_date) AS last_day, count(*) AS days,
       CAST(-sum(profit) AS DECIMAL(14, 2)) AS loss, max(report_date) = max(latest) AS ongoing
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY report_date)
                - row_number() OVER (PARTITION BY vehicle_id, is_unprofitable ORDER BY report_date) AS island,
             max(report_date) OVER (PARTITION BY vehicle_id) AS latest
      FROM reconciled)
WHERE is_unprofitable GROUP BY vehicle_id, island""")

LOSS_BY_MAIN_ZONE_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body="""
SELECT report_date, main_zone, count(*) AS vehicles, sum(profit) AS loss, min(profit) AS worst
FROM reconciled WHERE is_unprofitable GROUP BY report_date, main_zone""")

UNPROFITABLE_VEHICLES_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body=f"""
SELECT row_number() OVER (ORDER BY profit, vehicle_id) AS pos, vehicle_id, trips, earnings, total_cost, profit,
       profit_margin, service_flag, count(*) OVER () AS losers
FROM reconciled WHERE report_date = DATE '{DEFAULT_DAY}' AND is_unprofitable""")

RECONCILIATION_CHECK_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body=f"""
SELECT DATE '{DEFAULT_DAY}' AS report_date, count(*) AS "rows", coalesce(sum(profit), 0) AS fleet_profit,
       count(*) FILTER (WHERE is_unprofitable) AS unprofitable, count(*) > 0 AS passed
FROM reconciled WHERE report_date = DATE '{DEFAULT_DAY}'""")

REPORT_EXPORT_SQL = with_ctes(READINGS_CTE, EXPENSE_CTE, RECONCILIATION_CTE, body="""
SELECT report_date, row_number() OVER (PARTITION BY report_date ORDER BY profit, vehicle_id) AS pos, vehicle_id,
       trips, earnings, distance_covered, fuel_cost, maintenance_cost, total_cost, profit, profit_margin,
       service_flag, is_unprofitable
FROM reconciled""")
