"""The reconciliation of cost days with all its side outputs.

`reconcile_days` is the one job behind every way to start it: for all days at
once, for the day before a given time, for the days of files that have just
landed, and for days whose rejected files came again corrected.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import expense_file_date
from ..functions.timecols import utc_literal
from ..operators import views as vw
from ..operators.expenses import clean_lines, expense_quarantine, passed_cost_rows
from ..operators.lake import lake_rows
from ..operators.profit import reconcile
from ..schemas import PROFIT_COLUMNS
from ..session import scratch_path, working_table
from ..sources.alert_table import AlertTable
from ..sources.keyed_table import read_partitions, replace_partitions, upsert_partitions
from ..sources.lake import append_to_lake, read_lake
from ..sources.report import write_day_reports
from ..streaming.expense_arrivals import start_expense_arrivals
from ..streaming.heartbeats import record_heartbeat
from . import inputs


@dataclass(frozen=True)
class ReconciliationTables:
    """Where the job keeps its tables: all under one shared folder, but for the alerts, which the streams share."""

    spark: SparkSession
    root: str
    alerts: AlertTable

    def at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def profitability(self) -> DataFrame:
        """One row per (report_date, vehicle_id), with `reconciled_at`, up to when files and messages counted."""
        return self.spark.read.parquet(self.at("daily_vehicle_profitability")).select(*PROFIT_COLUMNS, "reconciled_at")

    def quarantine(self) -> DataFrame:
        """The files that failed the gate when their day was last reconciled."""
        return read_partitions(self.spark, self.at("expense_quarantine"), "file_name")


def new_tables(spark: SparkSession, data_dir: str) -> tuple[ReconciliationTables, str]:
    """Tables of the job in a fresh folder, with the stored alerts, and a lake that holds all readings."""
    root = scratch_path(spark, "reconciliation")
    append_to_lake(lake_rows(inputs.tagged(spark, data_dir), "broker_time"), f"{root}/lake", "all")
    alerts = AlertTable(spark, f"{root}/alerts").create(inputs.alert_log(spark, data_dir))
    return ReconciliationTables(spark, root, alerts), f"{root}/lake"


def landings(lines: DataFrame) -> DataFrame:
    """(report_date, landed_at) of the cost days named by expense files: when the last file of each landed."""
    dated = lines.select(expense_file_date(F.col("file_name")).alias("report_date"), "landed_at")
    return dated.where("report_date IS NOT NULL").groupBy("report_date").agg(F.max("landed_at").alias("landed_at"))


def reconcile_days(
    tables: ReconciliationTables, lake: DataFrame, lines: DataFrame, days: DataFrame, component: str = "batch_job"
) -> DataFrame:
    """Reconcile `days` (report_date, landed_at) and bring every table up to date.

    `lines` has all expense files of these days.  Readings count if they had
    arrived (`broker_time`) by the day's `landed_at`; a null time means all.
    Failing files go to the quarantine and leave it once they pass.  The
    profitability table is upserted, missing loss alerts are raised, each
    day's report is written anew.  Returns the post-load check of each day.
    A run that is repeated changes nothing.
    """
    spark = tables.spark
    with working_table(spark, days, "days") as days:
        # The dates are few and known here, so the lake is pruned to their partitions before anything runs.
        wanted = [row.report_date for row in days.select("report_date").distinct().collect()]
        until = F.broadcast(days.select(F.col("report_date").alias("event_date"), "landed_at"))
        arrived = F.col("landed_at").isNull() | (F.col("broker_time") <= F.col("landed_at"))
        known = lake.where(F.col("event_date").isin(wanted)).join(until, "event_date").where(arrived)
        known = known.select("event_date", "vehicle_id", "trip_id", "fare", "zone")
        with working_table(spark, known, "day-lake") as day_lake:
            profit = reconcile(day_lake, passed_cost_rows(lines), days.select("report_date")).join(F.broadcast(days), "report_date")
            profit = profit.withColumnRenamed("landed_at", "reconciled_at")
            upsert_partitions(
                spark, tables.at("daily_vehicle_profitability"), profit, ["report_date", "vehicle_id"], "report_date"
            )
        replace_partitions(expense_quarantine(lines), tables.at("expense_quarantine"), "report_date", days)
        stored = tables.profitability().where(F.col("report_date").isin(wanted))
        tables.alerts.add_losses(stored)
        run = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}"
        write_day_reports(spark, vw.report_rows(stored), tables.at(f"reports/run-{run}"))
        checks = vw.reconciliation_checks(stored, days).collect()
    record_heartbeat(spark, tables.at("heartbeats"), component, sum(check["rows"] for check in checks), 0)
    return spark.createDataFrame(checks, vw.CHECK_SCHEMA)


def reconcile_all(tables: ReconciliationTables, lake_path: str, lines: DataFrame) -> DataFrame:
    """Reconcile every day that an expense file names, from all readings in the lake."""
    days = landings(lines).withColumn("landed_at", F.lit(None).cast("timestamp"))
    return reconcile_days(tables, read_lake(tables.spark, lake_path, "broker_time"), lines, days)


def files_of(lines: DataFrame, day: _dt.date) -> DataFrame:
    return lines.where(expense_file_date(F.col("file_name")) == F.lit(day))


def reconcile_day_before(tables: ReconciliationTables, lake_path: str, lines: DataFrame, as_of: str) -> DataFrame | None:
    """Reconcile the UTC day before `as_of`, or return None as long as files are missing.

    A day is complete when every depot (folder) that sent a file for the day
    before it has sent one for the day.
    """
    day = _dt.datetime.fromisoformat(as_of).date() - _dt.timedelta(days=1)
    depot = F.regexp_extract("file_name", "^(.*)/", 1).alias("depot")
    landed = lines.where(F.col("landed_at") <= utc_literal(as_of))
    own = files_of(landed, day)
    late = files_of(lines, day - _dt.timedelta(days=1)).select(depot).subtract(own.select(depot))
    if own.isEmpty() or not late.isEmpty():
        return None
    days = tables.spark.createDataFrame([(day, None)], "report_date date, landed_at timestamp")
    return reconcile_days(tables, read_lake(tables.spark, lake_path, "broker_time"), own, days)


def start_reconcile_on_arrival(
    tables: ReconciliationTables,
    arriving_lines: DataFrame,
    lake_path: str,
    trigger: str | None = "1 minute",
    available_now: bool = False,
) -> StreamingQuery:
    """Reconcile the day of every expense file as it lands, from what has arrived by then.

    Files that land together start one run per day, at the last of them: an
    earlier run of the same day would be replaced by it anyway.
    """

    def on_days(lines: DataFrame, batch_id: int) -> None:
        lake = read_lake(tables.spark, lake_path, "broker_time")
        reconcile_days(tables, lake, lines, landings(lines), component="batch_on_arrival")

    return start_expense_arrivals(
        tables.spark, arriving_lines, tables.at("expense_arrivals"), tables.at("arrivals_checkpoint"), on_days, trigger, available_now
    )


def rerun_corrected(tables: ReconciliationTables, lake_path: str, lines: DataFrame, corrected: DataFrame) -> DataFrame:
    """Take in corrected expense files and reconcile their days again; returns the table, `rerun` marking these days.

    A corrected file takes the place of the file with the same name in `lines`
    and passes the same gate.
    """
    spark = tables.spark
    name = expense_file_date(F.col("file_name"))
    with working_table(spark, clean_lines(corrected), "corrected-lines") as corrected:
        wanted = [row.report_date for row in landings(corrected).collect()]
        standing = lines.where(name.isin(wanted)).join(corrected.select("file_name").distinct(), "file_name", "left_anti")
        current = standing.select(*corrected.columns).unionByName(corrected)
        with working_table(spark, current, "current-lines") as current:
            if wanted:
                days = landings(current).withColumn("landed_at", F.lit(None).cast("timestamp"))
                reconcile_days(tables, read_lake(spark, lake_path, "broker_time"), current, days)
    return tables.profitability().drop("reconciled_at").withColumn("rerun", F.col("report_date").isin(wanted))
