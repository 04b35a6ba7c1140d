"""Shared inputs derived from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.expenses import expense_days, passed_cost_rows
from ..operators.lake import lake_rows, tagged_readings
from ..operators.profit import reconcile
from ..session import materialize
from ..sources.broker import stored_messages
from ..tables import (
    ALERT_LOG,
    EXPENSE_LINES,
    HEARTBEAT_LOG,
    TELEMETRY_MSGS,
    VEHICLE_STATE,
    ZONE_BOXES,
    read_table,
    table_path,
)


def msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TELEMETRY_MSGS)


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table as a stream, from its first row."""
    return stored_messages(spark, table_path(data_dir, TELEMETRY_MSGS))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ZONE_BOXES)


def expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPENSE_LINES)


def vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VEHICLE_STATE)


def alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ALERT_LOG)


def heartbeat_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HEARTBEAT_LOG)


def tagged(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """Zone-tagged readings of all telemetry messages.

    With `reuse`, the readings are written once to the checkpoint folder, for
    jobs that read them more than once.
    """
    df = tagged_readings(msgs(spark, data_dir), zones(spark, data_dir))
    return materialize(spark, df, "readings") if reuse else df


def lake(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """Lake rows of all telemetry messages."""
    df = lake_rows(tagged(spark, data_dir))
    return materialize(spark, df, "lake") if reuse else df


def reconciliation(spark: SparkSession, data_dir: str, msgs_df: DataFrame | None = None) -> DataFrame:
    """Daily profitability of every cost day named by an expense file.

    The lake rows of the cost days feed two aggregates (trip earnings and
    dominant zone); they are written once and read by both.
    """
    lines = expense_lines(spark, data_dir)
    m = msgs(spark, data_dir) if msgs_df is None else msgs_df
    days = expense_days(lines)
    lake_df = lake_rows(tagged_readings(m, zones(spark, data_dir)))
    day_lake = lake_df.join(
        F.broadcast(days.withColumnRenamed("report_date", "event_date")), "event_date", "left_semi"
    )
    return reconcile(materialize(spark, day_lake, "day-lake"), passed_cost_rows(lines), days)
