"""Declared rules of the stored state and alert tables, reported as violation rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import SEVERITIES, STATUSES


@dataclass(frozen=True)
class TableRules:
    """Not-null, unique, max-length and allowed-value rules of one table."""

    key: str
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_length: tuple[tuple[str, int], ...] = ()
    allowed: tuple[tuple[str, tuple[str, ...], bool], ...] = ()  # (column, values, null allowed)


VEHICLE_STATE_RULES = TableRules(
    key="vehicle_id",
    not_null=("vehicle_id", "last_event_ts", "updated_at"),
    unique=("vehicle_id",),
    max_length=(("vehicle_id", 10), ("driver_id", 10), ("zone", 20)),
    allowed=(("status", STATUSES, True),),
)

ALERT_RULES = TableRules(
    key="alert_id",
    not_null=("alert_id", "alert_type", "message", "created_at", "resolved"),
    unique=("alert_id",),
    max_length=(("alert_type", 30), ("vehicle_id", 10), ("zone", 20)),
    allowed=(("severity", SEVERITIES, False),),
)


def _violations(df: DataFrame, table: str, rules: TableRules) -> DataFrame:
    key = F.col(rules.key).cast("string")
    checks: list[Column] = []

    def check(column: str, rule: str, broken: Column) -> None:
        checks.append(F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))))

    for c in rules.not_null:
        check(c, "not_null", F.col(c).isNull())
    for c in rules.unique:
        df = df.withColumn(f"_dup_{c}", F.count(F.lit(1)).over(Window.partitionBy(c)) > 1)
        check(c, "unique", F.col(c).isNotNull() & F.col(f"_dup_{c}"))
    for c, n in rules.max_length:
        check(c, "max_length", F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)))
    for c, values, nullable in rules.allowed:
        bad = ~F.col(c).isin(*values)
        check(c, "allowed_values", F.coalesce(bad, F.lit(not nullable)))
    flagged = df.select(key.alias("row_key"), F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
    return flagged.select(F.lit(table).alias("table_name"), "row_key", "v.column_name", "v.rule")


def constraint_check(vehicle_state: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per broken rule and row of the state and alert tables."""
    return _violations(vehicle_state, "vehicle_state", VEHICLE_STATE_RULES).unionByName(
        _violations(alerts, "alert_log", ALERT_RULES)
    )
