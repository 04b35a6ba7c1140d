"""Read-side views: fleet snapshot, vehicle list, day reports, roll-ups, idle spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import minutes_half_up, ratio_half_up
from ..functions.scan import exclusive_prefix_max, ordered_positions
from ..functions.timecols import MICROS_PER_HOUR, interval_index, utc_date
from ..schemas import BIG_MONEY, CURRENCY, REPORT_COLUMNS
from .state import ARRIVAL_ORDER



def _worst_first() -> tuple[F.Column, F.Column]:
    return F.col("profit").asc(), F.col("vehicle_id").asc()


def vehicle_list(state: DataFrame, status: str | None = None) -> DataFrame:
    """Stored state ordered by vehicle, with minutes idle and 1-based pos.

    Positions come from a range-partitioned numbering, so the listing is
    never gathered into one task.
    """
    rows = state if status is None else state.where(F.col("status") == F.lit(status))
    idle_minutes = F.when(F.col("idle_since").isNotNull(), minutes_half_up(F.col("last_event_ts"), F.col("idle_since")))
    numbered = ordered_positions(rows, [F.col("vehicle_id").asc()])
    return numbered.select(
        "pos", "vehicle_id", "driver_id", "zone", "status", "lat", "lon", "idle_since",
        "last_event_ts", idle_minutes.alias("idle_minutes"),
    )


def fleet_snapshot(state: DataFrame) -> DataFrame:
    """One row: fleet size, status counts, active vehicles, idle ratio, utilization."""
    agg = state.agg(
        F.count(F.lit(1)).alias("fleet_size"),
        F.count_if(F.col("status") == "on_trip").alias("on_trip"),
        F.count_if(F.col("status") == "enroute").alias("enroute"),
        F.count_if(F.col("status") == "idle").alias("idle"),
        F.max("last_event_ts").alias("sim_time"),
    )
    size = F.col("fleet_size")
    active = F.col("on_trip") + F.col("enroute")
    return agg.select(
        "fleet_size", "on_trip", "enroute", "idle",
        active.alias("active_vehicles"),
        F.when(size > 0, ratio_half_up(F.col("idle"), size, 4, 5)).alias("idle_ratio"),
        F.when(size > 0, ratio_half_up(active, size, 4, 5)).alias("utilization"),
        "sim_time",
    )


def _day(profit: DataFrame, day: str) -> DataFrame:
    return profit.where(F.col("report_date") == F.lit(day).cast("date"))


def _worst_first_pos(df: DataFrame) -> DataFrame:
    """Add pos: 1-based position within the day, worst profit first (ties by vehicle)."""
    return ordered_positions(df, [F.col("report_date").asc(), *_worst_first()], group=["report_date"])


def day_profitability(profit: DataFrame, day: str) -> DataFrame:
    """One day's vehicles, worst profit first, with 1-based pos."""
    return _worst_first_pos(_day(profit, day)).select(
        "pos", "vehicle_id", "trips", "earnings", "distance_covered", "fuel_cost",
        "maintenance_cost", "total_cost", "profit", "profit_margin", "service_flag", "is_unprofitable",
    )


def unprofitable_vehicles(profit: DataFrame, day: str) -> DataFrame:
    """One day's loss makers, worst first, with their count on every row."""
    losers = _day(profit, day).where("is_unprofitable")
    count = losers.select(F.count(F.lit(1))).scalar()
    return _worst_first_pos(losers).select(
        "pos", "vehicle_id", "trips", "earnings", "total_cost", "profit",
        "profit_margin", "service_flag", count.alias("losers"),
    )


def day_summary(profit: DataFrame, day: str) -> DataFrame:
    """One row of headline numbers for a day (zeros when it has no rows)."""
    zero = F.lit(0).cast(BIG_MONEY)
    return _day(profit, day).agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if("is_unprofitable").alias("unprofitable"),
        F.coalesce(F.sum("earnings"), zero).cast(BIG_MONEY).alias("fleet_earnings"),
        F.coalesce(F.sum("total_cost"), zero).cast(BIG_MONEY).alias("fleet_cost"),
        F.coalesce(F.sum("profit"), zero).cast(BIG_MONEY).alias("fleet_profit"),
    ).select(F.lit(day).cast("date").alias("report_date"), "*")


def reconciliation_check(profit: DataFrame, day: str) -> DataFrame:
    """Post-load check of a day: row count, fleet profit, loss count, passed."""
    s = day_summary(profit, day)
    return s.select(
        "report_date",
        F.col("vehicles").alias("rows"),
        "fleet_profit",
        "unprofitable",
        (F.col("vehicles") > 0).alias("passed"),
    )


CHECK_SCHEMA = "report_date date, rows long, fleet_profit decimal(14,2), unprofitable long, passed boolean"


def reconciliation_checks(profit: DataFrame, days: DataFrame) -> DataFrame:
    """As `reconciliation_check`, for every `report_date` of `days`; days without rows fail."""
    found = profit.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("profit").alias("fleet_profit"), F.count_if("is_unprofitable").alias("unprofitable")
    )
    rows = F.coalesce("rows", F.lit(0))
    return days.select("report_date").distinct().join(found, "report_date", "left").select(
        "report_date", rows.alias("rows"),
        F.coalesce("fleet_profit", F.lit(0)).cast(BIG_MONEY).alias("fleet_profit"),
        F.coalesce("unprofitable", F.lit(0)).alias("unprofitable"),
        (rows > 0).alias("passed"),
    )


def daily_rollup(profit: DataFrame) -> DataFrame:
    """Per reconciled day: vehicles, fleet profit, loss makers; newest first with pos."""
    per_day = profit.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("profit").cast(BIG_MONEY).alias("fleet_profit"),
        F.count_if("is_unprofitable").alias("unprofitable"),
    )
    pos = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("report_date").desc())).cast("long")
    return per_day.select(pos.alias("pos"), "report_date", "vehicles", "fleet_profit", "unprofitable")


def report_rows(profit: DataFrame) -> DataFrame:
    """Report rows of every day: report_date, pos within the day, the 11 report columns."""
    return _worst_first_pos(profit).select("report_date", "pos", *REPORT_COLUMNS)


def vehicle_period_profit(profit: DataFrame) -> DataFrame:
    """Per vehicle over all days: days, loss days, trips, earnings, cost, profit, service days."""
    return profit.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("is_unprofitable").alias("loss_days"),
        F.sum("trips").cast("long").alias("trips"),
        F.sum("earnings").cast(BIG_MONEY).alias("earnings"),
        F.sum("total_cost").cast(BIG_MONEY).alias("total_cost"),
        F.sum("profit").cast(BIG_MONEY).alias("profit"),
        F.count_if("service_flag").alias("service_days"),
    )


def loss_makers(profit: DataFrame) -> DataFrame:
    """Loss-making vehicle-days with their main zone."""
    return profit.where("is_unprofitable").select(
        "report_date", "vehicle_id", "main_zone", "trips", "earnings", "total_cost", "profit", "service_flag"
    )


def loss_by_main_zone(losses: DataFrame) -> DataFrame:
    """Per (day, main zone): loss-making vehicles, summed loss, worst profit."""
    return losses.groupBy("report_date", "main_zone").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("profit").cast(BIG_MONEY).alias("loss"),
        F.min("profit").alias("worst"),
    )


def idle_episodes(valid: DataFrame, minutes: int = 60) -> DataFrame:
    """Every maximal run of consecutive idle readings per vehicle.

    Readings are ordered by (event_time, broker_time, topic_partition,
    log_offset).  An idle reading belongs to the run that starts after the
    last non-idle reading before it; that reading's order key is found with
    a two-level prefix maximum (per vehicle-hour, then across hours), so a
    vehicle with a very large share of readings is still split across tasks.
    """
    order = ["event_time", *ARRIVAL_ORDER]
    key = F.struct(*order)
    marked = valid.withColumn("_busy_key", F.when(F.col("status") != "idle", key))
    block = interval_index(F.col("event_time"), MICROS_PER_HOUR)
    scanned = exclusive_prefix_max(marked, ["vehicle_id"], order, "_busy_key", block, "_after")
    idle = scanned.where(F.col("status") == "idle")
    runs = idle.groupBy("vehicle_id", "_after").agg(
        F.min(F.struct(key.alias("k"), F.col("zone"))).alias("first"),
        F.max("event_time").alias("idle_end"),
        F.count(F.lit(1)).alias("readings"),
    )
    start = F.col("first.k.event_time")
    span = F.unix_micros(F.col("idle_end")) - F.unix_micros(start)
    return runs.select(
        "vehicle_id",
        start.alias("idle_start"),
        "idle_end",
        "readings",
        minutes_half_up(F.col("idle_end"), start).alias("idle_minutes"),
        F.col("first.zone").alias("zone"),
        (span >= minutes * 60_000_000).alias("reached"),
    )


def realtime_overview(snapshot: DataFrame, latest: DataFrame, total: DataFrame, currency: str = CURRENCY) -> DataFrame:
    """One row: fleet utilization plus the latest window per zone and their earnings.

    The per-zone windows (one per zone) and the total are scalar subqueries.
    """
    zones = latest.select(
        F.array_sort(
            F.collect_list(F.struct("zone", "window_start", "trips_per_hour", "idle_ratio", "earnings"))
        )
    ).scalar()
    total_earnings = total.select("total_earnings").scalar()
    return snapshot.select(
        F.lit(currency).alias("currency"),
        "sim_time", "fleet_size", "active_vehicles", "idle_ratio", "utilization",
        total_earnings.alias("total_earnings"),
        zones.alias("zones"),
    )


def vehicle_idle_cost(profit: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per reconciled vehicle-day: idle spells started that UTC day next to cost and profit.

    Shows whether time spent idle explains a loss: idle_minutes sums the
    spells' lengths, long_idle_episodes counts spells that reached the alert
    threshold; a vehicle-day without spells has zeros.
    """
    per_day = episodes.groupBy(utc_date(F.col("idle_start")).alias("report_date"), "vehicle_id").agg(
        F.count(F.lit(1)).alias("idle_episodes"),
        F.sum("idle_minutes").alias("idle_minutes"),
        F.count_if("reached").alias("long_idle_episodes"),
    )
    return profit.join(per_day, ["report_date", "vehicle_id"], "left").select(
        "report_date", "vehicle_id",
        F.coalesce(F.col("idle_episodes"), F.lit(0)).cast("long").alias("idle_episodes"),
        F.coalesce(F.col("idle_minutes"), F.lit(0)).cast("long").alias("idle_minutes"),
        F.coalesce(F.col("long_idle_episodes"), F.lit(0)).cast("long").alias("long_idle_episodes"),
        "trips", "earnings", "total_cost", "profit", "is_unprofitable",
    )


def zone_profit_share(profit: DataFrame) -> DataFrame:
    """Per (day, main zone): vehicles, earnings, cost, profit and loss makers of all reconciled rows."""
    return profit.groupBy("report_date", "main_zone").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("earnings").cast(BIG_MONEY).alias("earnings"),
        F.sum("total_cost").cast(BIG_MONEY).alias("total_cost"),
        F.sum("profit").cast(BIG_MONEY).alias("profit"),
        F.count_if("is_unprofitable").alias("loss_makers"),
    )
