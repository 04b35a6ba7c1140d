"""Daily per-vehicle profitability: revenue from the lake against validated costs.

Revenue and zone shares are grouped aggregates (partial aggregation on the
map side, so a vehicle sending a large share of all readings costs no more
than any other), and the cost and revenue sides meet in one full outer join
keyed by (report_date, vehicle_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import money_sum, ratio_half_up, round_money
from ..schemas import DISTANCE, MARGIN, MONEY, PROFIT_COLUMNS


def vehicle_trip_earnings(lake: DataFrame) -> DataFrame:
    """Per (event_date, vehicle_id): distinct completed trips and exact fare sum."""
    fares = lake.where(F.col("fare").isNotNull() & F.col("vehicle_id").isNotNull())
    return fares.groupBy("event_date", "vehicle_id").agg(
        F.count_distinct("trip_id").alias("trips"),
        round_money(money_sum(F.col("fare"))).alias("earnings"),
    )


def dominant_zone(lake: DataFrame) -> DataFrame:
    """Per (event_date, vehicle_id): the zone with most readings (ties: first name)."""
    per_zone = (
        lake.where(F.col("vehicle_id").isNotNull())
        .groupBy("event_date", "vehicle_id", "zone")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # min over (-count, zone) picks the largest count, then the smallest name.
    best = per_zone.groupBy("event_date", "vehicle_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("zone").alias("zone"))).alias("b"),
        F.sum("n").alias("readings"),
    )
    return best.select(
        "event_date", "vehicle_id",
        F.col("b.zone").alias("main_zone"),
        (-F.col("b.neg")).alias("zone_readings"),
        F.col("readings").cast("long").alias("readings"),
    )


def cost_revenue_join(costs: DataFrame, earnings: DataFrame) -> DataFrame:
    """Full outer join of cost rows and trip earnings on (report_date, vehicle_id)."""
    revenue = earnings.withColumnRenamed("event_date", "report_date")
    return costs.join(revenue, ["report_date", "vehicle_id"], "full_outer").select(
        "report_date", "vehicle_id", "trips", "earnings", "fuel_cost", "maintenance_cost",
        "distance_covered", "service_flag",
    )


def attach_main_zone(joined: DataFrame, zones: DataFrame) -> DataFrame:
    """Left join of each reconciled vehicle-day to its dominant zone (null if none)."""
    mz = zones.select(F.col("event_date").alias("report_date"), "vehicle_id", "main_zone")
    return joined.join(mz, ["report_date", "vehicle_id"], "left")


def _cents(c):
    """A 2-decimal money column as an integral number of cents."""
    return (c * 100).cast("decimal(38,0)")


def profit_metrics(joined: DataFrame) -> DataFrame:
    """Zero-fill a vehicle-day and derive total cost, profit, margin and the loss flag."""
    zero = F.lit(0).cast(MONEY)
    earnings = round_money(F.coalesce(F.col("earnings"), zero))
    fuel = F.coalesce(F.col("fuel_cost"), zero).cast(MONEY)
    maint = F.coalesce(F.col("maintenance_cost"), zero).cast(MONEY)
    filled = joined.select(
        "*",
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("_trips"),
        earnings.alias("_earnings"),
        fuel.alias("_fuel"),
        maint.alias("_maint"),
    )
    total = round_money(F.col("_fuel") + F.col("_maint"))
    profit = round_money(F.col("_earnings") - total)
    margin = F.when(
        F.col("_earnings") > 0,
        ratio_half_up(_cents(profit), _cents(F.col("_earnings")), 4, 12).cast(MARGIN),
    )
    extra = [c for c in ("main_zone",) if c in joined.columns]
    return filled.select(
        "report_date", "vehicle_id", *extra,
        F.col("_trips").alias("trips"),
        F.col("_earnings").alias("earnings"),
        F.col("distance_covered").cast(DISTANCE).alias("distance_covered"),
        F.col("_fuel").alias("fuel_cost"),
        F.col("_maint").alias("maintenance_cost"),
        total.alias("total_cost"),
        profit.alias("profit"),
        margin.alias("profit_margin"),
        F.coalesce(F.col("service_flag"), F.lit(False)).alias("service_flag"),
        (profit < 0).alias("is_unprofitable"),
    )


def reconcile(lake: DataFrame, costs: DataFrame, days: DataFrame) -> DataFrame:
    """Daily profitability of the given cost days.

    `lake` rows outside `days` are skipped by a semi join on event_date, which
    becomes partition pruning when the lake is read from its folder.
    """
    day_lake = lake.join(F.broadcast(days.withColumnRenamed("report_date", "event_date")), "event_date", "left_semi")
    day_costs = costs.join(F.broadcast(days), "report_date", "left_semi")
    joined = cost_revenue_join(day_costs, vehicle_trip_earnings(day_lake))
    with_zone = attach_main_zone(joined, dominant_zone(day_lake))
    return profit_metrics(with_zone).select(*PROFIT_COLUMNS)


def loss_streaks(reconciled: DataFrame) -> DataFrame:
    """One row per longest run of successive loss-making days of a vehicle.

    Days without a row don't break a run, days without a loss do.  A run is
    ongoing if it holds the vehicle's latest row.  The window holds one row
    per day of a vehicle.
    """
    vehicle = Window.partitionBy("vehicle_id")
    numbered = reconciled.select(
        "vehicle_id", "report_date", "profit", "is_unprofitable",
        F.count_if(~F.col("is_unprofitable")).over(vehicle.orderBy("report_date")).alias("run"),
        F.max("report_date").over(vehicle).alias("latest"),
    )
    return numbered.where("is_unprofitable").groupBy("vehicle_id", "run").agg(
        F.min("report_date").alias("first_day"),
        F.max("report_date").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        (-F.sum("profit")).cast("decimal(14,2)").alias("loss"),
        (F.max("report_date") == F.max("latest")).alias("ongoing"),
    ).drop("run")
