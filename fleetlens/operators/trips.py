"""Trips and distances from the readings.

Everything here is an aggregate that combines partial results: the first and
last reading of a kind is the least or greatest of the readings that are of
that kind.  A vehicle that sends a large share of all readings is spread over the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import exact_decimal, round_money
from ..functions.timecols import MICROS_PER_HOUR, interval_index, utc_date, utc_hour_of_day
from ..schemas import BIG_MONEY
from .state import ARRIVAL_ORDER

EVENT_ORDER = ("event_time", *ARRIVAL_ORDER)
KM_PER_DEGREE = 111.0


def trip_history(tagged: DataFrame) -> DataFrame:
    """One row per vehicle and trip: when and where it began, picked up and ended, its driver and fare.

    A trip is picked up at its first reading with status on_trip and ends at
    the last one with a fare; what it lacks is null.
    """

    def reading(kind: Column, *fields: str) -> Column:
        return F.when(kind, F.struct(*EVENT_ORDER, *fields))

    trips = tagged.where("vehicle_id IS NOT NULL AND trip_id IS NOT NULL").groupBy("vehicle_id", "trip_id").agg(
        F.min("event_time").alias("started_at"),
        F.min(reading(F.col("status") == "on_trip", "zone")).alias("pickup"),
        F.max(reading(F.col("fare").isNotNull(), "zone", "fare")).alias("end"),
        F.max(reading(F.col("driver_id").isNotNull(), "driver_id")).alias("driven"),
    )
    return trips.select(
        "vehicle_id", "trip_id", "driven.driver_id", "started_at",
        F.col("pickup.event_time").alias("picked_up_at"), F.col("pickup.zone").alias("pickup_zone"),
        F.col("end.event_time").alias("ended_at"), F.col("end.zone").alias("dropoff_zone"),
        round_money(exact_decimal(F.col("end.fare"))).alias("fare"),
    )


def zone_trip_flows(trips: DataFrame) -> DataFrame:
    """Completed trips and their fares by pickup zone, drop-off zone and UTC hour of the pickup."""
    done = trips.where("picked_up_at IS NOT NULL AND ended_at IS NOT NULL")
    hour = utc_hour_of_day(F.col("picked_up_at")).alias("hour_of_day")
    return done.groupBy("pickup_zone", "dropoff_zone", hour).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").cast(BIG_MONEY).alias("earnings")
    )


def driven_distances(tagged: DataFrame) -> DataFrame:
    """(report_date, vehicle_id, driven_km): the way between the positions of each vehicle on each UTC day.

    Neighbours are found hour by hour.  Each hour keeps its first and last
    position, and the ways between the hours are added to those within them, so that
    no task sees more than one hour of a vehicle.
    """
    placed = tagged.where("vehicle_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL")
    hours = ("report_date", "vehicle_id", "hour")

    def way(a: Column, b: Column) -> Column:
        return KM_PER_DEGREE * F.hypot(b["lat"] - a["lat"], b["lon"] - a["lon"])

    position = F.struct(*EVENT_ORDER, "lat", "lon")
    within = Window.partitionBy(*hours).orderBy("position")
    per_hour = (
        placed.select(
            utc_date(F.col("event_time")).alias("report_date"), "vehicle_id",
            interval_index(F.col("event_time"), MICROS_PER_HOUR).alias("hour"), position.alias("position"),
        )
        .withColumn("way", way(F.lag("position").over(within), F.col("position")))
        .groupBy(*hours)
        .agg(F.coalesce(F.sum("way"), F.lit(0.0)).alias("way"), F.min("position").alias("first"), F.max("position").alias("last"))
    )
    day = Window.partitionBy("report_date", "vehicle_id").orderBy("hour")
    between = F.coalesce(way(F.lag("last").over(day), F.col("first")), F.lit(0.0))
    return per_hour.withColumn("between", between).groupBy("report_date", "vehicle_id").agg(F.sum(F.col("way") + F.col("between")).alias("driven_km"))


def claimed_distance_audit(profit: DataFrame, tagged: DataFrame) -> DataFrame:
    """The distance that expenses claim for each vehicle-day beside the one that its positions show."""
    ratio = F.when(F.col("driven_km") > 0, F.col("distance_covered").cast("double") / F.col("driven_km"))
    return profit.join(driven_distances(tagged), ["report_date", "vehicle_id"], "left").select(
        "report_date", "vehicle_id", "distance_covered", "driven_km", ratio.alias("claim_ratio")
    )
