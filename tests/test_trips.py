"""Trips and driven distances on small cases: midnight, a fare sent again, one very busy vehicle."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.trips import claimed_distance_audit, driven_distances, trip_history, zone_trip_flows
from fleetlens.plans import trips as plans

from .compare import assert_same

SCHEMA = (
    "vehicle_id string, trip_id string, driver_id string, status string, zone string, lat double, lon double, fare double, "
    "event_time timestamp, broker_time timestamp, topic_partition int, log_offset long"
)
START = datetime(2025, 9, 3, 23, 50)


def reading(offset: int, minutes: float, **fields) -> tuple:
    row = dict.fromkeys(("vehicle_id", "trip_id", "driver_id", "status", "zone", "lat", "lon", "fare")) | {"vehicle_id": "V1"} | fields
    at = START + timedelta(minutes=minutes)
    return (*row.values(), at, at, 0, offset)


def test_a_trip_across_midnight_with_its_fare_sent_twice(spark):
    rows = [
        reading(0, 0, trip_id="T", driver_id="D1", status="enroute", zone="A"),
        reading(1, 5, trip_id="T", status="on_trip", zone="B"),
        reading(2, 20, trip_id="T", driver_id="D2", status="on_trip", zone="C", fare=12.345),
        reading(3, 20, trip_id="T", driver_id="D2", status="on_trip", zone="C", fare=12.345),
        reading(4, 3, trip_id="U", status="enroute", zone="A"),
        reading(5, 3, status="idle"), reading(6, 3, vehicle_id=None, trip_id="T", fare=1.0),
    ]
    trips = trip_history(spark.createDataFrame(rows, SCHEMA))
    done, begun = sorted(trips.collect(), key=lambda r: r.trip_id)
    minute = lambda k: START + timedelta(minutes=k)
    assert tuple(done)[2:8] == ("D2", minute(0), minute(5), "B", minute(20), "C") and str(done.fare) == "12.35"
    assert (begun.driver_id, begun.picked_up_at, begun.ended_at, begun.fare) == (None, None, None, None)
    flow = zone_trip_flows(trips).collect()
    assert [(r.pickup_zone, r.dropoff_zone, r.hour_of_day, r.trips, str(r.earnings)) for r in flow] == [("B", "C", 23, 1, "12.35")]


def test_distances_equal_an_ordered_sum(spark):
    draw = random.Random(4)
    rows = [reading(k, draw.randrange(4000), vehicle_id="BUSY" if k % 3 else f"V{k % 7}", lat=draw.choice([None, draw.random()]), lon=draw.random()) for k in range(6000)]
    rows.append(reading(9999, 0, vehicle_id="ONE", lat=1.0, lon=1.0))
    days: dict = {}
    for row in sorted(rows, key=lambda r: r[8:]):
        if row[5] is not None:
            days.setdefault((row[8].date(), row[0]), []).append(row[5:7])
    want = {key: sum(111 * math.dist(a, b) for a, b in zip(way, way[1:])) for key, way in days.items()}
    table = spark.createDataFrame(rows, SCHEMA)
    got = {(r.report_date, r.vehicle_id): r.driven_km for r in driven_distances(table).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], abs_tol=1e-9) for k in want)
    claims = spark.createDataFrame([(START.date(), v, 5) for v in ("ONE", "NONE")], "report_date date, vehicle_id string, distance_covered int")
    assert {r.vehicle_id: (r.driven_km, r.claim_ratio) for r in claimed_distance_audit(claims, table).collect()} == {"ONE": (0.0, None), "NONE": (None, None)}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_claimed_distances_match_reference_sql(spark, request, dataset):
    data = request.getfixturevalue(dataset)
    rounded = {c: F.round(c, 6) for c in ("driven_km", "claim_ratio")}
    assert_same(plans.claimed_distance_audit(spark, data).withColumns(rounded), data, plans.CLAIMED_DISTANCE_AUDIT_SQL)
