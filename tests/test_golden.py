"""Small hand-built cases for the exact rules: zones, time parsing, expenses, profit, health."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetlens.functions.numeric import ratio_half_up
from fleetlens.functions.timecols import parse_local_iso_utc, utc_date
from fleetlens.operators import expenses as ex
from fleetlens.operators import health as hl
from fleetlens.operators.decode import readings
from fleetlens.operators.profit import profit_metrics
from fleetlens.operators.zones import zone_nearest, zone_tag

UTC = dt.timezone.utc
BOXES = [
    ("Fort", 1, 6.893000000000001, 6.948, 79.836, 79.8655),
    ("Borella", 2, 6.893000000000001, 6.948, 79.8655, 79.895),
    ("Kollupitiya", 3, 6.838, 6.893000000000001, 79.836, 79.8655),
    ("Dehiwala", 4, 6.838, 6.893000000000001, 79.8655, 79.895),
]
BOX_SCHEMA = "zone string, priority int, lat_min double, lat_max double, lon_min double, lon_max double"


def _zones(spark):
    return spark.createDataFrame(BOXES, BOX_SCHEMA)


def test_zone_tag_edges_priority_and_unknown(spark):
    pts = spark.createDataFrame(
        [(1, 6.893, 79.8655), (2, 7.0, 79.85), (3, None, 79.85), (4, 6.92, 79.8655), (5, 6.9, 79.85)],
        "id int, lat double, lon double",
    )
    got = {r.id: r.zone for r in zone_tag(pts, _zones(spark)).collect()}
    assert got == {1: "Kollupitiya", 2: "Unknown", 3: "Unknown", 4: "Fort", 5: "Fort"}


def test_zone_nearest_takes_the_closest_centre(spark):
    pts = spark.createDataFrame([(1, 7.0, 79.85), (2, None, 79.85), (3, 6.85, 79.88)], "id int, lat double, lon double")
    got = {r.id: r.zone for r in zone_nearest(pts, _zones(spark)).collect()}
    assert got == {1: "Fort", 2: "Unknown", 3: "Dehiwala"}


def test_parse_local_iso_utc_is_strict_and_zone_independent(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2025-09-03T08:00:00", "2025-09-03T08:00:00.5", "2025-09-31T08:00:00", "2025-09-03T24:61:00",
                 "n/a", "", None, "2025-09-03T08:00:00Z", "2025-09-03T08:00:60", "2025-09-03T08:00:00.1234567"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        rows = df.select(F.unix_micros(parse_local_iso_utc(F.col("t"))).alias("us"),
                         utc_date(parse_local_iso_utc(F.col("t"))).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    base = int(dt.datetime(2025, 9, 3, 8, tzinfo=UTC).timestamp()) * 1_000_000
    assert [r.us for r in rows] == [base, base + 500_000] + [None] * 8
    assert rows[0].d == dt.date(2025, 9, 3)


def test_decode_rejects_wrong_types_and_keeps_text(spark):
    # Payloads made up for the test: one well-formed, others broken or mistyped.
    msgs = spark.createDataFrame(
        [
            ("k", '{"vehicle_id":"V1","status":"idle","lat":6.9,"lon":79.85,"timestamp":"2025-09-03T08:00:00"}', 0, 1),
            ("k", '{"vehicle_id":5,"status":" IDLE","lat":"6.9","timestamp":"2025-09-03T08:00:00"}', 0, 2),
            ("k", '{"vehicle_id":"V1"', 0, 3),
            ("k", '{"vehicle_id":"V1","timestamp":"2025-09-31T08:00:00"}', 0, 4),
            ("k", '{"vehicle_id":"V1","status":"idle","lat":6.9,"lon":79.85,"timestamp":"2025-09-03T08:00:00"}', 0, 1),
        ],
        "msg_key string, payload string, topic_partition int, log_offset long",
    ).withColumn("broker_time", F.timestamp_seconds(F.lit(1_756_886_400)))
    got = {r.log_offset: r for r in readings(msgs).collect()}
    assert sorted(got) == [1, 2]
    assert got[1].vehicle_id == "V1" and got[1].lat == 6.9
    assert got[2].vehicle_id is None and got[2].status == " IDLE" and got[2].lat is None


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines):
            rows.append((name, i, line, dt.datetime(2025, 9, 4, tzinfo=UTC)))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")


HEADER = "vehicle_id,fuel_cost,maintenance_cost,distance_covered,service_flag"


def test_expense_gate_cases(spark):
    lines = _lines(spark, {
        "landing/d1/expenses_2025-09-03.csv": [HEADER + "\r", "V1,300.00,100.00,20.0,TRUE\r", "V2, 5 ,1,2,yes"],
        "landing/d2/expenses_2025-09-03.csv": [HEADER],
        "landing/d3/expenses_2025-09-03.csv": ["vehicle_id,maintenance_cost,fuel_cost,distance_covered,service_flag",
                                               "V3,1,2,3,true"],
        "landing/d4/expenses_2025-09-03.csv": [HEADER, "V4,-1,abc,,x", "V4,nan,inf,-0.50,1", "V5,1"],
        "landing/d1/expenses_2025-09-03.csv.tmp": [HEADER, "V9,1,1,1,true"],
    })
    gate = {r.file_name.split("/")[1]: r for r in ex.expense_gate(lines).collect()}
    assert set(gate) == {"d1", "d2", "d3", "d4"}
    assert gate["d1"].passed and gate["d1"].warning and gate["d1"].problems == 0
    assert not gate["d2"].passed and gate["d2"].data_rows == 0
    assert not gate["d3"].passed and gate["d3"].problems == 0
    assert not gate["d4"].passed and gate["d4"].problems == 9
    values = {(r.line_no, r.field): r.problem for r in ex.expense_value_check(lines).collect()}
    assert values == {
        (1, "fuel_cost"): "negative", (1, "maintenance_cost"): "not_a_number", (1, "distance_covered"): "not_a_number",
        (2, "fuel_cost"): "not_a_number", (2, "maintenance_cost"): "not_a_number", (2, "distance_covered"): "negative",
        (3, "maintenance_cost"): "missing", (3, "distance_covered"): "missing",
    }
    dups = ex.expense_duplicates(lines).collect()
    assert [(r.line_no, r.problem) for r in dups] == [(2, "duplicate vehicle V4")]
    q = {r.file_name.split("/")[1]: r for r in ex.expense_quarantine(lines).collect()}
    assert q["d2"].reason == "empty" and q["d3"].reason == "header" and q["d3"].problems == []
    assert q["d4"].reason == "values" and q["d4"].problem_count == 9
    assert q["d4"].problems[:4] == ["V4: fuel_cost negative", "V4: maintenance_cost not_a_number",
                                    "V4: distance_covered not_a_number", "duplicate vehicle V4"]
    scan = {r.vehicle_id: r for r in ex.expense_csv_scan(lines, "2025-09-03").collect()}
    assert scan["V2"].fuel_cost == Decimal("5.00") and scan["V2"].service_flag is False
    assert scan["V1"].service_flag is True
    assert scan["V3"].fuel_cost == Decimal("2.00") and scan["V3"].maintenance_cost == Decimal("1.00")


def test_profit_metrics_margin_rounding_and_zero_fill(spark):
    joined = spark.createDataFrame(
        [
            (dt.date(2025, 9, 3), "V1", 1, Decimal("600.00"), Decimal("300.00"), Decimal("100.00"), Decimal("20.0"), False),
            (dt.date(2025, 9, 3), "V2", None, None, Decimal("500.00"), Decimal("6000.50"), Decimal("15.0"), True),
            (dt.date(2025, 9, 3), "V3", 1, Decimal("10.00"), Decimal("1010.00"), None, None, None),
            (dt.date(2025, 9, 3), "V4", 2, Decimal("250.50"), None, None, None, None),
        ],
        "report_date date, vehicle_id string, trips bigint, earnings decimal(12,2), fuel_cost decimal(12,2), "
        "maintenance_cost decimal(12,2), distance_covered decimal(10,2), service_flag boolean",
    )
    got = {r.vehicle_id: r for r in profit_metrics(joined).collect()}
    assert got["V1"].profit == Decimal("200.00") and got["V1"].profit_margin == Decimal("0.3333")
    assert got["V2"].profit == Decimal("-6500.50") and got["V2"].profit_margin is None and got["V2"].is_unprofitable
    assert got["V2"].trips == 0 and got["V2"].service_flag is True
    assert got["V3"].profit_margin == Decimal("-100.0000") and got["V3"].distance_covered is None
    assert got["V4"].profit_margin == Decimal("1.0000") and not got["V4"].is_unprofitable


def test_ratio_half_up_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3), (0, 5)], "n long, d long")
    got = [r.r for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2, 10).alias("r")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), Decimal("0.00")]


def test_component_health_limits(spark):
    as_of = dt.datetime(2025, 9, 3, 12, 0, 0, tzinfo=UTC)
    beats = spark.createDataFrame(
        [
            ("speed_layer_raw", as_of - dt.timedelta(seconds=60), "OK", 5, None),
            ("speed_layer_metrics", as_of - dt.timedelta(seconds=61), "OK", 5, None),
            ("batch_job", as_of - dt.timedelta(seconds=61), "OK", None, None),
            ("batch_job", as_of - dt.timedelta(seconds=61), "NO_DATA", 3, None),
        ],
        "component string, seen_at timestamp, status string, records_last int, details string",
    )
    table = hl.heartbeat_upsert(beats)
    health = {r.component: r for r in hl.component_health(table, F.lit(as_of)).collect()}
    assert health["speed_layer_raw"].health == "OK"
    assert health["speed_layer_metrics"].health == "STALE"
    assert health["batch_job"].health == "NO_DATA" and health["batch_job"].records_last == 3
    system = hl.system_health(hl.component_health(table, F.lit(as_of)), F.lit(as_of)).collect()[0]
    assert system.status == "degraded" and system.components == 3 and system.stale == 1 and system.not_ok == 2
    empty = hl.system_health(hl.component_health(table.limit(0), F.lit(as_of)), F.lit(as_of)).collect()[0]
    assert empty.status == "degraded" and empty.components == 0


def test_earnings_pivot_cells_match_recent_windows(spark, sf001):
    from fleetlens.plans import metrics as mp

    wide = mp.earnings_pivot(spark, sf001).collect()
    recent = {(r.window_start, r.zone): r.earnings for r in mp.recent_zone_windows(spark, sf001, limit=96).collect()}
    windows = {w for w, _ in recent}
    assert {r.window_start for r in wide} == windows
    for row in wide:
        d = row.asDict()
        for zone, value in d.items():
            if zone == "window_start":
                continue
            assert value == recent.get((row.window_start, zone), Decimal("0.00")), (row.window_start, zone)


def test_sketch_estimates_stay_within_the_allowed_error(spark, sf001):
    from fleetlens.plans import metrics as mp

    exact = mp.zone_window_metrics(spark, sf001).select("window_start", "zone", "active_vehicles", "trips_completed")
    est = mp.zone_approx_distincts(spark, sf001)
    j = exact.join(est, ["window_start", "zone"], "full_outer")

    def bad(e: str, x: str):
        off = F.abs(F.col(e) - F.col(x)) > F.greatest(F.col(x) * 0.2, F.lit(1))
        return F.coalesce(F.when(F.col(x) == 0, F.col(e) != 0).otherwise(off), F.lit(True))

    r = j.agg(F.count_if(bad("active_vehicles_est", "active_vehicles")).alias("v"),
              F.count_if(bad("trips_est", "trips_completed")).alias("t")).collect()[0]
    assert (r.v, r.t) == (0, 0)


def test_parallel_positions_equal_row_number(spark, sf001):
    from pyspark.sql import Window

    from fleetlens.functions.scan import ordered_positions
    from fleetlens.operators import views as vw
    from fleetlens.plans import inputs

    profit = inputs.reconciliation(spark, sf001)
    got = vw.report_rows(profit).select("report_date", "vehicle_id", "pos")
    w = Window.partitionBy("report_date").orderBy(F.col("profit"), F.col("vehicle_id"))
    want = profit.select("report_date", "vehicle_id", F.row_number().over(w).cast("long").alias("pos"))
    assert sorted(got.collect()) == sorted(want.collect())
    flat = ordered_positions(profit, [F.col("profit").desc(), F.col("vehicle_id").asc()], partitions=5)
    ranked = [r.pos for r in flat.orderBy(F.col("profit").desc(), F.col("vehicle_id").asc()).collect()]
    assert ranked == list(range(1, len(ranked) + 1))
    losers = vw.unprofitable_vehicles(profit, "2025-09-03").collect()
    assert sorted(r.pos for r in losers) == list(range(1, len(losers) + 1))
    assert all(r.losers == len(losers) for r in losers)
