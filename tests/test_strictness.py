"""Listing positions on inputs large enough to be sampled, and payloads that are almost JSON objects."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.functions.scan import ordered_positions
from fleetlens.functions.timecols import parse_local_iso_utc
from fleetlens.operators.decode import payload_fields


def test_positions_of_many_rows(spark):
    rows = spark.range(300_000).select(
        (F.col("id") % 3).alias("day"), F.hash("id").alias("profit"), F.col("id"), F.md5(F.col("id").cast("string")).alias("text")
    )
    order = [F.col("profit").asc(), F.col("id").asc()]
    flat = ordered_positions(rows, order, partitions=8)
    expected = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order))
    assert flat.withColumn("e", expected).where("pos != e").isEmpty()
    by_day = ordered_positions(rows, [F.col("day").asc(), *order], group=["day"], partitions=8)
    expected = F.row_number().over(Window.partitionBy("day").orderBy(*order))
    assert by_day.withColumn("e", expected).where("pos != e").isEmpty()


def test_payloads_that_are_not_one_object(spark):
    # Made up for the test: valid and broken payloads.
    texts = ['{"vehicle_id":"V1","lat":1.5}', '{"vehicle_id":"V1"} garbage', '{"vehicle_id":"V1"} {"vehicle_id":"V2"}',
             '{"vehicle_id":"V1"},{"vehicle_id":"V2"}', '[{"vehicle_id":"V1"}]', '{"vehicle_id":"V1"', "", None, "null",
             '{"vehicle_id":"V1","lat":"NaN","lon":"Infinity"}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, payload string")
    got = {r.i: (r.vehicle_id, r.lat, r.lon) for r in df.select("i", *payload_fields(F.col("payload"))).collect()}
    assert got[0] == ("V1", 1.5, None)
    assert got[9] == ("V1", None, None)
    assert all(got[i] == (None, None, None) for i in range(1, 9))


def test_time_with_trailing_newline_is_invalid(spark):
    df = spark.createDataFrame([("2025-09-03T08:00:00",), ("2025-09-03T08:00:00\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_local_iso_utc(F.col("t"))).collect()] == [False, True]
