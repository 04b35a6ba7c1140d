"""The streaming jobs on batches of four days, with copies in the input and a restart halfway.

The message table is cut into one file per four days of arrival, and the file source
takes one file per batch.  The jobs work in intervals of ten seconds inside a
batch, so their tables must be the same as over one batch with all messages.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import decode
from fleetlens.operators.decode import distinct_messages

SPAN = 4 * 86_400_000_000


@pytest.fixture
def table(spark, sf0001):
    return lambda name: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))


def test_messages_are_dealt_into_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(decode, "MESSAGES_PER_TASK", 100)
    messages = spark.range(3000).selectExpr("id % 2 AS topic_partition", "id % 1500 AS log_offset", "'text' AS payload")
    parts = distinct_messages(decode.spread_messages(messages)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 1500 and max(r["count"] for r in parts) < 150


def test_payloads_are_parsed_once(spark):
    messages = spark.createDataFrame([(0, 1, "{}")], "topic_partition int, log_offset long, payload string")
    plan = decode.decode_messages(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_event_times_are_parsed_once(spark):
    rows = [("2025-09-03T10:00:00",), ("2025-09-31T10:00:00",), (None,)]
    events = decode.parse_event_time(spark.createDataFrame(rows, "timestamp string"))
    assert events._jdf.queryExecution().optimizedPlan().toString().count("make_timestamp") == 1
    assert events.columns == ["event_time"] and events.count() == 1


def test_parts_of_a_large_message_table_stay_small(spark):
    messages = spark.range(3_000_000).select((F.col("id") % 8).cast("int").alias("topic_partition"), F.col("id").alias("log_offset"))
    parts = decode.spread_messages(messages).groupBy(F.spark_partition_id()).count()
    assert parts.agg(F.max("count")).first()[0] < 300_000
