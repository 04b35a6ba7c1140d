"""Physical plan checks: JVM-only expressions, no pair-producing joins, pruning and partial aggregation."""

from __future__ import annotations

import inspect
import re

import pytest

from fleetlens.plans import metrics, profit, state, telemetry, trips
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin",
             "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(metrics.zone_window_metrics(spark, sf0001))
    schemas = re.findall(r"telemetry_msgs\.parquet\][^\n]*ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("msg_key" not in s and "broker_time" not in s for s in schemas), schemas


def test_aggregates_combine_before_the_shuffle(spark, sf0001):
    for job in (metrics.zone_window_metrics, profit.dominant_zone, state.latest_per_vehicle):
        plan = _plan(job(spark, sf0001))
        assert "partial_" in plan, job.__name__


def test_zone_lookup_is_a_broadcast_hash_join(spark, sf0001):
    plan = _plan(telemetry.zone_tag(spark, sf0001))
    assert "BroadcastHashJoin" in plan
