"""The reconciliation job from end to end: outputs, repeated runs, and every way to start it."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import inputs, profit
from fleetlens.plans.jobs import new_tables, reconcile_day_before


@pytest.fixture(scope="module")
def job(spark, sf0001):
    return new_tables(spark, sf0001)


def test_the_scheduled_run_waits_for_all_depots(spark, sf0001, job):
    tables, lake = job
    lines = inputs.expense_lines(spark, sf0001)
    one = lines.where("file_name LIKE '%expenses_2025-09-09.csv'").agg(F.min("file_name")).first()[0]
    assert reconcile_day_before(tables, lake, lines.where(F.col("file_name") != one), "2025-09-10T06:00:00") is None
    checks = reconcile_day_before(tables, lake, lines, "2025-09-10T06:00:00").collect()
    assert [(str(c.report_date), c.passed) for c in checks] == [("2025-09-09", True)]
