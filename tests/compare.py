"""Result comparison helpers: Spark rows against DuckDB rows as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("telemetry_msgs", "expense_lines", "zone_boxes", "vehicle_state", "alert_log", "heartbeat_log")


def canon(v):
    """A comparable form: numbers by value, timestamps as UTC epoch micros."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        return ("n", format(d.normalize(), "f") if d != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        d = Decimal(repr(round(v, 9)))
        return ("n", format(d.normalize(), "f") if d != 0 else "0")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("t", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def canon_rows(rows) -> list:
    return sorted((tuple(canon(x) for x in r) for r in rows), key=repr)


def duck_rows(data_dir: str, sql: str, time_zone: str = "UTC") -> tuple[list[str], list]:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, data_dir: str, sql: str, ordered: bool = False, time_zone: str = "UTC") -> None:
    cols, expected = duck_rows(data_dir, sql, time_zone)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = spark_df.collect()
    if ordered:
        g = [tuple(canon(x) for x in r) for r in got]
        e = [tuple(canon(x) for x in r) for r in expected]
    else:
        g, e = canon_rows(got), canon_rows(expected)
    if g != e:
        gs, es = set(g), set(e)
        missing = [r for r in e if r not in gs][:5]
        extra = [r for r in g if r not in es][:5]
        raise AssertionError(f"{len(g)} rows vs {len(e)} expected; missing {missing}; extra {extra}")
