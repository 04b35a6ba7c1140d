"""Job liveness: keyed heartbeat table, per-component freshness, overall health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import ratio_half_up

STREAM_STALE_SECONDS = 60
BATCH_STALE_SECONDS = 3000


def heartbeat_upsert(beats: DataFrame) -> DataFrame:
    """Latest beat per component (ties: greatest records_last, details, status; nulls lowest)."""
    latest = beats.groupBy("component").agg(
        F.max(F.struct("seen_at", "records_last", "details", "status")).alias("b")
    )
    return latest.select(
        "component",
        F.col("b.seen_at").alias("last_seen"),
        F.col("b.status").alias("status"),
        F.col("b.records_last").alias("records_last"),
        F.col("b.details").alias("details"),
    )


def component_health(
    table: DataFrame,
    as_of: Column,
    stale: int = STREAM_STALE_SECONDS,
    batch_stale: int = BATCH_STALE_SECONDS,
) -> DataFrame:
    """Age and health of each component's latest heartbeat at wall time `as_of`."""
    limit = F.when(F.col("component").startswith("batch"), F.lit(batch_stale)).otherwise(F.lit(stale))
    age_micros = F.unix_micros(as_of) - F.unix_micros(F.col("last_seen"))
    health = F.when(age_micros > limit.cast("long") * 1_000_000, F.lit("STALE")).otherwise(F.col("status"))
    return table.select(
        "component",
        health.alias("health"),
        "last_seen",
        ratio_half_up(age_micros, F.lit(1_000_000), 1, 14).alias("age_seconds"),
        limit.cast("int").alias("stale_after"),
        "records_last",
        "details",
    )


def system_health(health: DataFrame, as_of: Column) -> DataFrame:
    """One row: healthy only when at least one component reports and all are OK."""
    agg = health.agg(
        F.count(F.lit(1)).alias("components"),
        F.count_if(F.col("health") == "STALE").alias("stale"),
        F.count_if(F.coalesce(F.col("health") != "OK", F.lit(True))).alias("not_ok"),
    )
    status = F.when((F.col("components") > 0) & (F.col("not_ok") == 0), F.lit("healthy")).otherwise(F.lit("degraded"))
    return agg.select(status.alias("status"), "components", "stale", "not_ok", as_of.alias("checked_at"))
