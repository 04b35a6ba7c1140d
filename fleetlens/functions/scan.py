"""Prefix scans that stay parallel when one key holds most of the rows.

A running maximum over an ordered sequence is computed in two levels: a
window inside each (key, block) and a window over the per-block maxima of
each key.  The second window sees one row per block, so its size is bounded
by the span of the ordering column, not by the number of rows of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def exclusive_prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    block: Column,
    out: str,
) -> DataFrame:
    """Add `out` = max of `value` over earlier rows (by `order`) of the same keys.

    `block` must be non-decreasing in `order` within a key (for example the
    day of a timestamp ordering column).  Rows with equal order values are
    ordered arbitrarily, so callers pass a unique order.
    """
    keys = list(keys)
    b = "_scan_blk"
    with_block = df.withColumn(b, block)
    inner = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_inner = with_block.withColumn("_scan_inner", F.max(value).over(inner))
    per_block = with_block.groupBy(*keys, b).agg(F.max(value).alias("_scan_blk_max"))
    outer_spec = Window.partitionBy(*keys) if keys else Window
    outer = outer_spec.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.withColumn("_scan_prior", F.max("_scan_blk_max").over(outer)).drop("_scan_blk_max")
    return (
        with_inner.join(prior, [*keys, b], "left")
        .withColumn(out, F.greatest("_scan_inner", "_scan_prior"))
        .drop("_scan_inner", "_scan_prior", b)
    )


def ordered_positions(
    df: DataFrame,
    order: Sequence[Column],
    out: str = "pos",
    group: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add `out`, the 1-based position of each row in `order` (within `group`), in parallel.

    The rows are range-partitioned on the sort key; each range numbers its
    own rows, and a prefix sum over the ranges' row counts (one row per
    range) turns local numbers into global ones.  With `group`, positions
    restart at 1 in each group; the groups must lead the sort order.  No
    task ever holds more than one range, whatever the size of the listing.
    """
    n = partitions or max(2, df.sparkSession.sparkContext.defaultParallelism)
    # Written once: numbering and counting must see the same ranges, and range bounds are sampled anew on each use.
    ranged = df.repartitionByRange(n, *order).withColumn("_rng", F.spark_partition_id())
    ranged = materialize(df.sparkSession, ranged, "ranges")
    local = ranged.withColumn("_loc", F.row_number().over(Window.partitionBy("_rng").orderBy(*order)))
    sizes = ranged.groupBy("_rng").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    numbered = local.join(F.broadcast(offsets), "_rng").withColumn("_glob", F.col("_off") + F.col("_loc"))
    if group:
        starts = numbered.groupBy(*group).agg(F.min("_glob").alias("_start"))
        numbered = numbered.join(starts, list(group)).withColumn("_glob", F.col("_glob") - F.col("_start") + 1)
        numbered = numbered.drop("_start")
    return numbered.withColumn(out, F.col("_glob").cast("long")).drop("_rng", "_loc", "_off", "_glob")
