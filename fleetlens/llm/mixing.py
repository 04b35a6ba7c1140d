"""Mixing sources to target weights by pivotal rounding.

Every document first gets a fractional number of copies, its source's target
over its source's size.  Whole copies are taken as they are.  The fractions
are rounded in pairs: two documents trade words until one of them is taken
fully or not at all, and the other one carries the rest into the next pair.
A trade keeps the number of words, so a source misses its target by less
than one document.  Blocks of documents are rounded on their own, and what
each block leaves over meets again in the next level of a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import text_or_empty, word_count
from fleetlens.session import materialize
from fleetlens.tables import read_table

BLOCK = 128  # documents that one step of the reduction tree rounds together


def source_targets(sized: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """(source, n_docs, source_size, target) from (source, size).

    Sources in code point order, null last, take the weights in turn and
    share `share` times all words.  No target exceeds `most` times its
    source's size; what is above is shared anew by weight.  That comes to
    one level per unit of weight, at which the targets add up: sources whose
    limit lies below the level stop at it.  One row per source is ordered
    in one task.
    """
    totals = sized.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limits = totals.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_first())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if all sources before this one stop at their limit and the others don't.
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    fits = F.when(level * F.col("weight") <= F.col("limit"), level)
    return (
        limits.withColumn("level", fits)
        .withColumn("level", F.min_by("level", F.when(F.col("level").isNotNull(), F.col("limit") / F.col("weight"))).over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "n_docs", "source_size", "target")
    )


ITEM = "struct<order:bigint,id:bigint,size:bigint,part:double>"
STATE = f"struct<done:array<{ITEM}>,open:{ITEM}>"


def _trade(state: Column, item: Column, seed: int) -> Column:
    """Trades words between the open document and the next one; one of them is then settled."""
    a, b = state["open"], item

    def with_part(of: Column, part: Column) -> Column:
        return F.struct(of["order"], of["id"], of["size"], part.alias("part")).cast(ITEM)

    up = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])  # words that a can take from b
    down = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])  # words that b can take from a
    draw = F.pmod(F.xxhash64(F.lit(seed), a["id"], b["id"]), F.lit(1 << 40)) / float(1 << 40)
    a_fills = (1 - a["part"]) * a["size"] <= b["part"] * b["size"]
    b_fills = (1 - b["part"]) * b["size"] <= a["part"] * a["size"]

    def settle(done: Column, rest: Column) -> Column:
        return F.struct(F.concat(state["done"], F.array(done)).alias("done"), rest.alias("open")).cast(STATE)

    rise = F.when(a_fills, settle(with_part(a, F.lit(1.0)), with_part(b, b["part"] - up / b["size"]))).otherwise(
        settle(with_part(b, F.lit(0.0)), with_part(a, a["part"] + up / a["size"]))
    )
    fall = F.when(b_fills, settle(with_part(b, F.lit(1.0)), with_part(a, a["part"] - down / a["size"]))).otherwise(
        settle(with_part(a, F.lit(0.0)), with_part(b, b["part"] + down / b["size"]))
    )
    return F.when(a["id"].isNull(), F.struct(state["done"], b.alias("open")).cast(STATE)).when(
        draw * (up + down) <= down, rise
    ).otherwise(fall)


def round_fractions(parts: DataFrame, largest: int, seed: int) -> DataFrame:
    """(source, id, extra): rounds `part` of each (source, id, size, part) to 0 or 1.

    `largest` is the largest number of rows of a source; it sets the height
    of the reduction tree.  The last open document of a source is rounded by
    a draw at its own fraction.
    """
    spark = parts.sparkSession
    settled, open_rows, level = [], parts, 0
    while True:
        blocks = -(-largest // BLOCK)
        block = F.pmod(F.xxhash64(F.lit(seed + level), "id"), F.lit(blocks))
        item = F.struct(F.xxhash64(F.lit(seed), "id").alias("order"), "id", "size", "part").cast(ITEM)
        grouped = open_rows.groupBy("source", block.alias("block")).agg(F.sort_array(F.collect_list(item)).alias("items"))
        start = F.struct(F.array().alias("done"), F.lit(None).cast(ITEM).alias("open")).cast(STATE)
        rounded = grouped.select("source", F.aggregate("items", start, lambda s, i: _trade(s, i, seed)).alias("r"))
        rounded = materialize(spark, rounded, "rounded")
        settled.append(rounded.select("source", F.explode("r.done").alias("d")).select("source", "d.id", F.col("d.part").alias("extra")))
        open_rows = rounded.select("source", "r.open.id", "r.open.size", "r.open.part")
        if blocks == 1:
            break
        largest, level = blocks, level + 1
    draw = F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(1 << 40)) / float(1 << 40)
    result = open_rows.select("source", "id", (draw < F.col("part")).cast("double").alias("extra"))
    for rows in settled:
        result = result.unionByName(rows)
    return result


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often the mix takes each document, per row of `docs` (`doc_id`, `text`, `source`).

    Returns doc_id, source, size (words), source_size, target (words that the
    source should give), copies and taken (size times copies).  Whole numbers
    of copies only, at most `most` rounded up.  Draws depend on ids and the
    seed alone, so reruns agree.  Null texts have size 0 and are taken 0
    times; a null source is a source of its own.  Rows that repeat an id and
    a size within a source are rounded together and taken equally often.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    sized = materialize(spark, sized.withColumn("id", F.xxhash64("doc_id", "size", "source")), "sizes")
    targets = materialize(spark, source_targets(sized, weights, share, most), "targets")
    largest = targets.agg(F.max("n_docs")).first()[0] or 1
    per_source = targets.withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ).drop("n_docs").withColumnRenamed("source", "_source")
    shared = sized.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    whole = F.floor("rate").cast("long")
    parts = (
        shared.where((F.col("size") > 0) & (F.col("rate") > whole))
        .groupBy("source", "id")
        .agg(F.sum("size").alias("size"), F.first(F.col("rate") - whole).alias("part"))
    )
    extra = round_fractions(parts, largest, seed).select("id", "extra")
    copies = F.when(F.col("size") > 0, whole + F.coalesce("extra", F.lit(0.0)).cast("long")).otherwise(0)
    return shared.join(extra, "id", "left").select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 takes from every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
