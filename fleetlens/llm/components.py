"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize


def _toward_minimum(edges: DataFrame, keep_center: bool) -> DataFrame:
    """Links each neighbour of a node `a` to the smallest of them.

    With `keep_center` the edges run from larger to smaller nodes and the
    node itself is linked too; otherwise they run both ways and only larger
    neighbours are linked anew.
    """
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    joined = edges.join(least, "a")
    if keep_center:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    else:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected `edges` (a, b); the component is its smallest node.

    Rounds of large-star and small-star linking turn each component into a
    star around its smallest node.  No step gathers a component: a node with
    very many neighbours is an aggregate and one side of a join.
    """
    spark = edges.sparkSession
    edges = materialize(
        spark,
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b")).distinct(),
        "edges",
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = materialize(spark, _toward_minimum(_toward_minimum(both, keep_center=False), keep_center=True), "edges")
        reached = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if reached == state:
            break
        state = reached
    centers = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centers)
