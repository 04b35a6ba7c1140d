"""Conversations from reply trees, in a chat template with a loss mask.

Every message names the message it answers.  Ancestors are found by joining
the table with itself: each round doubles how far a message sees, so a thread
of n messages takes log2(n) rounds.  Each leaf gives one branch, branches of
a tree are ranked by score, and each chosen branch becomes one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import materialize
from fleetlens.tables import read_table

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Breaks every `<|` by a backslash, and adds one where backslashes already stand between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    r"""A role stands on one line: backslashes double and line breaks become \n."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    lines = F.regexp_replace(unescape(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return F.replace(lines, F.lit("\\\\"), F.lit("\\"))


def branches(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, up): every message of every root-to-leaf path, `up` steps above its leaf.

    `messages` has tree, node and parent; a parent that is null or not in the
    tree marks a root.  Messages that answer each other in a circle, and all
    that answer them, have no root and are on no path.
    """
    spark = messages.sparkSession
    nodes = messages.select("tree", "node")
    links = messages.select("tree", "node", F.col("parent").alias("above")).join(
        nodes.withColumnRenamed("node", "above"), ["tree", "above"], "left_semi"
    )
    jumps, n_links, rootless = [], 0, None
    while True:
        links = materialize(spark, links.select("tree", "node", "above"), "jumps")
        if links.isEmpty():
            break
        if jumps and 1 << len(jumps) > n_links:  # more steps up than there are replies
            rootless = links.select("tree", "node")
            break
        jumps.append(links)
        n_links = n_links or links.count()
        further = links.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        links = links.join(further, ["tree", "above"]).select("tree", "node", F.col("top").alias("above"))
    parents = jumps[0].select("tree", F.col("above").alias("node")) if jumps else nodes.limit(0)
    leaves = nodes.join(parents, ["tree", "node"], "left_anti")
    if rootless is not None:
        leaves = leaves.join(rootless, ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"))
    for k in reversed(range(len(jumps))):
        higher = paths.join(jumps[k], ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), (F.col("up") + (1 << k)).alias("up"))
        paths = materialize(spark, paths.unionByName(higher), "paths")
    return paths


def format_branches(messages: DataFrame, best: int = 1, trained_role: str = "assistant") -> DataFrame:
    """(tree, leaf, rank, score, segments, formatted) for the `best` branches of each tree.

    `messages` has tree, node, parent, role, text and score; nodes are unique
    in a tree.  A branch scores the mean of its messages; ties go to the
    smaller leaf.  `segments` cuts `formatted` into pieces with `loss` true
    for the texts of `trained_role`.  Control strings inside texts are
    escaped reversibly.  Null roles and texts count as empty, null scores as 0.
    """
    spark = messages.sparkSession
    paths = branches(messages)
    said = messages.select(
        "tree", "node", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")], F.coalesce("score", F.lit(0.0)).alias("score")
    )
    rated = paths.join(said.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.col("score").desc(), "leaf")
    chosen = rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)

    piece = lambda text, loss: F.struct(text.alias("text"), F.lit(loss).alias("loss") if isinstance(loss, bool) else loss.alias("loss"))

    def turn(t: Column) -> Column:
        head = F.concat(F.lit(START), escape_role(t["role"]), F.lit("\n"))
        return F.array(piece(head, False), piece(escape(t["text"]), t["role"] == trained_role), piece(F.lit(END + "\n"), False))

    turns = F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text")))
    return (
        paths.join(chosen, ["tree", "leaf"])
        .join(said.drop("score"), ["tree", "node"])
        .groupBy("tree", "leaf", "rank", "score")
        .agg(turns.alias("turns"))
        .withColumn("segments", F.flatten(F.transform("turns", turn)))
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .drop("turns")
    )


def parse_formatted(formatted: Column) -> Column:
    """array<struct<role,text>> read back from a formatted conversation."""
    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda b: b != "")

    def turn(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        role = F.substring(head, len(START) + 1, F.length(head))
        return F.struct(unescape_role(role).alias("role"), unescape(F.substring(block, F.length(head) + 2, F.length(block))).alias("text"))

    return F.transform(blocks, turn)


def linear_threads(turns: DataFrame) -> DataFrame:
    """Messages of `format_branches` from a table of (conv_id, turn, role, text).

    Each turn answers the one before it.  Turns with equal or null numbers
    are ordered by role and text, null numbers first, and all of them count.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text"
    ).select("tree", "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Digest of every formatted conversation, read back from the formatted text."""
    messages = materialize(turns.sparkSession, linear_threads(turns), "messages")
    done = format_branches(messages).withColumn("read", parse_formatted(F.col("formatted")))
    spoken = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return done.select(
        F.col("tree").alias("conv_id"),
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
