"""A Merkle tree over a data set, with a proof for every row.

The leaves of a source are its rows in the order of their ids.  No row is
sorted to find its place: the ids of a source form a bitmap of 64-bit words,
a directory counts the bits before each word, and the rank of an id is that
count plus the bits below its own.  The rank says which slot of which block a
leaf fills.  A block hashes seven levels at once, three nodes to one, so even
very large sources need few rounds.  The roots of the sources are the leaves
of one more tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.scan import ordered_positions
from fleetlens.session import materialize

WIDTH = 3  # nodes that become one
DEPTH = 7  # levels of one block
BLOCK = WIDTH**DEPTH
LEVELS = "array<array<string>>"
PATH = "array<struct<left:string,right:string>>"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(value: Column) -> Column:
    return F.sha2(value, 256)


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]))


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda own, step: digest(F.concat(step["left"], own, step["right"])))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the path, from the leaf to the root and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def id_ranks(ids: DataFrame) -> DataFrame:
    """(tree, word, bits, before, size) from the distinct `id`s of each `tree`.

    A word holds 64 neighbouring ids, `before` counts the ids of the tree in
    earlier words and `size` all of them.  Counts are summed within 1024
    words first, so the window over a tree has one row per 65,536 ids.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("id").bitwiseAND(F.lit(63)).cast("int"))
    words = ids.groupBy("tree", F.shiftright("id", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    words = materialize(ids.sparkSession, words.withColumn("page", F.shiftright("word", 10)), "id-bitmaps")
    pages = words.groupBy("tree", "page").agg(F.sum(F.bit_count("bits")).alias("held"))
    earlier = Window.partitionBy("tree").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    pages = pages.select(
        "tree", "page",
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"),
        F.sum("held").over(Window.partitionBy("tree")).alias("size"),
    )
    in_page = Window.partitionBy("tree", "page").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(F.bit_count("bits")).over(in_page), F.lit(0))
    return words.withColumn("within", within).join(pages, ["tree", "page"]).select(
        "tree", "word", "bits", (F.col("start") + F.col("within")).alias("before"), "size"
    )


def _above(level: Column) -> Column:
    """The next level: every three nodes in a row become their hash, the last run may have fewer."""
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / WIDTH).cast("int"))
    return F.transform(runs, lambda i: digest(F.concat_ws("", *[F.get(level, i * WIDTH + k) for k in range(WIDTH)])))


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, block, size, levels) from `nodes` (tree, index, size, digest), `size` being the nodes of the tree.

    `levels` begins with the nodes of the block.  The block of a tree that
    has no other goes up to its root, all others go up seven levels.
    """
    slots = F.sort_array(F.collect_list(F.struct("index", "digest")))
    filled = nodes.groupBy("tree", F.floor(F.col("index") / BLOCK).alias("block"), "size").agg(slots.alias("slots"))
    needed = sum((F.col("size") > WIDTH**k).cast("int") for k in range(DEPTH))
    first = F.array(F.transform("slots", lambda s: s["digest"])).cast(LEVELS)
    levels = F.aggregate(
        F.slice(F.array(*[F.lit(k) for k in range(DEPTH)]), F.lit(1), needed),
        first,
        lambda done, _: F.concat(done, F.array(_above(F.element_at(done, -1)))).cast(LEVELS),
    )
    return filled.select("tree", "block", "size", levels.alias("levels"))


def _top(levels: Column) -> Column:
    return F.element_at(levels, -1)[0]


def _path(levels: Column, slot: Column) -> Column:
    """Left and right siblings of a node on every level of its block, except the highest."""
    widths = F.array(*[F.lit(WIDTH**k) for k in range(DEPTH)])

    def step(level: Column, k: Column) -> Column:
        at = F.floor(slot / F.get(widths, k)).cast("int")
        place = at % WIDTH
        node = lambda i: F.coalesce(F.get(level, at - place + i), F.lit(""))
        left = F.when(place == 0, "").when(place == 1, node(0)).otherwise(F.concat(node(0), node(1)))
        right = F.when(place == 0, F.concat(node(1), node(2))).when(place == 1, node(2)).otherwise("")
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _climb(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The blocks of every round, from the leaves up; the trees have at most `largest` nodes."""
    rounds = []
    while True:
        rounds.append(materialize(nodes.sparkSession, _blocks(nodes), "tree-blocks"))
        if largest <= BLOCK:
            return rounds
        largest = -(-largest // BLOCK)
        nodes = rounds[-1].select(
            "tree", F.col("block").alias("index"), F.ceil(F.col("size") / BLOCK).alias("size"), _top(F.col("levels")).alias("digest")
        )


def _descend(rounds: list[DataFrame], heads: DataFrame) -> DataFrame:
    """The blocks of the leaves with the `path` from each block to the root, and the columns of `heads`.

    `heads` has one row per tree, with the path that continues above it.
    """
    found = rounds[-1].join(heads, "tree")
    for blocks in reversed(rounds[:-1]):
        own = F.concat(_path(F.col("_levels"), F.col("block") % BLOCK), F.col("path")).cast(PATH)
        found = (
            blocks.select("tree", "block", "levels", F.floor(F.col("block") / BLOCK).alias("_up"))
            .join(found.withColumnsRenamed({"block": "_up", "levels": "_levels"}).drop("size"), ["tree", "_up"])
            .withColumn("path", own)
            .drop("_up", "_levels")
        )
    return found


def with_proofs(rows: DataFrame) -> DataFrame:
    """Adds `subroot`, `root` and `path` to rows with `doc_id`, `source` and `leaf`, the digest of the row.

    `subroot` is the root of the row's source, and `fold(leaf, path)` is the
    root of all.  A null source is a source of its own and comes first.  An id names
    one row of a source: where several rows share it, the tree holds the
    smallest of their digests, and the others don't fold to the root.  Rows
    without an id have no place in the tree and get nulls.  Input columns
    with the names of the new ones are replaced.
    """
    spark = rows.sparkSession
    added = ("subroot", "root", "path")
    packed = F.struct(*[c for c in rows.columns if c not in added])
    # Sorts like the source by its bytes, with null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = materialize(spark, rows.select(packed.alias("row"), tree.alias("tree"), F.col("doc_id").cast("long").alias("id"), "leaf"), "leaves")
    ranks = materialize(spark, id_ranks(rows.where("id IS NOT NULL").select("tree", "id")), "id-ranks")
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("id").bitwiseAND(F.lit(63)).cast("int")))
    placed = rows.withColumn("word", F.shiftright("id", 6)).join(ranks, ["tree", "word"], "left").select(
        "row", "tree", "leaf", "size", (F.col("before") + F.bit_count(F.col("bits").bitwiseAND(lower))).alias("index")
    )
    placed = materialize(spark, placed, "placed-leaves")

    nodes = placed.where("index IS NOT NULL").groupBy("tree", "index", "size").agg(F.min("leaf").alias("digest"))
    rounds = _climb(nodes, ranks.agg(F.coalesce(F.max("size"), F.lit(1))).first()[0])
    subroots = rounds[-1].select(F.col("tree").alias("name"), _top(F.col("levels")).alias("subroot"))
    subroots = materialize(spark, ordered_positions(subroots, [F.col("name")], "position"), "subroots")
    sources = subroots.count()
    top = _climb(subroots.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("index"), F.lit(sources).alias("size"), F.col("subroot").alias("digest")), sources)
    heads = top[-1].select("tree", F.array().cast(PATH).alias("path"), _top(F.col("levels")).alias("root"))
    tops = _descend(top, heads).select(F.col("block").alias("_block"), F.col("levels").alias("_levels"), "path", "root")
    slot = F.col("position") - 1
    heads = subroots.join(tops, F.floor(slot / BLOCK) == F.col("_block")).select(
        F.col("name").alias("tree"), "subroot", "root", F.concat(_path(F.col("_levels"), slot % BLOCK), F.col("path")).cast(PATH).alias("path")
    )
    blocks = materialize(spark, _descend(rounds, materialize(spark, heads, "source-paths")).drop("size"), "block-paths")
    path = F.concat(_path(F.col("levels"), F.col("index") % BLOCK), F.col("path")).cast(PATH)
    return placed.withColumn("block", F.floor(F.col("index") / BLOCK)).join(blocks, ["tree", "block"], "left").select(
        "row.*", "subroot", "root", path.alias("path")
    )


def verify_copy(docs: DataFrame) -> DataFrame:
    """Checks the texts of a copy, in column `received`, against the manifest of `docs`.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root and
    verified for every row.  `folded_root` follows from the row with the
    received text and the siblings in the manifest; it equals `root` only if
    the text arrived unchanged.  Rows without an id are not verified.
    """
    original = row_digest(*[F.col(c) for c in FIELDS])
    arrived = row_digest(*[F.col("received" if c == "text" else c) for c in FIELDS])
    same = F.col("received").eqNullSafe(F.col("text"))
    rows = docs.select("doc_id", "source", original.alias("leaf"), F.when(~same, arrived).alias("arrived"))
    checked = with_proofs(rows).withColumns(
        {"proof_sha256": proof_digest(F.col("path")), "folded_root": fold(F.coalesce("arrived", "leaf"), F.col("path"))}
    )
    return checked.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
