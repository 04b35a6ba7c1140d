"""Near-duplicate documents: a Jaccard join on word n-grams by chosen paths.

A document is the set of its five-word shingles, embedded into a fixed
number of min-hash tokens that two documents share at the rate of their
Jaccard similarity.  Starting from one bucket of everything, a run splits
each bucket by sampled tokens: members that hold the same value of a token
go the same way.  Splitting stops at buckets small enough to compare all
members.  A pair may be parted by a sampled token, so several runs are made,
as many as the wanted recall takes.  Comparison is exact, on whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.leakage import _BYTES
from fleetlens.session import materialize, working_table
from fleetlens.tables import read_table

SHINGLE = 5
TOKENS = 64  # min-hash tokens of a document
DEPTH = 3  # splits of a bucket at most
BUCKET = 512  # members that are compared in one task
SECOND_PATH = 0.25  # share of splits along two tokens, for 1 / 0.8 tokens on average

_RANDOM = np.random.default_rng(5)
_LETTER = _RANDOM.integers(1, 1 << 63, 256, np.uint64)
_LETTER[32] = 0
_PIECE = 1 << 20
_POWER = np.cumprod(np.full(_PIECE + 1, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
_INVERSE = np.cumprod(np.full(_PIECE + 1, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64), dtype=np.uint64)
_MIX = _RANDOM.integers(1 << 62, 1 << 63, SHINGLE + 2, np.uint64) | np.uint64(1)
_TOKEN = _RANDOM.integers(1 << 62, 1 << 63, (TOKENS, 1), np.uint64) | np.uint64(1)


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-case words of a text, in order."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_BYTES)
    found, at = [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = min(at + _PIECE, len(data))
        if end < len(data):
            end = max(data.rfind(b" ", at, end), at) or end
            end = end if end > at else min(at + _PIECE, len(data))
        letters = np.frombuffer(data, np.uint8, end - at, at)
        word = letters != 32
        starts = np.flatnonzero(word & ~np.concatenate([[False], word[:-1]]))
        if len(starts):
            found.append(_stir(np.add.reduceat(_LETTER[letters] * _POWER[: len(letters)], starts) * _INVERSE[starts]))
        at = end
    return np.concatenate(found)


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of all runs of five words; a shorter text is one run."""
    if len(words) == 0:
        return words
    size = min(SHINGLE, len(words))
    mixed = sum(words[k : len(words) - size + 1 + k] * _MIX[k] for k in range(size))
    return np.unique(_stir(mixed))


def fingerprint(text: str | None) -> tuple[int, int, np.ndarray] | None:
    """Two hashes of the word sequence and the min-hash tokens; None for a text without words."""
    words = word_hashes(text)
    if len(words) == 0:
        return None
    place = np.arange(1, len(words) + 1, dtype=np.uint64)
    keys = [int(_stir(words ^ (place * _MIX[SHINGLE + k])).sum(dtype=np.uint64).astype(np.int64)) for k in range(2)]
    every = shingles(words)
    tokens = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(every), 10_000):
        tokens = np.minimum(tokens, (every[at : at + 10_000] * _TOKEN).min(axis=1))
    return keys[0], keys[1], (tokens >> np.uint64(32)).astype(np.uint32).view(np.int32)


def runs_for(recall: float, similarity: float, depth: int = DEPTH) -> int:
    """Runs after which a pair of the given similarity has met with probability `recall`.

    A pair meets in a run with the chance that one of its shared paths
    reaches the last level: at each level one token is followed, or two.
    """
    meets = 1.0
    for _ in range(depth):
        one = similarity * meets
        meets = (1 - SECOND_PATH) * one + SECOND_PATH * (1 - (1 - one) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def _next_paths(path: Column) -> Column:
    """The paths below `path` that a document with `tokens` takes."""

    def step(salt: int) -> Column:
        choice = F.pmod(F.xxhash64(path, F.lit(salt)), F.lit(TOKENS)).cast("int")
        return F.xxhash64(path, choice, F.get("tokens", choice))

    two = F.pmod(F.xxhash64(path, F.lit(0)), F.lit(1000)) < int(1000 * SECOND_PATH)
    return F.array_distinct(F.when(two, F.array(step(1), step(2))).otherwise(F.array(step(1))))


def chosen_buckets(classes: DataFrame, runs: int) -> DataFrame:
    """(bucket, size, node): the buckets of `classes` (node, tokens) with two members or more.

    Buckets with the same members are given once.
    """
    spark = classes.sparkSession
    start = F.explode(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(runs)), lambda run: _next_paths(F.xxhash64(run)))))
    members, done = classes.select("node", start.alias("bucket")), None
    for depth in range(1, DEPTH + 1):
        with working_table(spark, members, "paths") as paths:
            sizes = paths.groupBy("bucket").agg(
                F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("who")
            )
            sizes = sizes.where("size > 1").groupBy("size", "who").agg(F.min("bucket").alias("bucket")).drop("who")
            shared = materialize(spark, paths.join(sizes, "bucket"), "buckets")
        small = shared if depth == DEPTH else shared.where(F.col("size") <= BUCKET)
        done = small if done is None else done.unionByName(small)
        large = shared.where(F.col("size") > BUCKET)
        if depth == DEPTH or large.isEmpty():
            return done
        members = large.join(classes, "node").select("node", F.explode(_next_paths(F.col("bucket"))).alias("bucket"))
    return done


def _compare(similarity: float):
    """Compares the members of one bucket, or of two blocks of a large one."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        bucket = table["bucket"][0].as_py()
        left, right = table["left"][0].as_py(), table["right"][0].as_py()
        sets, also = (table[c].chunk(0) if table[c].num_chunks else table[c] for c in ("shingles", "buckets"))
        sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
        owner = np.repeat(np.arange(len(node)), sizes)
        _, token, spread = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = spread[token] > 1
        number = np.cumsum(spread > 1) - 1
        owner, token = owner[shared], number[token[shared]]
        order = np.argsort(token, kind="stable")
        owner, token = owner[order], token[order]
        common = np.zeros((len(node), len(node)), np.float32)
        for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
            a, b = np.searchsorted(token, [low, low + 4096])
            held = np.zeros((len(node), 4096), np.float32)
            held[owner[a:b], token[a:b] - low] = 1
            common += held @ held.T
        alike = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-4
        np.fill_diagonal(alike, False)
        if left != right:
            alike &= block[:, None] != block[None, :]

        label = node.copy()
        while True:
            lower = np.minimum(label, np.where(alike, label[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (lower == label).all():
                break
            label = lower

        # A pair that meets in several buckets counts in the first of them.
        lengths = np.diff(also.offsets.to_numpy())
        ids = np.full((len(node), lengths.max()), -1, np.int64)
        ids[np.arange(lengths.max())[None, :] < lengths[:, None]] = also.flatten().to_numpy()
        links = np.zeros(len(node), np.int64)
        i, j = np.nonzero(np.triu(alike))
        for at in range(0, len(i), 50_000):
            x, y = i[at : at + 50_000], j[at : at + 50_000]
            first = np.full(len(x), np.iinfo(np.int64).max)
            for k in range(ids.shape[1]):
                mine = ids[x, k]
                met = (mine[:, None] == ids[y]).any(axis=1) & (mine != -1)
                first = np.where(met, np.minimum(first, mine), first)
            here = first == bucket
            np.add.at(links, x[here], copies[y[here]])
            np.add.at(links, y[here], copies[x[here]])
        return pa.table({"node": node, "links": links, "root": label})

    return compare


def similar_documents(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """(doc_id, class_id, n_links, n_copies) for each row of `docs` (`doc_id`, `text`).

    Two documents are linked if their sets of five-word shingles have a
    Jaccard similarity of at least `similarity`.  `class_id` is the smallest
    id among all documents connected by links, `n_links` counts the other
    documents linked to this one, `n_copies` those with the same words.
    Words are compared in lower case without punctuation.  Null texts and
    texts without words are linked to nothing.  Rows that share an id count
    as one document with links of its own; a null id stays null.
    """
    spark = docs.sparkSession
    id_and_text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [fingerprint(text.as_py()) or (None, None, None) for text in batch.column(1)]
            key, check, tokens = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(key, pa.int64()), pa.array(check, pa.int64()), pa.array(tokens, pa.list_(pa.int32()))],
                names=["doc_id", "key", "check", "tokens"],
            )

    with ExitStack() as used:
        keep = lambda df, name: used.enter_context(working_table(spark, df, name))
        marked = keep(id_and_text.mapInArrow(prints, "doc_id long, key long, check long, tokens array<int>"), "fingerprints")
        classes = (
            marked.where(F.col("key").isNotNull())
            .groupBy("key", "check")
            .agg(F.coalesce(F.min("doc_id"), F.first("key")).alias("node"), F.count(F.lit(1)).alias("copies"), F.first("tokens").alias("tokens"))
        )
        classes = keep(classes, "classes")
        buckets = chosen_buckets(classes.select("node", "tokens"), runs_for(recall, similarity))

        of_node = buckets.groupBy("node").agg(F.collect_list(F.struct("bucket", "size")).alias("met"))
        of_node = keep(of_node.join(classes.drop("tokens"), "node"), "members")

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(shingles(word_hashes(text.as_py())) >> np.uint64(32)).astype(np.uint32).view(np.int32) for text in batch.column(0)]
                found = [np.unique(s) for s in found]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.list_(pa.int32()))], names=[*batch.schema.names[1:], "shingles"])

        texts = id_and_text.withColumnRenamed("doc_id", "node").join(of_node, "node").dropDuplicates(["node"])
        member_sets = texts.select("text", "node", "copies", "met").mapInArrow(
            sets, "node long, copies long, met array<struct<bucket:long,size:long>>, shingles array<int>"
        )
        met = member_sets.select(
            "node", "copies", "shingles", F.sort_array(F.col("met.bucket")).alias("buckets"), F.explode("met").alias("m")
        )
        blocks = F.ceil(F.col("m.size") / BUCKET).cast("int")
        met = met.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node", "m.bucket"), F.col("blocks")).cast("int"))
        # Every two blocks of a large bucket meet in one task.
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        tasks = met.select("node", "copies", "shingles", "buckets", "m.bucket", "block", other.alias("other")).select(
            "node", "copies", "shingles", "buckets", "bucket", "block",
            F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        )
        compared = tasks.groupBy("bucket", "left", "right").applyInArrow(_compare(similarity), "node long, links long, root long")
        compared = keep(compared, "compared")

        groups = connected_components(compared.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
        links = compared.groupBy("node").agg(F.sum("links").alias("links"))
        of_class = classes.drop("tokens").join(links, "node", "left").join(groups, "node", "left")
        found = marked.drop("tokens").join(of_class, ["key", "check"], "left").select(
            "doc_id",
            F.coalesce("component", "node", "doc_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            (F.coalesce("copies", F.lit(1)) - 1).alias("n_copies"),
        )
        return materialize(spark, found, "similar-documents")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates and number of links of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))
