"""Benchmark decontamination with a positional inverted index.

The corpus is indexed in segments of whole documents: for every word, the
places where it stands.  Benchmark texts are cut into windows of consecutive
words.  A segment looks a window up from its rarest words: their places,
moved back by the word's offset in the window, are the candidate starts, and
the other words' places confirm or refute them.  All words in place is an
exact match; up to two words off, for a full window, is a near match.

A segment is searched by the task that indexed it and then dropped, so a task
holds one segment at a time however large the corpus is, and nothing is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.tables import read_table

WINDOW = 10
MISSES = 2  # words of a full window that a near match may lack
SEGMENT_WORDS = 500_000
WINDOWS_AT_ONCE = 200_000
PLACES_AT_ONCE = 500_000  # candidate starts that are checked at once

# Upper-case letters become lower-case, digits, letters and all bytes beyond ASCII stay, the rest separates words.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_BYTES).split()


@dataclass(frozen=True)
class Segment:
    """Whole documents with the places of their words.

    Places run through the segment with a gap of one window between
    documents, so no window spans two of them.  `places[ends[i - 1]:ends[i]]`
    is where word i of `numbers` stands.
    """

    doc_ids: list
    starts: np.ndarray
    lengths: np.ndarray
    numbers: dict[bytes, int]
    ends: np.ndarray
    places: np.ndarray


def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
    """Indexes rows of (doc_id, text) in segments of bounded size, or of one document where that is longer."""

    def indexed() -> Segment:
        sizes = np.array(lengths, np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes + WINDOW)[:-1]])
        word = np.concatenate(codes)
        place = np.arange(len(word)) + np.repeat(np.arange(len(ids)) * WINDOW, sizes)
        ends = np.cumsum(np.bincount(word, minlength=len(numbers)))
        return Segment(ids, starts, sizes, numbers, ends, place[np.argsort(word, kind="stable")])

    ids, lengths, codes, numbers, held = [], [], [], {}, 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            words = words_of(text.as_py())
            codes.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words)))
            ids.append(doc_id.as_py())
            lengths.append(len(words))
            held += len(words) + WINDOW
            if held >= SEGMENT_WORDS:
                yield indexed()
                ids, lengths, codes, numbers, held = [], [], [], {}, 0
    if ids:
        yield indexed()


@dataclass(frozen=True)
class Windows:
    """The windows of all benchmark texts.

    `codes` has the texts one after another as numbers of `words`, those
    shorter than a window filled up with -1.  Window i begins at `starts[i]` and
    belongs to item `owners[i]` of the sorted `names`.
    """

    names: list[str]
    words: list[bytes]
    codes: np.ndarray
    starts: np.ndarray
    owners: np.ndarray

    def blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(windows as rows of word numbers, their items), a bounded number at a time."""
        if len(self.starts):
            every = np.lib.stride_tricks.sliding_window_view(self.codes, WINDOW)
            for at in range(0, len(self.starts), WINDOWS_AT_ONCE):
                yield every[self.starts[at : at + WINDOWS_AT_ONCE]], self.owners[at : at + WINDOWS_AT_ONCE]


def query_windows(items: list[tuple[str, str | None]]) -> Windows:
    """The windows of (item_id, text) rows; ids that repeat are one item."""
    names = sorted({item_id for item_id, _ in items})
    item = {name: k for k, name in enumerate(names)}
    numbers: dict[bytes, int] = {}
    codes, starts, owners, end = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for name, text in items:
        words = words_of(text)
        if words:
            found = [numbers.setdefault(w, len(numbers)) for w in words] + [-1] * (WINDOW - len(words))
            codes.append(np.array(found, np.int32))
            starts.append(np.arange(end, end + len(found) - WINDOW + 1))
            owners.append(np.full(len(starts[-1]), item[name]))
            end += len(found)
    return Windows(names, list(numbers), *(np.concatenate(x) for x in (codes, starts, owners)))


def _search(
    windows: np.ndarray, first: np.ndarray, count: np.ndarray, places: np.ndarray, word_at: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(window, start, misses) of every exact and near match in one segment; a match may come several times.

    Word w of the benchmark stands at `count[w]` places from `places[first[w]]` on,
    and `word_at` has the benchmark's words by place.
    """
    used = windows >= 0
    counts = np.where(used, count[windows], np.iinfo(np.int64).max)
    lengths = used.sum(axis=1)
    rarest = np.argsort(counts, axis=1, kind="stable")[:, : MISSES + 1]
    for rank in range(MISSES + 1):
        offset = rarest[:, rank]
        hits = np.take_along_axis(counts, offset[:, None], 1)[:, 0]
        # A short text has exact matches only, and its rarest word finds them all.
        at = np.flatnonzero((hits > 0) & ((lengths == WINDOW) | (rank == 0)) & (hits < np.iinfo(np.int64).max))
        total = np.cumsum(hits[at])
        for some in np.split(at, np.searchsorted(total, np.arange(PLACES_AT_ONCE, total[-1], PLACES_AT_ONCE)) if len(at) else []):
            n = hits[some]
            window = np.repeat(some, n)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = places[np.repeat(first[windows[some, offset[some]]], n) + step] - offset[window]
            window, start = window[start >= 0], start[start >= 0]
            misses = np.zeros(len(window), np.int64)
            for k in range(WINDOW):
                expected = windows[window, k]
                misses += (expected >= 0) & (word_at[start + k] != expected)
                on = misses <= np.where(lengths[window] == WINDOW, MISSES, 0)
                window, start, misses = window[on], start[on], misses[on]
            yield window, start, misses


def find_windows(segment: Segment, asked: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words inside exact matches by document, and the sorted (document, item) pairs with exact and with near matches."""
    starts, lengths, ends = segment.starts, segment.lengths, segment.ends
    row = np.fromiter((segment.numbers.get(w, -1) for w in asked.words), np.int64, len(asked.words))
    first, count = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
    there = np.flatnonzero(row >= 0)
    count[there] = np.diff(ends, prepend=0)[row[there]] if len(there) else 0
    first[there] = ends[row[there]] - count[there] if len(there) else 0
    size = int(starts[-1] + lengths[-1])
    word_at = np.full(size + 2 * WINDOW, -2, np.int64)  # -2 for words that the benchmark doesn't have
    for w in there:
        word_at[segment.places[first[w] : first[w] + count[w]]] = w

    covered = np.zeros(size + WINDOW, bool)
    pairs: tuple[list, list] = ([np.zeros(0, np.int64)], [np.zeros(0, np.int64)])
    for windows, owner in asked.blocks() if len(there) else ():
        for window, start, misses in _search(windows, first, count, segment.places, word_at):
            used = windows[window] >= 0
            doc = np.searchsorted(starts, start, "right") - 1
            inside = start + used.sum(axis=1) <= starts[doc] + lengths[doc]
            exact = inside & (misses == 0)
            covered[(start[exact, None] + np.arange(WINDOW))[used[exact]]] = True
            for found, kind in zip(pairs, (exact, inside & (misses > 0))):
                found.append(np.unique(doc[kind] * len(asked.names) + owner[window[kind]]))
    before = np.concatenate([[0], np.cumsum(covered)])
    return before[starts + lengths] - before[starts], *(np.unique(np.concatenate(found)) for found in pairs)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items, near_items) for each row of `docs` (`doc_id`, `text`).

    `benchmark` has `item_id` and `text`.  `n_hit` counts words inside exact
    matches of any window of ten words, or of a whole shorter text; `items`
    and `near_items` are the sorted ids, as text, with exact and with near
    matches.  The benchmark's words are sent to every task, which looks them up
    in blocks of bounded size.  Null texts have no words and match nothing;
    repeated rows are searched each on their own, repeated items count once.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where(F.col("text").isNotNull())
    asked = query_windows([tuple(row) for row in items.toLocalIterator()])
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_hit", T.LongType()),
            T.StructField("items", T.ArrayType(T.StringType())),
            T.StructField("near_items", T.ArrayType(T.StringType())),
        ]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(asked.names, pa.string())
        id_type = None

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                yield batch

        for segment in segments(typed()):
            n_hit, *pairs = find_windows(segment, asked)
            columns = [pa.array(segment.doc_ids, id_type), pa.array(segment.lengths), pa.array(n_hit.astype(np.int64))]
            for found in pairs:
                doc, item = np.divmod(found, max(len(names), 1))
                cuts = np.searchsorted(doc, np.arange(len(segment.doc_ids) + 1)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(cuts), names.take(pa.array(item))))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark texts found in every document."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
