"""Line-first cleaning of documents.

Every line is judged on its own by punctuation, navigation, symbol and
boilerplate rules.  Lines that fail are removed, and a document that loses
too much of its text this way is rejected.  Two document-wide measures, its
length and the share of repeated wording, reject before the lines count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import BLANK, NOT_BLANK, blank_separated, let, text_or_empty, unused_name
from fleetlens.tables import read_table

# Phrases that mark a line made mostly of them as site furniture rather than prose.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy", "enable javascript",
    "forgot password", "log in", "powered by", "privacy policy", "read more", "share this", "sign up", "skip to content",
    "subscribe to", "terms of service", "terms of use",
)
WINDOW = 8


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of `window` words (a power of two) found at least twice in the text."""

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["hash"] == b["hash"], F.lit(False))

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        found_again = let(
            by_hash,
            lambda s: F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))),
        )
        starts = F.sort_array(F.transform(found_again, lambda x: x["at"]))
        new_words = let(
            starts,
            lambda p: F.transform(p, lambda x, k: F.least(F.lit(window), F.coalesce(x - F.get(p, k - 1), F.lit(window)))),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, n: total + n)

    def joined(hashes: Column, width: int) -> Column:
        """Hash of each run of 2 * `width` words, from the hashes of runs of `width`."""
        return let(
            hashes,
            lambda h: F.zip_with(
                F.slice(h, 1, F.size(h) - width), F.slice(h, width + 1, F.size(h) - width), lambda a, b: F.xxhash64(a, b)
            ),
        )

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    width = 1
    while width < window:
        hashed, width = joined(hashed, width), 2 * width
    return F.when(
        F.size(words) > window,
        let(
            hashed,
            lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0),
        ),
    ).otherwise(0)


def mostly_boilerplate(line: Column) -> Column:
    """Whether boilerplate phrases, as whole words, make up half of a line or more; prose may mention them."""
    phrases = rf"\b(?:{'|'.join(BOILERPLATE)})\b"
    lower = F.lower(line)
    return lower.rlike(phrases) & (2 * F.length(F.regexp_replace(lower, phrases, "")) <= F.length(line))


def fails_line_rules(line: Column) -> Column:
    """Whether a line is navigation, symbol noise or boilerplate instead of prose."""
    length = F.length(line)
    marks = let(
        F.size(F.split(line, r"[|\u00BB\u203A\u2022#*$%&<>{}=~^!?\\]")) - 1,
        lambda n: (n >= 3) & (n * 3 >= F.size(F.split(line, BLANK))),
    )
    return (
        marks
        | ((length <= 200) & mostly_boilerplate(line))
        | ((length >= 200) & ~line.rlike(r"[.!?;:,\u3002\uFF01\uFF1F]"))
    )


def clean_documents(docs: DataFrame, max_removed: float = 0.5) -> DataFrame:
    """Adds word and repetition counts, `base_failed`, `clean_text` and `kept` to each row.

    `clean_text` holds the lines that pass, in order.  `kept` is false for
    documents under 20 words, with over 30% repeated wording, or that lose
    more than `max_removed` of their characters.  A null text counts as
    empty: no words, not kept.  Rows are judged alone, so repeated rows and
    ids get equal results; other columns pass through, except that the
    columns named here replace input columns of the same name.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK))
    words = let(
        blank_separated(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n"),
            F.length(F.array_join(w, "")).cast("long").alias("chars"),
            repeated_words(w).cast("long").alias("repeated"),
        ),
    )
    judged = let(
        lines,
        lambda rows: F.struct(
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("repeated"),
            F.length(F.array_join(rows, "\n")).alias("length"),
            F.array_join(F.filter(rows, lambda line: ~fails_line_rules(line)), "\n").alias("text"),
        ),
    )
    of_words, of_lines = unused_name(docs, "of_words"), unused_name(docs, "of_lines")
    counted = docs.withColumns({of_words: words, of_lines: judged}).withColumns(
        {
            "n_words": F.col(of_words)["n"],
            "word_chars": F.col(of_words)["chars"],
            "n_symbols": (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long"),
            "n_dup_lines": F.col(of_lines)["repeated"],
            "n_repeat_words": F.col(of_words)["repeated"],
            "clean_text": F.col(of_lines)["text"],
        }
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.length("clean_text") >= (1 - max_removed) * F.col(of_lines)["length"]))
        .drop(of_words, of_lines)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
