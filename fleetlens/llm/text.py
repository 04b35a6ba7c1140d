"""Column expressions on text that the corpus operators share.

All of them run inside the JVM.  Word and line positions follow from the
pieces between matches, so no expression needs a per-character loop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]+"
NOT_BLANK = r"[^\x20\x09-\x0D]"

# Letters, digits and everything outside ASCII; ASCII punctuation and blanks separate words.
TERM = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
# Listed one by one, which the regex engine looks up in a table; ranges take it twice as long.
NOT_TERM = "[" + "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum()) + "]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def unused_name(docs: DataFrame, name: str) -> str:
    """`name`, with underscores in front if `docs` has such a column already."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_or_empty(column: str | Column = "text") -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def blank_separated(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, BLANK), "")


def word_count(text: Column) -> Column:
    return F.size(blank_separated(text)).cast("long")


def term_count(text: Column) -> Column:
    """Number of words made of letters, digits and non-ASCII characters."""
    return F.size(F.array_remove(F.split(text, NOT_TERM + "+"), "")).cast("long")


def match_spans(text: Column, pattern: str | Column, keep: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost non-overlapping matches as array<struct<start,end,match>>.

    Positions count code points, the end is exclusive.  The text between the
    matches gives their positions.  `keep` filters on the matched string; a
    match that it drops still takes up its place.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    span = "array<struct<start:int,end:int,match:string>>"
    none = F.array().cast(span)

    def placed(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), F.length)

        def with_next(done: Column, step: Column) -> Column:
            start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + step["gap"]
            return F.concat(
                done,
                F.array(F.struct(start.alias("start"), (start + F.length(step["match"])).alias("end"), step["match"].alias("match"))),
            ).cast(span)

        steps = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
        spans = F.aggregate(steps, none, with_next)
        return F.filter(spans, lambda s: keep(s["match"])) if keep else spans

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(none))
