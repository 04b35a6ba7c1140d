"""Secrets in texts: credentials found by pattern and strings too random to be words.

Passwords and tokens that a text assigns by name, access key ids and long
hexadecimal strings are found by pattern.  Every other long unbroken string
is a candidate.  A window slides over it, and the Shannon entropy of each
window follows from the one before by the counts of the character that enters
and the one that leaves.  What counts as random depends on the characters that
the string is made of.  Known harmless kinds of strings are let off.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import match_spans, text_or_empty
from fleetlens.tables import read_table

_VALUE = r"[A-Za-z0-9+/_.=-]"
_ASSIGN = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?{_VALUE}++"""
_LONG_VALUE = rf"""^[^:=]*[:=]\x20*["']?{_VALUE}{{6,}}$"""

# kind, pattern, test that a match must pass.  A run that is too short can't hold a longer match, so the last two
# patterns ask for the length at once.
CREDENTIALS = (
    ("assign", _ASSIGN, lambda m: m.rlike(_LONG_VALUE)),
    ("access", r"AKIA[A-Z0-9]{16,}+", None),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", None),
)

WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"

# Characters of a candidate and the entropy in bits from which a window of them is random; the first that fits counts.
# Twenty random hexadecimal digits have 3.4 bits on average, twenty random letters and digits 4.1; words stay under 3.7.
CLASSES = (
    (r"^[0-9]+$", 2.9),
    (r"^[0-9A-Fa-f-]+$", 3.1),
    (r"^(?:[a-z_/-]+|[A-Z_/-]+)$", 3.95),
    (r"^[A-Za-z_/-]+$", 3.9),
    (r"", 3.75),
)

ALLOWED = (
    r"(?i)^[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}$",  # identifiers of records
    r"(?i)example|sample|placeholder|changeme|your[_-]|dummy|x{6}",  # stand-ins in instructions
    r"(?i)abcdefgh|hijklmno|qrstuvw|12345678|qwertyui",  # alphabets and keyboard rows
    r"^/?(?:[A-Za-z0-9_-]{1,16}/){2,}[A-Za-z0-9_-]{0,16}$",  # paths
    r"^(?:[A-Za-z]+|[0-9]{1,4})(?:[_-](?:[A-Za-z]+|[0-9]{1,4}))+$",  # names joined by dashes
)

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def greatest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits a character, of any `window` characters in a row; 0 for shorter values."""
    weights = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)])
    state = lambda held, total, best: F.struct(held.alias("held"), total.alias("total"), best.alias("best"))

    def count(held: Column, char: Column) -> Column:
        return F.length(held) - F.length(F.replace(held, char, F.lit("")))

    def slide(at: Column, char: Column) -> Column:
        full = F.length(at["held"]) == window
        leaving = count(at["held"], F.substring(at["held"], 1, 1))
        held = F.when(full, F.substring(at["held"], 2, window)).otherwise(at["held"])
        total = at["total"] - F.when(full, F.get(weights, leaving) - F.get(weights, leaving - 1)).otherwise(0.0)
        entering = count(held, char)
        total = total + F.get(weights, entering + 1) - F.get(weights, entering)
        grown = F.concat(held, char)
        entropy = F.when(F.length(grown) == window, math.log2(window) - total / window).otherwise(0.0)
        return state(grown, total, F.greatest(at["best"], entropy))

    return F.aggregate(F.split(value, ""), state(F.lit(""), F.lit(0.0), F.lit(0.0)), slide, lambda at: at["best"])


def is_random(value: Column) -> Column:
    """Whether a string of letters, digits and +/_=- looks drawn at random and is of no harmless kind."""
    threshold = F.coalesce(*[F.when(value.rlike(chars), F.lit(bits)) for chars, bits in CLASSES])
    harmless = F.lit(False)
    for pattern in ALLOWED:
        harmless = harmless | value.rlike(pattern)
    return ~harmless & (greatest_entropy(value) >= threshold)


def secret_spans(text: Column) -> Column:
    """array<struct<start,rank,end,kind,value>> of all secrets, ordered by start and then by kind.

    Positions count code points, the end is exclusive.  Random strings that
    overlap a credential are part of it and not listed again.
    """

    def of_kind(rank: int, kind: str, spans: Column) -> Column:
        return F.transform(
            spans, lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind).alias("kind"), m["match"].alias("value"))
        ).cast(SPAN)

    known = F.concat(*[of_kind(rank, kind, match_spans(text, pattern, test)) for rank, (kind, pattern, test) in enumerate(CREDENTIALS)])

    def with_random(found: Column) -> Column:
        apart = lambda m: ~F.exists(found, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
        candidates = F.filter(match_spans(text, CANDIDATE), apart)
        random = F.filter(candidates, lambda m: is_random(m["match"]))
        return F.sort_array(F.concat(found, of_kind(len(CREDENTIALS), "random", random)))

    return F.transform(F.array(known), with_random)[0]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Adds `secrets`, the spans of all secrets in the whole `text`, to each row.

    Null and empty texts have none.  Repeated rows get the same spans.  An input
    column named `secrets` is replaced, all others stay.
    """
    return docs.withColumn("secrets", secret_spans(text_or_empty()))


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[number(kind) for kind, *_ in CREDENTIALS],
        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
    )
