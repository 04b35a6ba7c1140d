"""Personal data: direct identifiers and the terms that give them away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  Each distinct value is then a protected entity, and the corpus
tells which words disclose it: a word that stands near an entity, and hardly
anywhere else in the corpus, carries most of the information content of that
entity.  The measure is pointwise mutual information over the entity's own
information content (1 means that the word identifies the entity); few places
are weaker evidence and lower it.  Above `remove_at` a word is removed, above
`generalise_at` it is replaced by a general placeholder.

Rare words also stand near an entity by chance.  How many would do so follows
from how many words of the same frequency the corpus has.  Where that explains
more than a small share of those found, none of them is taken to disclose
anything.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.text import NOT_TERM, TERM, let, match_spans, text_or_empty, unused_name
from fleetlens.session import materialize
from fleetlens.tables import read_table

# A match starts where the last one ended or at the start of a run of its characters:
# the same matches as without this, but a long run is read once instead of once per character.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn checksum: every second digit from the right counts double, less 9 above 9."""
    places = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: let(d.cast("int") * (1 + i % 2), lambda v: F.when(v > 9, v - 9).otherwise(v)),
    )
    return F.aggregate(places, F.lit(0), lambda total, v: total + v) % 10 == 0


def _card(value: Column) -> Column:
    return let(_digits(value), lambda d: F.when(F.length(d).between(14, 19), passes_luhn(d)).otherwise(False))


# kind, pattern, test that a match must pass, and what a text must match to hold any
IDENTIFIERS = (
    ("email", _EMAIL, None, "@"),
    ("ip", _IP, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), r"[0-9]\.[0-9]"),
    ("card", _CARD, _card, r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"),
    ("phone", _PHONE, lambda v: F.length(_digits(v)).between(10, 15), r"\+[0-9]"),
)


def identifier_spans(text: Column) -> Column:
    """Spans of direct identifiers, ordered by start and then by kind as listed."""

    def of_kind(rank: int, kind: str, pattern: str, test, hint: str) -> Column:
        spans = F.transform(
            match_spans(text, pattern, test),
            lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], F.lit(kind).alias("kind"), m["match"].alias("value")),
        )
        return F.when(text.rlike(hint), spans).otherwise(F.array()).cast(SPAN)

    found = F.sort_array(F.concat(*[of_kind(rank, *rule) for rank, rule in enumerate(IDENTIFIERS)]))
    return F.when(text.rlike("@|[0-9]"), found).otherwise(F.array().cast(SPAN))


def _terms(text: Column) -> Column:
    """Distinct lower-case words of at least three characters without digits."""
    words = F.split(F.lower(text), NOT_TERM + "+")
    return F.array_distinct(F.filter(words, lambda w: (F.length(w) >= 3) & ~w.rlike("[0-9]")))


def _surroundings(marked: DataFrame, reach: int) -> DataFrame:
    """(value, around): the different texts within `reach` characters of each protected value."""
    near = marked.select("text", F.explode("spans").alias("s"))
    # One character more on each side tells whether the cut goes through a word, which is then left out.
    start = F.greatest(F.lit(0), F.col("s.start") - reach - 1)
    before = F.substring("text", start + 1, F.col("s.start") - start)
    after = F.substring("text", F.col("s.end") + 1, F.lit(reach + 1))
    around = F.concat_ws(
        " ",
        F.when(start > 0, F.regexp_replace(before, f"^{TERM}+", "")).otherwise(before),
        F.when(F.length(after) > reach, F.regexp_replace(after, f"(?<!{TERM}){TERM}+$", "")).otherwise(after),
    )
    return near.select(F.col("s.value").alias("value"), F.lower(around).alias("around")).distinct()


def _beyond_chance(found: DataFrame, entities: DataFrame, words: DataFrame, false_share: float) -> DataFrame:
    """The rows of `found` whose kind is more frequent than chance explains.

    A kind is a number of places of the value (`n_value`), of documents with
    the term (`n_term`) and of places where both meet (`n_both`).  Chance
    spreads the words of the corpus evenly over all places.
    """
    met, occurrences = found.agg(F.sum("n_both")).first()[0] or 0, words.agg(F.sum("n_term")).first()[0] or 1
    places = entities.agg(F.sum("n_value")).first()[0] or 1
    meetings = F.col("n_term") * F.col("n_value") * F.lit(met / places / occurrences)
    # At least n_both of so many expected meetings: the Poisson distribution, with Stirling's formula for the factorial.
    n = F.col("n_both")
    chance = F.least(F.lit(1.0), F.exp(n * (1 + F.log(meetings / n))) / F.sqrt(2 * math.pi * n))
    kinds = (
        found.groupBy("n_value", "n_term", "n_both")
        .agg(F.count(F.lit(1)).alias("n_found"))
        .join(words.groupBy("n_term").agg(F.count(F.lit(1)).alias("n_terms")), "n_term")
        .join(entities.groupBy("n_value").agg(F.count(F.lit(1)).alias("n_values")), "n_value")
        .where(F.col("n_terms") * F.col("n_values") * chance <= false_share * F.col("n_found"))
    )
    kinds = materialize(found.sparkSession, kinds.select("n_value", "n_term", "n_both"), "telling-frequencies")
    return found.join(kinds, ["n_value", "n_term", "n_both"], "left_semi")


def disclosing_terms(docs: DataFrame, marked: DataFrame, reach: int = 80, least: float = 0.8, false_share: float = 0.1) -> DataFrame:
    """(value, term, disclosure): the words that reveal a protected value.

    `docs` is the corpus, `marked` its texts with identifiers and their `spans`.  A term counts for a value if it stands
    within `reach` characters of it.  Places with the same surroundings count
    once, so copies of one document add nothing.  At most `false_share` of the
    terms of any frequency are expected to stand there by chance.
    """
    spark = docs.sparkSession
    places = materialize(spark, _surroundings(marked, reach), "entity-places")
    entities = places.groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
    # Counted before anything is joined, so that each task sends a word once.
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), NOT_TERM + "+"))).alias("term"))
    words = words.groupBy("term").agg(F.count(F.lit(1)).alias("n_term")).where((F.length("term") >= 3) & ~F.col("term").rlike("[0-9]"))
    words = materialize(spark, words, "word-documents")
    found = (
        places.select("value", F.explode(_terms(F.col("around"))).alias("term"))
        .groupBy("value", "term")
        .agg(F.count(F.lit(1)).alias("n_both"))
        .where(~F.contains(F.lower("value"), F.col("term")))
        .join(entities, "value")
        .join(words, "term")
    )
    found = materialize(spark, found, "entity-terms")
    total = max(docs.count(), 2)
    information = F.log((total + 1) / F.col("n_value"))
    # As if the term had also been seen elsewhere: once for a single common place, less the more there are.
    seen = F.greatest("n_term", "n_both") + 1 / F.col("n_both")
    mutual = F.log((total + 1) * F.col("n_both") / (F.col("n_value") * seen))
    return (
        _beyond_chance(found, entities, words, false_share)
        .select("value", "term", F.least(F.lit(1.0), mutual / information).alias("disclosure"))
        .where(F.col("disclosure") >= least)
    )


def sanitise(docs: DataFrame, generalise_at: float = 0.8, remove_at: float = 0.95) -> DataFrame:
    """Adds `spans` and `clean_text` to each row of `docs` (columns `doc_id`, `text`).

    `spans` has the direct identifiers and, as kind `term`, the words that
    disclose an identifier of any text.  In `clean_text` identifiers and
    strongly disclosing words are cut to their kind in brackets and weaker
    ones become `[word]`.  A null text counts as empty.  Rows that repeat an
    id and a text get the same result.  Other columns stay, whatever their names;
    input columns `spans` and `clean_text` are replaced.
    """
    spark = docs.sparkSession
    spans = identifier_spans(text_or_empty())
    marked = docs.select("doc_id", "text", spans.alias("spans")).where(F.size("spans") > 0)
    marked = materialize(spark, marked, "identifiers")
    terms = disclosing_terms(docs, marked, least=generalise_at)
    terms = materialize(spark, terms.groupBy("term").agg(F.max("disclosure").alias("disclosure")), "revealing-terms")
    key, revealed = unused_name(docs, "text_key"), unused_name(docs, "revealed")
    by_text = (
        docs.select(F.xxhash64("doc_id", "text").alias(key), F.explode(_terms(F.col("text"))).alias("term"))
        .join(terms, "term")
        .distinct()
        .groupBy(key)
        .agg(F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias(revealed))
    )
    # Written first, so that its size is known and decides how the texts are joined.
    by_text = materialize(spark, by_text, "terms-by-text")
    joined = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(by_text, key, "left")

    pattern = F.concat(F.lit(f"(?iu)(?<!{TERM})(?:"), F.array_join(F.map_keys(revealed), "|"), F.lit(f")(?!{TERM})"))
    revealing = F.transform(
        match_spans(text_or_empty(), pattern),
        lambda m: F.struct(m["start"], F.lit(len(IDENTIFIERS)).alias("rank"), m["end"], F.lit("term").alias("kind"), m["match"].alias("value")),
    )
    direct = identifier_spans(text_or_empty())
    both = F.when(F.col(revealed).isNull(), direct).otherwise(F.sort_array(F.concat(direct, revealing.cast(SPAN))))

    def placeholder(span: Column) -> Column:
        weak = (span["kind"] == "term") & (F.col(revealed)[F.lower(span["value"])] < remove_at)
        return F.when(weak, "[word]").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(text_or_empty(), done["at"] + 1, span["start"] - done["at"])
        grown = F.struct(span["end"].alias("at"), F.concat(done["text"], before, placeholder(span)).alias("text"))
        return F.when(span["start"] >= done["at"], grown).otherwise(done)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(
        "spans", start, cut, lambda done: F.concat(done["text"], F.substring(text_or_empty(), done["at"] + 1, F.length(text_or_empty())))
    )
    return joined.withColumn("spans", both).withColumn("clean_text", clean).drop(key, revealed)


def _is(kind: str):
    return lambda span: span["kind"] == kind


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = sanitise(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [
        F.size(F.filter("spans", _is(kind))).cast("long").alias(f"n_{kind}")
        for kind, *_ in IDENTIFIERS
    ]
    direct = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(places(direct), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
