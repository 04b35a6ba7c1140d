"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, as
(spark, docs, data_dir), and returns what it keeps with the columns of `docs`.
The last one adds how many copies of each document the mix takes.  `run` writes every stage's result before the next reads
it, so a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.fuzzy_lines import remove_repeated_lines
from fleetlens.llm.languages import UNKNOWN, fit_languages, identify_languages
from fleetlens.llm.leakage import find_leaks
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.similar import similar_documents
from fleetlens.llm.text import text_or_empty, unused_name, word_count
from fleetlens.session import materialize
from fleetlens.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is not among `ids`, null ids included."""
    ids = materialize(docs.sparkSession, ids.select(F.col("doc_id").alias("dropped_id")).distinct(), "dropped-ids")
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language is a toss-up."""
    model = fit_languages(docs.select("text", "lang"))
    kept = identify_languages(docs, model).where(
        (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    )
    return kept.select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts lines that repeat a line of an earlier document, and documents made of such lines only."""
    return remove_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = similar_documents(docs)
    return without(docs, groups.where(F.col("doc_id") != F.col("class_id"))).dropDuplicates(["doc_id", "text"])


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that quote a benchmark text."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return without(docs, leaks.where(F.col("n_hit") > 0))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of `copies` of each, in place of any column of that name."""
    mixed = mix_sources(docs).where("copies > 0")
    # Rows that agree in these columns are taken equally often.
    taken = mixed.select("doc_id", "source", "size", "copies").distinct()
    taken = taken.toDF(*[unused_name(docs, f"taken_{name}") for name in taken.columns])
    taken_id, taken_source, taken_size, copies = [taken[name] for name in taken.columns]
    same = (
        docs["doc_id"].eqNullSafe(taken_id)
        & docs["source"].eqNullSafe(taken_source)
        & (word_count(text_or_empty(docs["text"])) == taken_size)
    )
    return docs.join(taken, same).select(*[docs[c] for c in docs.columns if c.lower() != "copies"], copies.alias("copies"))


STAGES = [
    ("known_language", known_language),
    ("distinct_lines", distinct_lines),
    ("distinct_documents", distinct_documents),
    ("uncontaminated", uncontaminated),
    ("mixed_sources", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the table `documents`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name)
    return docs
