"""Empty tables, very long texts and clashing columns for the operators on documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mixed_sources
from fleetlens.llm.languages import BITS, LanguageModel, identify_languages
from fleetlens.llm.leakage import find_leaks
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.pages import extract_main_text
from fleetlens.llm.similar import similar_documents

SCHEMA = "doc_id long, source string, text string"
# Names that the operators would like to use for columns of their own.
CLASHING = "text_key revealed of_words of_lines found names rules repeating numbers removed taken_doc_id taken_size key words n at".split()


def languages(docs):
    return identify_languages(docs, LanguageModel(["en"], np.zeros((1 << BITS, 1), np.float32), np.zeros(1), 1.0))


def pages(docs):
    return extract_main_text(docs.withColumn("html", F.col("text")))


def mixed(docs):
    return mixed_sources(docs.sparkSession, docs, "")


def leaks(docs):
    return find_leaks(docs, docs.sparkSession.createDataFrame([(1, "long text")], "item_id long, text string"))


@pytest.mark.parametrize("operator", [leaks, similar_documents, mix_sources])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
