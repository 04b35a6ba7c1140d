"""Language identification from character n-grams.

A multinomial logistic regression on hashed TF-IDF n-grams.  Document
frequencies come from all training texts.  The weights are learned by
follow-the-regularised-leader with an elastic-net penalty, which leaves most
of them at zero, on a bounded sample per language.  A temperature fitted on a
part of the sample that the weights have not seen turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import unused_name
from fleetlens.tables import read_table

BITS = 16  # hashed n-grams: 2 ** BITS buckets
SCALE = 100.0  # term frequencies count in percent of a text's n-grams
PIECE = 500_000  # characters hashed at once
UNKNOWN = "und"


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all bigrams and trigrams of a text, in lower case, with anything but letters as a blank."""
    for start in range(0, len(text), PIECE):
        piece = f" {text[start : start + PIECE + 2].lower()} "
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        codes[(codes < 97) | ((codes > 122) & (codes < 128))] = 32
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        triples = pairs[:-1] * np.uint32(31) + codes[2:] * np.uint32(0xC2B2AE3D)
        yield np.concatenate([pairs >> np.uint32(32 - BITS), triples >> np.uint32(32 - BITS)])


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and their shares in percent."""
    counts = np.zeros(1 << BITS, np.int64)
    for buckets in ngram_buckets(text):
        counts += np.bincount(buckets, minlength=1 << BITS)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), (counts[found] * (SCALE / counts.sum())).astype(np.float32)


@dataclass
class LanguageModel:
    """`weights` hold one row per bucket and one column per language, inverse document frequencies included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for buckets in ngram_buckets(text):
            total += self.weights.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            n += len(buckets)
        return softmax((total * (SCALE / max(n, 1)) + self.bias) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Number of texts with each bucket, and of all texts, from every row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                own = np.zeros(1 << BITS, bool)
                for buckets in ngram_buckets(text.as_py()):
                    own[buckets] = True
                seen += own
                n += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, -1)), pa.array(np.append(seen[found], n))], names=["bucket", "n"]
        )

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    buckets, numbers = rows["bucket"].to_numpy(), rows["n"].to_numpy()
    counts = np.zeros(1 << BITS)
    counts[buckets[buckets >= 0]] = numbers[buckets >= 0]
    return counts, int(numbers[buckets < 0].sum())


def follow_regularised_leader(
    samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, idf: np.ndarray, classes: int, epochs: int = 4,
    rate: float = 0.5, l1: float = 0.02, l2: float = 0.05,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias from buckets and their shares; the last bucket row is the bias, which has no penalty."""
    z, n = np.zeros((2, (1 << BITS) + 1, classes))

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == 1 << BITS, 0.0, 1.0)[:, None]
        part = z[at]
        shrunk = np.sign(part) * np.maximum(np.abs(part) - l1 * penalty, 0)
        return -shrunk / ((1.0 + np.sqrt(n[at])) / rate + l2 * penalty)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(samples)):
            buckets, shares = samples[k]
            at, x = np.append(buckets, 1 << BITS), np.append(shares * idf[buckets], 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[labels[k]] -= 1
            gradient = x[:, None] * error
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    everything = weights(np.arange((1 << BITS) + 1))
    return everything[:-1], everything[-1]


def fit_languages(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Learns from `text` and `lang` of the given rows; rows without label or letters are left out.

    Document frequencies cover all rows.  Weights and temperature come from at
    most `per_language` different texts of each language, drawn by a hash of
    the text; copies of a text count as one.  Without any usable row the model
    knows no language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    key = F.xxhash64("text")
    sizes = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(F.approx_count_distinct(key).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0), 1.0)
    seen, total = document_frequencies(usable)
    idf = np.log((1 + total) / (1 + seen)) + 0.1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("key", pa.int64()), ("lang", pa.string()), ("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])
        for batch in batches:
            for key, lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                buckets, shares = frequencies(text)
                yield pa.RecordBatch.from_pylist([{"key": key, "lang": lang, "buckets": buckets, "shares": shares}], schema)

    # A little more than wanted is drawn, copies go, and the limit cuts the rest.
    share = F.pmod(key, F.lit(1 << 30)) / float(1 << 30)
    rates = F.create_map(*[F.lit(v) for lang in languages for v in (lang, 1.2 * per_language / sizes[lang])])
    drawn = usable.select(key.alias("key"), "lang", "text").where(share < rates[F.col("lang")]).dropDuplicates(["key", "lang"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    sample = drawn.withColumn("place", place).where(F.col("place") <= per_language).select("key", "lang", "text")
    rows = sample.mapInArrow(vectors, "key long, lang string, buckets array<int>, shares array<float>").toArrow()
    rows = rows.take(pc.sort_indices(rows, [("key", "ascending"), ("lang", "ascending")])).combine_chunks()
    # Views of the received arrays: the sample is held once.
    samples = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(rows["buckets"], rows["shares"])]
    labels = np.array([languages.index(lang.as_py()) for lang in rows["lang"]], np.int64)
    unseen = np.arange(len(samples)) % 5 == 4
    weights, bias = follow_regularised_leader(
        [s for s, u in zip(samples, unseen) if not u], labels[~unseen], idf, len(languages)
    )
    temperature = 1.0
    if unseen.any():
        held = [samples[k] for k in np.flatnonzero(unseen)]
        logits = np.stack([(shares * idf[buckets]) @ weights[buckets] + bias for buckets, shares in held])
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(logits)), labels[unseen]] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.05, 20, 61), key=loss))
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds `lang_pred` and `lang_score`, its probability, to each row, from the whole text.

    Null texts, texts without a letter, and all texts if the model knows no
    language, get `und` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            if model.languages and has_letter(text):
                p = model.probabilities(text)
                found.append((model.languages[int(p.argmax())], float(p.max())))
            else:
                found.append((UNKNOWN, 0.0))
        return pd.DataFrame(found, columns=["lang", "score"])

    found = unused_name(docs, "found")
    predicted = docs.withColumn(found, predict("text"))
    return predicted.withColumns({"lang_pred": F.col(found)["lang"], "lang_score": F.col(found)["score"]}).drop(found)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    found = identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
