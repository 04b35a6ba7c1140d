"""Corpus-wide operators against brute force on small made-up corpora."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest

from corpus_pipeline import mixed_sources
from fleetlens.llm.components import connected_components
from fleetlens.llm.leakage import SEGMENT_WORDS, find_leaks, segments
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.similar import similar_documents
from fleetlens.session import ensure_checkpoint_dir


def _words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 30)] + [(100, k) for k in range(101, 120)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 10 for k in range(10, 31)}, **{k: 100 for k in range(100, 120)}}


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(1)
    texts: list[str | None] = [None, "", "two words", "Two words!"]
    for _ in range(12):
        base = _words(rng, 80)
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 3, 8):
            changed = list(base)
            for at in rng.sample(range(80), edits):
                changed[at] = "edited"
            texts.append(" ".join(changed))

    def shingles(text: str | None) -> set:
        words = (text or "").lower().replace("!", "").split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    alike = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [sum(alike(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert [got[i].n_links for i in range(len(texts))] == links
    assert got[3].class_id == 2 and got[0].class_id == 0


def test_leaks_exact_near_and_short(spark):
    rng = random.Random(3)
    item, filler = _words(rng, 14), _words(rng, 50)
    off = [*item[:5], "other", *item[6:]]
    docs = [(1, " ".join(filler[:20] + item[:12] + filler[20:])), (2, " ".join(off[:10])), (3, "say Tiny-item now"), (4, None), (1, "nothing")]
    items = [(7, " ".join(item)), (8, "tiny item"), (9, None), (7, " ".join(item))]
    got = sorted(
        (r.doc_id, r.n_words, r.n_hit, r["items"], r.near_items)
        for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    )
    assert got[0] == (1, 1, 0, [], [])
    assert got[1][:4] == (1, 62, 12, ["7"])
    assert got[2][2:] == (0, [], ["7"])
    assert got[3][2:4] == (2, ["8"]) and got[4] == (4, 0, 0, [], [])


def test_leaks_in_documents_without_words(spark):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    docs = spark.createDataFrame([(k, text) for k, text in enumerate((None, "", " ... ", "!"))], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in find_leaks(docs.coalesce(1), items).collect()) == [(k, 0, 0) for k in range(4)]
    assert find_leaks(docs.limit(0), items).collect() == []


def test_leaks_are_found_without_storing_an_index(spark):
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('word ', id, ' of many') AS text").coalesce(1)
    items = spark.createDataFrame([(1, "word 7 of many"), (2, "8 of")], "item_id long, text string")
    assert {r.doc_id: r["items"] for r in find_leaks(docs, items).where("n_hit > 0").collect()} == {7: ["1"], 8: ["2"]}
    assert set(folder.iterdir()) == before


def test_corpus_is_indexed_one_segment_at_a_time():
    taken = []

    def batches():
        for k in range(20):
            taken.append(k)
            yield pa.RecordBatch.from_pydict({"doc_id": [k], "text": ["word " * (SEGMENT_WORDS // 2)]})

    first = next(segments(batches()))
    assert (first.doc_ids, taken) == ([0, 1], [0, 1])


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(k, "w " * rng.randint(0, 30), ("a", "b", "c", None)[k % 4]) for k in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(map(tuple, mix_sources(d).collect()), key=str) for d in (docs, docs.repartition(7)))
    assert first == again
    taken, target = {}, {}
    for _, source, size, source_size, goal, copies, words in first:
        assert words == size * copies <= 2 * size
        taken[source] = taken.get(source, 0) + words
        target[source] = goal
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r[2] for r in first)) < 1e-6


def test_mixed_corpus_has_the_texts_it_takes(spark):
    rows = [(k, f"text {k} " + "w " * (k % 30), ("a", "b", None)[k % 3]) for k in range(300)] + [(None, "no id", "a"), (900, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect() if r.copies}
    got = mixed_sources(spark, docs, "").collect()
    assert {r.doc_id: r.copies for r in got} == copies and len(got) == len(copies) < len(rows)
    assert {(r.doc_id, r.text, r.source) for r in got} <= set(rows)


@pytest.mark.parametrize(
    "job, large", [(similar_documents, {"fingerprints", "paths", "members"})]
)
def test_large_intermediate_tables_go_after_use(spark, job, large):
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    rng = random.Random(8)
    text = " ".join(_words(rng, 40))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, None)], "doc_id long, text string")
    assert job(docs).count() > 0
    left = {path.name.rsplit("-", 1)[0] for path in set(folder.iterdir()) - before}
    assert left and not left & large
