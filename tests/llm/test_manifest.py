"""The manifest against a tree that is built node by node."""

from __future__ import annotations

import hashlib

import pytest

from fleetlens.llm.manifest import BLOCK, FIELDS, verify_copy

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string"
NEW = ("leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(row: dict, text: str | None) -> str:
    values = [text if f == "text" else row[f] for f in FIELDS]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def steps(levels: list[list[str]], at: int) -> list[tuple[list[str], list[str]]]:
    found = []
    for level in levels[:-1]:
        first = at // 3 * 3
        found.append((level[first:at], level[at + 1 : first + 3]))
        at //= 3
    return found


def plain_manifest(rows: list[dict]) -> dict[int, tuple]:
    sources: dict = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        sources.setdefault(row["source"], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([row_hash(r, r["text"]) for r in sources[s]]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    done = {}
    for k, name in enumerate(names):
        for i, row in enumerate(sources[name]):
            path = steps(trees[name], i) + steps(top, k)
            own = row_hash(row, row["received"])
            for left, right in path:
                own = sha(*left, own, *right)
            proof = sha(*[s for left, right in path for s in left + right])
            leaf = row_hash(row, row["text"])
            done[row["doc_id"]] = (leaf, trees[name][-1][0], top[-1][0], proof, own, own == top[-1][0])
    return done


def verified(spark, rows: list[tuple]) -> list:
    return verify_copy(spark.createDataFrame(rows, SCHEMA)).collect()


@pytest.mark.parametrize("sizes", [[1], [3, 1, 2], [4, 10, 28, 1, 9], [BLOCK + 5, 2]])
def test_manifest_equals_a_plain_tree(spark, sizes):
    # Ids are spread and partly negative, and their order differs from that of the rows.
    names = [None, "", "b", "ü", "a", "z"]
    rows = [
        ((k * 7919 + s * 13) % 1_000_003 - 1000, names[s], "en" if k % 3 else None, k or None, f"t{k}\nä" if k % 5 else None, f"t{k}\nä" if k % 5 and k % 4 else None)
        for s, size in enumerate(sizes) for k in range(size)
    ]
    want = plain_manifest([dict(zip((*FIELDS[:4], "text", "received"), r)) for r in rows])
    assert {r.doc_id: tuple(r[c] for c in NEW) for r in verified(spark, rows)} == want


def test_odd_rows(spark):
    assert verified(spark, []) == []
    long = "word\n" * 300_000
    rows = [(1, "a", "en", 1, long, long), (2, "a", "en", 1, "x", "x"), (2, "a", "en", 1, "x", "x"), (None, "a", "en", 1, "x", "x")]
    got = verified(spark, rows)
    assert sorted((r.doc_id or 0, r.verified, r.folded_root is None) for r in got) == [(0, False, True), (1, True, False), (2, True, False), (2, True, False)]
    # Two different rows claim one id: one of them is in the tree.
    assert sorted(r.verified for r in verified(spark, [(1, "a", "en", 1, t, t) for t in "xyz"])) == [False, False, True]


def test_other_columns_do_not_matter(spark):
    rows = [(k, "a", "en", 1, "x", "x") for k in range(5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    clashing = docs
    for name in ("leaf", "root", "path", "index", "tree", "word", "block", "levels", "size", "row", "id"):
        clashing = clashing.selectExpr("*", f"'other' AS `{name}`")
    assert sorted(verify_copy(clashing).collect()) == sorted(verify_copy(docs).collect())
