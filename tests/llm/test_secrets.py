"""Secret scanning on made-up credentials."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from fleetlens.llm.secrets import WINDOW, greatest_entropy, is_random, scan_secrets

ASSIGN = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_credentials(text: str) -> list[tuple[int, str, int]]:
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[1]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def test_credentials_equal_a_plain_search(spark):
    # All credentials are made up.
    key, digits = "AKIA" + "Q7" * 9, "0af3" * 7
    pieces = ["password: ", "token=ab ", 'API_KEY = "', "secret=token:abcdef ", "abcdef1 ", "ü\U0001f600", key, f"x{key}y", digits, digits[:20], "ABCDEF ", "\n", "passwd='", "==", "'"]
    draw = random.Random(5)
    texts = [None, "", *["".join(draw.choices(pieces, k=draw.randrange(1, 12))) for _ in range(400)], f"{digits} " * 3000]
    rows = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()
    for row in rows:
        known = [(s.start, s.kind, s.end) for s in row.secrets if s.kind != "random"]
        assert known == plain_credentials(row.text or "")
        assert all((row.text[s.start : s.end]) == s.value for s in row.secrets)


def test_entropy_equals_counting_every_window(spark):
    draw = random.Random(1)
    values = ["", "a" * 19, "a" * 60, "ab" * 30] + ["".join(draw.choices(string.ascii_letters[: 2 + k], k=15 + k)) for k in range(50)]

    def plain(value: str) -> float:
        windows = [Counter(value[i : i + WINDOW]) for i in range(len(value) - WINDOW + 1)]
        return max([-sum(c / WINDOW * math.log2(c / WINDOW) for c in w.values()) for w in windows], default=0.0)

    got = spark.createDataFrame([(v,) for v in values], "v string").select("v", greatest_entropy(F.col("v")).alias("e")).collect()
    assert all(abs(r.e - plain(r.v)) < 1e-9 for r in got)


def test_random_strings_are_told_from_words(spark):
    draw = random.Random(2)
    keys = ["".join(draw.choices(alphabet, k=40)) for alphabet in ("0123456789ABCDEF", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/") for _ in range(100)]
    words = [
        "Donaudampfschifffahrtsgesellschaft", "electroencephalographically", "get-the-latest-version-of-this", "AbstractSingletonProxyFactoryBean",
        "123e4567-e89b-12d3-a456-426614174000", "YOUR_API_KEY_GOES_HERE_NOW", "/usr/local/share/doc/python3/", "=" * 80, "abcdefghijklmnopqrstuvwxyz0123456789",
    ]
    table = spark.createDataFrame([(v, v in words) for v in keys + words], "v string, word boolean")
    found = Counter((r.word, r.random) for r in table.select("word", is_random(F.col("v")).alias("random")).collect())
    assert found[True, True] == 0 and found[False, True] >= 0.98 * len(keys)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "Zq8vT2mXw5Lr9KbN4cYd", "other"), (1, "Zq8vT2mXw5Lr9KbN4cYd", "other")], "doc_id int, text string, secrets string")
    assert [[(s.start, s.end, s.kind) for s in r.secrets] for r in scan_secrets(docs).collect()] == [[(0, 20, "random")]] * 2
    assert scan_secrets(docs.limit(0)).collect() == []
