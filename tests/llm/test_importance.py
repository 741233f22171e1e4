"""Scores and draws against plain arithmetic over every run of words."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from barlytics.llm import importance

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None) -> tuple[int, list[int]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lowered)
    return len(words), [zlib.crc32(" ".join(words[k : k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def test_draw_equals_plain_arithmetic(spark):
    """Common and rare words, odd characters, null, empty, repeated and very long texts, all invented."""
    texts = [f"The {'red' if k % 3 else 'BLUE'} house no. {k % 7} stands; near-by ÉCOLE_{k} and " * (2 + k % 4) for k in range(120)]
    texts += [None, "", " .,; ", "one", "two words", "x" * 70_000, "long " * 60_000, "\x00tab\tdel\x7f{brace}"]
    rows = [(i, t, i, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, place long, bucket string")
    target = ["the red house", None, "A blue house, a red house and a green one"]
    found = importance.draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()

    described = [(i, *runs(t)) for i, t, *_ in [*rows, rows[5]]]
    corpus, wanted = Counter(b for _, _, r in described for b in r), Counter(b for t in target for b in runs(t)[1])
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t)))
    expected, drawable = [], []
    for i, n, r in described:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, r))
        expected.append((i, len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
        if n >= 20:
            drawable.append((-expected[-1][3], i))
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter(expected)
    drawn = sorted(drawable)[: 20 * len(drawable) // 100]
    assert [(-r.score, r.doc_id) for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == drawn


def test_sums_of_joined_strings():
    left, right = [b"", b"a", b"some text"], [b"b" * 1000, b"", b"more"]
    joined = importance.joined_sums(*(np.array([zlib.crc32(x) for x in part], np.uint32) for part in (left, right)), np.array([1000, 0, 4]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(left, right)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert importance.draw_like(empty, empty).isEmpty()
    alone = importance.draw_like(spark.createDataFrame([(None, "a b"), (1, None)], empty.schema), empty).collect()
    assert {(r.doc_id, r.n_features, r["rank"]) for r in alone} == {(None, 3, None), (1, 0, None)}
