"""The hash tree against one built node by node."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barlytics.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int, received_text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and for each first one the siblings left and right of its way up."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, p in zip(paths, place):
            start = p - p % 3
            path.append(("".join(nodes[start:p]), "".join(nodes[p + 1 : start + 3])))
        nodes = [sha("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
        place = [p // 3 for p in place]
    return nodes[0], paths


def expected(rows: list[tuple]) -> Counter:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    trees = {s: climb([leaf(r) for r in members[s]]) for s in sources}
    root, tops = climb([trees[s][0] for s in sources])
    return Counter(
        (r[0], leaf(r), trees[s][0], root, sha("".join(a + b for a, b in path + top)), r[7] == r[4])
        for s, top in zip(sources, tops) for r, path in zip(members[s], trees[s][1]))


@pytest.fixture
def small_blocks(monkeypatch):
    """Nine leaves in a block, so that small trees have blocks of blocks."""
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "BLOCK", 9)


def test_tree_equals_one_built_node_by_node(spark, small_blocks):
    """Sources of many sizes; null, repeated and long values; columns named like those of the tree. The texts are invented."""
    sizes = {"a": 29, "b": 1, "é": 3, "c": 10, None: 4, "Z": 2, "": 1}
    rows = [(k, s, None if k % 4 else "en", k, f"line {k}\nend" if k % 5 else None) for s, n in sizes.items() for k in range(n)]
    rows += [rows[3], (None, "a", "en", 1, ""), (3, "a", "de", 1, "x" * 50_000)]
    rows = [(*r, "own", 7, None if r[4] is None else r[4].replace("3\n", "3")) for r in rows]
    found = manifest.check_copies(spark.createDataFrame(rows, COLUMNS)).collect()
    # A null text arrives as null and is verified; a changed one is not.
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == expected(rows)
    assert not all(r.verified for r in found)


def test_path_leads_to_the_root_and_a_lone_row_is_its_own(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(None).cast("string").alias("lang"),
                                    F.lit(1).alias("n_chars"), F.col("id").cast("string").alias("text"))
    proved = manifest.manifest(docs)
    assert proved.where(manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).count() == 2000
    assert proved.select("root").distinct().count() == 1
    alone = manifest.manifest(docs.limit(1)).first()
    assert alone.leaf == alone.subroot == alone.root and alone.path == []
    assert manifest.manifest(docs.limit(0)).isEmpty()
