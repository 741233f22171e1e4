"""Learn from labelled documents what good text looks like, and score all documents.

A document is described by statistics of its whole text: the shares of kinds of
characters, the length and variety of its words and lines. Boosted trees are grown on
histograms of these statistics. A tree is kept as arrays of its questions and its leaves,
so numpy takes all documents of a batch through a tree at once.

The trees learn from at most ``SAMPLE`` labelled documents, chosen by a hash of their id.
All documents are described and scored. Null and empty texts have statistics of 0 and are
scored like others; repeated rows are scored alike. Without any labels every score is 0.5,
and with only one label it is near that label. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.quality_rules import FUNCTION_WORDS
from barlytics.llm.text import pieces, saved

SAMPLE = 100_000
BINS = 64
TREES, DEPTH, RATE = 80, 4, 0.15
# Weight of the pull towards 0 in each leaf, and the least second derivative a leaf needs.
RIDGE, LEAST = 1.0, 2.0

# Kinds of bytes; whatever is in none of the strings is the last kind, which holds all marks beyond sentences.
KINDS = {
    "spaces": " \t\r\v\f", "line_ends": "\n", "small": "abcdefghijklmnopqrstuvwxyz", "capital": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789", "sentence": ".,;:!?'\"()-",
}
STATS = [*KINDS, "beyond_ascii", "symbols", "stops", "n_words", "word_size", "word_spread", "distinct_words", "stutter",
         "function_words", "common_words", "line_size", "repeated_lines"]


def kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS) + 1)
    table[128:] = len(KINDS)
    for kind, letters in enumerate(KINDS.values()):
        table[list(letters.encode())] = kind
    return table.astype(np.uint8)


KIND = kind_table()


def distinct_and_most(owner: np.ndarray, ids: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, how many different ids it has and how often the most frequent one occurs."""
    pairs, times = np.unique(owner * (ids.max(initial=0) + 1) + ids, return_counts=True)
    holder = pairs // (ids.max(initial=0) + 1)
    most = np.zeros(texts)
    np.maximum.at(most, holder, times)
    return np.bincount(holder, minlength=texts), most


def described(texts: pa.Array) -> np.ndarray:
    """One row of STATS per text."""
    n = len(texts)
    texts = pc.fill_null(texts, "")
    size = pc.binary_length(texts).to_numpy().astype(np.int64)
    share = lambda part, whole: part / np.maximum(whole, 1)
    found = {}
    letters = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    ends = np.cumsum(size)
    for kind, name in enumerate(STATS[: len(KINDS) + 2]):
        before = np.concatenate([[0], np.cumsum(KIND[letters] == kind)])
        found[name] = share(before[ends] - before[ends - size], size)

    split = pc.ascii_split_whitespace(texts)
    flat = pc.list_flatten(split)
    owner = np.repeat(np.arange(n), pc.list_value_length(split).to_numpy())
    length = pc.utf8_length(flat).to_numpy().astype(np.float64)
    full = length > 0
    encoded = flat.dictionary_encode()
    ids, owner, length = encoded.indices.to_numpy().astype(np.int64)[full], owner[full], length[full]
    total = np.bincount(owner, minlength=n)
    mean = share(np.bincount(owner, length, n), total)
    function = pc.is_in(pc.ascii_lower(encoded.dictionary), pa.array(FUNCTION_WORDS)).to_numpy(zero_copy_only=False)
    stops = pc.match_substring_regex(encoded.dictionary, r"[.!?]$").to_numpy(zero_copy_only=False)
    again = (owner[1:] == owner[:-1]) & (ids[1:] == ids[:-1])
    distinct, most = distinct_and_most(owner, ids, n)
    found |= {
        "stops": share(np.bincount(owner, stops[ids], n), total), "n_words": np.log1p(total), "word_size": mean,
        "word_spread": np.sqrt(np.maximum(0, share(np.bincount(owner, length**2, n), total) - mean**2)),
        "distinct_words": share(distinct, total), "common_words": share(most, total),
        "stutter": share(np.bincount(owner[1:][again], minlength=n), total),
        "function_words": share(np.bincount(owner, function[ids], n), total),
    }
    split = pc.split_pattern(texts, "\n")
    lines = pc.list_value_length(split).to_numpy()
    distinct, _ = distinct_and_most(np.repeat(np.arange(n), lines), pc.list_flatten(split).dictionary_encode().indices.to_numpy().astype(np.int64), n)
    found |= {"line_size": np.log1p(share(size, lines)), "repeated_lines": 1 - share(distinct, lines)}
    return np.stack([found[s] for s in STATS], 1)


@dataclass
class Trees:
    """All trees as arrays: node k asks whether ``stat[k]`` is above ``cut[k]`` and leads to 2k+1 or 2k+2."""

    start: float
    stat: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for stat, cut, leaf in zip(self.stat, self.cut, self.leaf):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, stat[node]] > cut[node])
            total += leaf[node - len(stat)]
        return 1 / (1 + np.exp(-total))


def grown(rows: np.ndarray, label: np.ndarray) -> Trees:
    """Boost trees on the logistic loss; each node takes the best cut between two bins of a statistic."""
    count, width = rows.shape
    inner = 2**DEPTH - 1
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0) if count else np.zeros((BINS - 1, width))
    bins = np.stack([np.searchsorted(cuts[:, s], rows[:, s]) for s in range(width)], 1)
    base = (label.sum() + 1) / (count + 2)
    model = Trees(float(np.log(base / (1 - base))), np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)))
    total = np.full(count, model.start)
    gain = lambda g, h: g * g / (h + RIDGE)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = label - p, p * (1 - p), np.zeros(count, np.int64)
        for depth in range(DEPTH):
            first, nodes = 2**depth - 1, 2**depth
            place = (((node - first)[:, None] * width + np.arange(width)) * BINS + bins).ravel()
            sums = [np.bincount(place, np.repeat(x, width), nodes * width * BINS).reshape(nodes, width, BINS) for x in (slope, bend)]
            (g, h), (all_g, all_h) = (x.cumsum(2)[:, :, :-1] for x in sums), (x.sum(2)[:, :, None] for x in sums)
            better = gain(g, h) + gain(all_g - g, all_h - h) - gain(all_g, all_h)
            better[(h < LEAST) | (all_h - h < LEAST)] = 0
            best = better.reshape(nodes, -1).argmax(1)
            stat, cut = np.divmod(best, BINS - 1)
            useful = better.reshape(nodes, -1).max(1) > 1e-9
            model.stat[tree, first : first + nodes] = stat
            model.cut[tree, first : first + nodes] = np.where(useful, cuts[cut, stat], np.inf)
            node = 2 * node + 1 + (rows[np.arange(count), model.stat[tree, node]] > model.cut[tree, node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, bend))
        model.leaf[tree] = RATE * g / (h + RIDGE)
        total += model.leaf[tree, node - inner]
    return model


def with_stats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and its ``stats``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            flat = pa.array(described(piece["text"]).astype(np.float32).ravel())
            stats = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(STATS), dtype=np.int32), flat)
            yield pa.RecordBatch.from_arrays([piece["doc_id"], stats], ["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, stats array<float>")


def trained(stats: DataFrame, labels: DataFrame) -> Trees:
    """Grow the trees from ``stats`` and ``labels`` (doc_id, label); other rows and null labels are ignored."""
    known = stats.join(labels.where("label is not null").select("doc_id", "label"), "doc_id")
    rows = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).select("stats", "label").toPandas()
    return grown(np.array(rows["stats"].tolist(), np.float32).reshape(len(rows), len(STATS)), rows["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id and ``score``, the probability that its label is 1."""
    stats = saved(with_stats(docs))
    model = trained(stats, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pc.list_flatten(batch["stats"]).to_numpy().reshape(-1, len(STATS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(rows))], ["doc_id", "score"])

    return stats.mapInArrow(run, "doc_id long, score double")
