"""Score documents by the pseudo-likelihood of their words.

A small network predicts a word from the two words on either side. Every word of every
document is masked and predicted once in training: each task improves the current weights
on its own documents, and the weights are then averaged. A document's score is the sum of
the log probabilities of all its words, each given its neighbours.

The words that are most frequent in the whole corpus have places of their own in the
network. The others share hashed places, and the probability of a place is divided among
its words by how often the corpus has them, so a word that occurs nowhere else is far less
likely than a usual one. All words of the corpus are counted for that. Words are predicted
in two steps, a class and a member of it.

Texts without words score 0 with a null mean. Repeated rows score alike, null ids are kept,
and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.text import ascii_lower, saved, word_hashes

KNOWN, HASHED = 384, 128
CLASSES, MEMBERS = 16, 32
WIDTH = 16
AROUND = (-2, -1, 1, 2)
# The place before the first and after the last word has an embedding of its own.
EDGE = KNOWN + HASHED
SHAPES = {"context": (len(AROUND), EDGE + 1, WIDTH), "classes": (WIDTH, CLASSES), "members": (CLASSES, WIDTH, MEMBERS)}
# Counts of the words that share places are kept for so many hashes.
COUNTED = 1 << 20
SMALLEST_BATCH, BATCH = 128, 2048
# Masked words of many documents are shuffled together before they are learned.
POOL = 16 * BATCH
PIECE = 32_768
# Each round masks its part of the words, and all rounds together mask every word.
ROUNDS = 2
RATE = 0.5


def frequent_words(counts: DataFrame) -> list[int]:
    """Hashes of the KNOWN most frequent words."""
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(KNOWN).collect()]


def shares(counts: DataFrame, known: list[int]) -> np.ndarray:
    """The log of a word's part in its shared place, for each of the COUNTED hashes."""
    rest = counts.where(~F.col("word").isin(known)).groupBy(F.col("word").bitwiseAND(COUNTED - 1).alias("at"))
    rows = rest.agg(F.sum("count").alias("times"), F.count("*").alias("words")).toArrow()
    at, times = rows["at"].to_numpy(), rows["times"].to_numpy().astype(np.float64)
    place = np.bincount(at % HASHED, times, HASHED)
    result = np.zeros(COUNTED, np.float32)
    result[at] = np.log(times / rows["words"].to_numpy() / place[at % HASHED])
    return result


def encoded(docs: DataFrame, words: list[int], parts: np.ndarray) -> DataFrame:
    """Per document its words as two-byte numbers, and the sum of their ``parts`` in shared places.

    Frequent words are spread over the classes.
    """
    order = np.argsort(words)
    known, places = np.array(words, np.int64)[order], (np.arange(len(words)) * CLASSES % KNOWN + np.arange(len(words)) * CLASSES // KNOWN)[order]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, part = [], []
            for h in batch["h"]:
                h = np.asarray(h, np.int64)
                place = KNOWN + (h & (HASHED - 1))
                if len(known) and len(h):
                    at = np.minimum(np.searchsorted(known, h), len(known) - 1)
                    place = np.where(known[at] == h, places[at], place)
                ids.append(place.astype(np.int16).tobytes())
                part.append(float(parts[h[place >= KNOWN] & (COUNTED - 1)].sum(dtype=np.float64)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "part": part})

    # Ids travel as text, since pandas would round them next to a null.
    hashed = docs.select(F.col("doc_id").cast("string"), word_hashes(ascii_lower(F.col("text"))).alias("h"))
    return hashed.mapInPandas(run, "doc_id string, ids binary, part double")


class Network:
    """Weights, and the two things done with them: scoring words and learning from them."""

    def __init__(self, flat: np.ndarray | None = None) -> None:
        if flat is None:
            flat = np.random.default_rng(7).normal(0, 0.1, sum(map(np.prod, SHAPES.values()))).astype(np.float32)
        self.flat = flat.copy()
        start = 0
        for name, shape in SHAPES.items():
            setattr(self, name, self.flat[start : start + np.prod(shape)].reshape(shape))
            start += np.prod(shape)

    def hidden(self, near: np.ndarray) -> np.ndarray:
        h = np.tanh(sum(self.context[k][near[:, k]] for k in range(len(AROUND))))
        h[:, 0] = 1  # lets every class and member have a frequency of its own
        return h

    def score(self, near: np.ndarray, target: np.ndarray, learn: float = 0.0) -> np.ndarray:
        """Log probability of each target word; with ``learn``, take one gradient step."""
        h = self.hidden(near)
        group, member = np.divmod(target, MEMBERS)
        rows = np.arange(len(target))
        logits = h @ self.classes
        p = np.exp(logits - logits.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        result = np.log(p[rows, group] + 1e-12)
        if learn:
            p[rows, group] -= 1
            back = p @ self.classes.T
            self.classes -= learn * h.T @ p / len(target)
        by_group = np.argsort(group, kind="stable")
        for g, part in enumerate(np.split(by_group, np.searchsorted(group[by_group], np.arange(1, CLASSES)))):
            if not len(part):
                continue
            logits = h[part] @ self.members[g]
            q = np.exp(logits - logits.max(1, keepdims=True))
            q /= q.sum(1, keepdims=True)
            at = np.arange(len(part)), member[part]
            result[part] += np.log(q[at] + 1e-12)
            if learn:
                q[at] -= 1
                back[part] += q @ self.members[g].T
                self.members[g] -= learn * h[part].T @ q / len(target) * CLASSES
        if learn:
            back *= (1 - h * h) * (learn * 8 / len(target))
            for k in range(len(AROUND)):
                cells = (near[:, k, None] * WIDTH + np.arange(WIDTH)).ravel()
                self.context[k] -= np.bincount(cells, back.ravel(), (EDGE + 1) * WIDTH).reshape(EDGE + 1, WIDTH)
        return result


def windows(ids: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The neighbours of each word and the word, for pieces of any length of text."""
    words = np.frombuffer(ids, np.int16).astype(np.int64)
    padded = np.pad(words, 2, constant_values=EDGE)
    for start in range(0, len(words), PIECE):
        end = min(start + PIECE, len(words))
        yield np.stack([padded[start + 2 + k : end + 2 + k] for k in AROUND], 1), words[start:end]


def together(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The windows of many short texts at once, with the place of the text that each comes from."""
    pool, held = [], 0
    for row, ids in enumerate(texts):
        for near, target in windows(ids):
            pool.append((near, target, np.full(len(target), row)))
            held += len(target)
            if held >= PIECE:
                yield tuple(map(np.concatenate, zip(*pool)))
                pool, held = [], 0
    if pool:
        yield tuple(map(np.concatenate, zip(*pool)))


def improved(texts: DataFrame, weights: np.ndarray, turn: int) -> np.ndarray:
    """Average the weights that all tasks reach on masked words of their documents."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net, order = Network(weights), np.random.default_rng(turn)
        mean, steps, seen, held, pool = np.zeros(len(weights)), 0, 0, 0, []

        def train() -> None:
            nonlocal mean, steps, held, pool
            near, target = (np.concatenate(x) for x in zip(*pool))
            # Small corpora also get a number of steps.
            size = min(BATCH, max(SMALLEST_BATCH, len(target) // 32))
            for part in np.array_split(order.permutation(len(target)), -(-len(target) // size)):
                net.score(near[part], target[part], RATE)
                steps += 1
                mean += (net.flat - mean) / steps
            held, pool = 0, []

        for batch in batches:
            for ids in batch["ids"]:
                for near, target in windows(ids):
                    first = (turn + seen) % ROUNDS
                    pool.append((near[first::ROUNDS], target[first::ROUNDS]))
                    held, seen = held + len(pool[-1][1]), seen + len(target)
                    if held >= POOL:
                        train()
        if held:
            train()
        if steps:
            yield pd.DataFrame({"words": [float(seen)], "weights": [(mean * seen).tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, total = 0.0, np.zeros(len(weights))
        for batch in batches:
            words += batch["words"].sum()
            for w in batch["weights"]:
                total += np.frombuffer(w)
        if words:
            yield pd.DataFrame({"words": [words], "weights": [total.tobytes()]})

    sums = saved(texts.mapInPandas(learn, "words double, weights binary"))
    tasks = sums.count()
    while tasks > 1:
        tasks = -(-tasks // 32)
        sums = saved(sums.repartition(tasks).mapInPandas(add, sums.schema))
    row = sums.first()
    return weights if row is None else (np.frombuffer(row["weights"]) / row["words"]).astype(np.float32)


def score_documents(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_words, log_probability of the whole text and its mean per word."""
    docs = docs.select("doc_id", "text")
    words = docs.select(F.explode(word_hashes(ascii_lower(F.col("text")))).alias("word"))
    counts = saved(words.groupBy("word").count())
    known = frequent_words(counts)
    texts = saved(encoded(docs, known, shares(counts, known)))
    weights = Network().flat
    for turn in range(ROUNDS):
        weights = improved(texts, weights, turn)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = Network(weights)
        for batch in batches:
            total = batch["part"].to_numpy().copy()
            for near, target, owner in together(batch["ids"]):
                total += np.bincount(owner, net.score(near, target), len(total))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [len(i) // 2 for i in batch["ids"]], "log_probability": total})

    scored = texts.mapInPandas(run, "doc_id string, n_words long, log_probability double")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("mean_log_probability", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words")))
