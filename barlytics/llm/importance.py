"""Draw the documents that are most like a target collection.

A document is described by its runs of one to three words, hashed to ``BUCKETS`` places.
How much more often the target uses a place than the corpus gives the place its gain, and
the gains of all runs add up to the weight of a document. Random noise that belongs to the
doc_id is added before the highest scores are drawn, so the draw is one without
replacement in proportion to the weights, and a rerun gives the same documents.

Texts are split and numbered with Arrow's own functions. Equal runs within a piece of a
batch are hashed once, from the checksums of their words.

Letters A to Z are lowered; a word is a run of letters, digits and characters beyond ASCII.
Null and empty texts have no runs and weigh 0. Rows that repeat a doc_id are scored alike
and drawn one by one. An empty corpus gives an empty result, an empty target even gains.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.text import in_order, pieces, saved

BUCKETS = 10_000
LONGEST_RUN = 3
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def zero_byte_tables(powers: int = 32) -> np.ndarray:
    """How a checksum changes when 2**k zero bytes follow: one table per power and byte of the checksum."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    after = one[bits & 255] ^ (bits >> 8)
    tables = []
    for _ in range(powers):
        table = np.zeros((4, 256), np.uint32)
        for place in range(4):
            for bit in range(8):
                table[place, (np.arange(256) >> bit & 1) == 1] ^= after[8 * place + bit]
        tables.append(table)
        after = lengthened(after, table)
    return np.stack(tables)


def lengthened(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0, sums & 255] ^ table[1, sums >> 8 & 255] ^ table[2, sums >> 16 & 255] ^ table[3, sums >> 24]


ZEROS = zero_byte_tables()


def joined_sums(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings put together, from the sums of both and the length of the second."""
    for power in range(int(right_bytes.max(initial=0)).bit_length()):
        left = np.where(right_bytes >> power & 1, lengthened(left, ZEROS[power]), left)
    return left ^ right


def word_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of one, two and three words: the text and the number of each run, and the bucket of each number."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    encoded = pc.list_flatten(split).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary())
    sums = np.array([zlib.crc32(w) for w in distinct.to_pylist()], np.uint32)
    size = pc.binary_length(distinct).to_numpy().astype(np.int64)
    ids = encoded.indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    # Marks before the first and after the last word leave empty strings.
    full = size[ids] > 0
    ids, owner = ids[full], owner[full]
    yield owner, ids, sums % BUCKETS
    spaced = joined_sums(np.full(len(sums), zlib.crc32(b" "), np.uint32), sums, size)
    runs, run_sums = ids, sums
    for more in range(1, LONGEST_RUN):
        whole = owner[more:] == owner[: len(owner) - more]
        # Runs that reach into the next text are numbered too, so that places stay aligned.
        pairs = pa.array(runs[: len(runs) - 1] * len(size) + ids[more:]).dictionary_encode()
        head, last = np.divmod(pairs.dictionary.to_numpy(), max(1, len(size)))
        run_sums = joined_sums(run_sums[head], spaced[last], size[last] + 1)
        runs = pairs.indices.to_numpy().astype(np.int64)
        yield owner[more:][whole], runs[whole], run_sums % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for piece in pieces(batches):
            for _, runs, buckets in word_runs(piece["text"]):
                total += np.bincount(buckets[runs], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "runs": total})

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, runs long").groupBy("bucket").sum("runs").collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more often the target uses each bucket, rounded down."""
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS)))).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_words, n_features and weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found, weight = [], np.zeros(len(piece))
            for owner, runs, buckets in word_runs(piece["text"]):
                found.append(np.bincount(owner, minlength=len(piece)))
                weight += np.bincount(owner, gains[buckets][runs], len(piece))
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(found[0]), pa.array(sum(found)), pa.array(weight.astype(np.int64))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Per document: doc_id, n_features, weight, score and its ``rank`` among those drawn, else null.

    ``percent`` of the documents with at least ``least_words`` words are drawn; of equal
    scores the smaller doc_id comes first.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))
    scored = saved(weighed(docs, gains).withColumn("score", score))
    ranked = in_order(scored.where(F.col("n_words") >= least_words), [], [F.desc("score"), F.col("doc_id")])
    drawn = F.col("place") < F.floor(percent * F.col("members") / 100)
    ranked = ranked.withColumn("rank", F.when(drawn, F.col("place") + 1)).drop("place", "members")
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
