"""Find benchmark passages in documents, also when some of their words were replaced.

Fixed masks over ``SPAN`` words keep some of them and ignore the others. The kept words
are hashed at every position of a document and of a benchmark item, so a replaced word
falls on an ignored place at some position nearby. Where two hashes meet, the item is laid
over the document at that offset. They match if some ``NEARBY`` words in a row are nearly
all equal, so a common phrase in two long texts is not enough.

An item shorter than ``SPAN`` words must occur word for word, and one shorter than
``PHRASE`` words must be the whole document, since so few words also meet by chance.

Letters are lower-cased and common punctuation is ignored. Null and empty texts match
nothing. Repeated documents are reported alike. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.text import SMALL_IDS, by_ids, saved, word_hashes

# Together they ignore every place. They meet an item of 16 words with any two of them replaced,
# and passages with every fifth word replaced.
MASKS = ("111010011011", "110111000111", "100101111011", "011111111000")
SPAN = 12
PHRASE = 5
# Of so many words in a row, this share must be equal.
NEARBY, SHARE = 16, 0.8
PUNCTUATION = ".,;:!?\"'()"


def plain_hashes(text: Column) -> Column:
    return word_hashes(F.translate(F.lower(text), PUNCTUATION, ""))


def seeds(texts: DataFrame, key: str, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """One row per text, position and mask: ``key``, ``at`` and the hash ``seed``."""
    span = len(masks[0])
    hashed = texts.select(key, plain_hashes(F.col("text")).alias("h"))
    # An inner explode would compute the hashes once more to drop empty texts before it.
    starts = hashed.select(key, "h", F.posexplode_outer("h").alias("at", "word")).where(F.col("at") <= F.size("h") - span)
    kept = [[F.get("h", F.col("at") + k) for k in range(span) if mask[k] == "1"] for mask in masks]
    return starts.select(key, "at", F.explode(F.array(*[F.xxhash64(F.lit(n), *words) for n, words in enumerate(kept)])).alias("seed"))


def meetings(docs: DataFrame, items: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Where documents and items have a hash in common: doc_id, item_id and ``starts_at``."""
    known = saved(seeds(items, "item_id", masks).select("item_id", F.col("at").alias("item_at"), "seed"))
    hits = seeds(docs, "doc_id", masks).join(F.broadcast(known) if known.count() <= SMALL_IDS else known, "seed")
    return hits.select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("starts_at")).distinct()


def short_meetings(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where the first words of items shorter than SPAN occur, or documents that are as short as the shortest items."""
    tiny = items.where(F.size("w") < PHRASE).select("item_id", F.xxhash64("w").alias("seed"))
    whole = docs.select("doc_id", plain_hashes(F.col("text")).alias("h")).where(F.size("h").between(1, PHRASE - 1))
    equal = whole.select("doc_id", F.xxhash64("h").alias("seed")).join(tiny, "seed")
    return meetings(docs, items.where(F.size("w") >= PHRASE), ("1" * PHRASE,)).union(
        equal.select("doc_id", "item_id", F.lit(0).alias("starts_at")))


def benchmark_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of doc_id and item_id that share a passage, with the number of equal words.

    ``starts_at`` is the word of the document on which the item's first word falls; it is
    negative where the document begins inside the item.
    """
    docs = docs.select("doc_id", "text")
    wanted = saved(items.select("item_id", "text", plain_hashes(F.col("text")).alias("w")).where(F.size("w") > 0))
    hits = meetings(docs, wanted, MASKS)
    short = wanted.where(F.size("w") < SPAN)
    if not short.isEmpty():
        hits = hits.union(short_meetings(docs, short))
    hits = saved(hits)
    whole = by_ids(docs, hits).select("doc_id", plain_hashes(F.col("text")).alias("h"))
    equal = F.expr("transform(w, (x, i) -> starts_at + i >= 0 and x <=> get(h, starts_at + i))")
    laid = hits.join(whole, "doc_id").join(wanted.drop("text"), "item_id").withColumns({"equal": equal, "item_words": F.size("w")})
    in_a_row = F.least(F.lit(NEARBY), "item_words")
    starts = F.sequence(F.lit(1), F.col("item_words") - in_a_row + 1)
    nearby = F.array_max(F.transform(starts, lambda at: F.size(F.filter(F.slice("equal", at, in_a_row), lambda e: e))))
    enough = F.when(F.col("item_words") < SPAN, F.col("item_words")).otherwise(F.ceil(in_a_row * SHARE))
    matching = laid.where(nearby >= enough).withColumn("equal_words", F.size(F.filter("equal", lambda e: e)))
    found = matching.groupBy("doc_id", "item_id").agg(F.max(F.struct("equal_words", "starts_at", "item_words")).alias("best"))
    return found.select("doc_id", "item_id", "best.equal_words", "best.item_words", "best.starts_at")


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    return by_ids(docs, benchmark_overlaps(docs, items), "left_anti")
