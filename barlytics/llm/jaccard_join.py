"""Exact similarity join of documents on word shingles, and the groups it links.

Two documents link when the Jaccard similarity of their shingle sets is at least
``SIMILARITY``. No such pair is lost, and no list of all pairs is ever made:

1. Documents with equal shingle sets form a class. One member stands for it.
2. Each class offers only its first shingles in hash order. They are so many that two
   similar classes must share a known number of them (``offer_size``).
3. The classes offering each shingle are counted. Rare shingles come first, and the
   most frequent ones are skipped, since similar classes share enough without them.
4. The rest is an adaptive prefix. A document whose prefix would bring many candidates
   takes a longer one, and its partners then need as many more shared shingles before
   they are compared.
5. Each class is first compared with the most central class that shares its shingles.
   Classes around the same centre then meet only where they differ from it alike. Each
   class is also compared with the centre of the largest other group it shares shingles
   with. What is still apart after that meets by its prefixes.

Texts without words have an empty set and link with nothing. Repeated rows and null
texts are allowed, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.components import connected_components
from barlytics.llm.text import ascii_lower, by_ids, saved, word_hashes

SHINGLE = 5
PERCENT = 80
# Longest extra prefix, and the cost of comparing a candidate in units of one prefix entry.
MOST_MATCHES = 6
COMPARE_COST = 8
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that equal ones stay equal and others look random."""
    x = (x ^ (x >> np.uint64(30))) * MIX[1]
    x = (x ^ (x >> np.uint64(27))) * MIX[2]
    return x ^ (x >> np.uint64(31))


def shingle_set(words: np.ndarray | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of SHINGLE words; a shorter text is one shingle."""
    if words is None or len(words) == 0:
        return np.empty(0, np.int64)
    h = np.asarray(words, np.int64).view(np.uint64)
    width = min(SHINGLE, len(h))
    runs = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        runs = mixed(runs * MIX[0] + h[k : len(h) - width + 1 + k])
    return np.unique(runs.view(np.int64))


def needed(n: int) -> int:
    """Shingles that a set of ``n`` shares with any set similar to it."""
    return -(-n * PERCENT // 100)


def surely_shared(n: int) -> int:
    """How many offered shingles a set of ``n`` shares with a similar set at least as large."""
    return min(needed(n), 16 + n // 10)


def offer_size(n: int) -> int:
    """Length of the hash-order prefix that makes ``surely_shared`` true."""
    return n - needed(n) + surely_shared(n)


def shingle_rows(docs: DataFrame, columns: str, row: Callable) -> DataFrame:
    """Apply ``row(doc_id, shingle set)`` to every document and return its values as ``columns``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in columns.split(",")]
        for batch in batches:
            yield pd.DataFrame([row(i, shingle_set(h)) for i, h in zip(batch["doc_id"], batch["h"])], columns=names)

    # Ids travel as text, since pandas would round them next to a null.
    hashed = docs.select(F.col("doc_id").cast("string"), word_hashes(ascii_lower(F.col("text"))).alias("h"))
    found = hashed.mapInPandas(run, columns.replace("doc_id long", "doc_id string"))
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def offered(docs: DataFrame) -> DataFrame:
    """Per document its set size, a 128-bit key that equal sets share, and the shingles it offers."""

    def row(doc_id: int, shingles: np.ndarray) -> tuple:
        x = shingles.view(np.uint64)
        sums = [int(mixed(x + salt).sum(dtype=np.uint64).astype(np.int64)) for salt in MIX[:2]]
        return doc_id, len(shingles), *sums, shingles[: offer_size(len(shingles))]

    return shingle_rows(docs, "doc_id long, n long, key1 long, key2 long, shingles array<long>", row)


def prefixes(offers: DataFrame) -> DataFrame:
    """The offered shingles by which each class looks for partners, and the ``matches`` it requires.

    A class may skip its ``sure - 1`` most frequent shingles when one match is enough, and
    one less for every further match required. Shingles that no other class offers are
    the rarest part of the prefix and need no row.
    """
    used = offers.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    by_doc = Window.partitionBy("doc_id")
    heavy_first = by_doc.orderBy(F.desc("df"), "shingle")
    partner = F.ceil(F.col("n") * PERCENT / 100)
    sure = F.least(F.ceil(partner * PERCENT / 100), 16 + F.floor(partner / 10))
    ranked = offers.join(used, "shingle").withColumns({
        "place": F.row_number().over(heavy_first),
        # From this shingle to the rarest. A frame that runs to the end would be summed anew for every row.
        "entries": F.sum("df").over(by_doc) + F.col("df")
        - F.sum("df").over(heavy_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "common": F.count("*").over(by_doc) / F.col("n"),
        "sure": sure,
    })

    def cost(matches: int) -> Column:
        """Entries read, and candidates compared: each takes at least ``matches`` entries."""
        entries = F.max(F.when(F.col("place") == F.col("sure") - matches + 1, F.col("entries"))).over(by_doc)
        return F.when(F.col("sure") >= matches, F.coalesce(entries, F.lit(0)) * (1 + COMPARE_COST / matches))

    options = F.array(*[F.struct(cost(k).alias("cost"), F.lit(k).alias("matches")) for k in range(1, MOST_MATCHES + 1)])
    cheapest = F.array_min(F.filter(options, lambda x: x["cost"].isNotNull()))["matches"]
    return (
        ranked.withColumn("matches", cheapest)
        .where("place > sure - matches")
        .select("shingle", "doc_id", "n", "matches", "common", "place")
    )


def close_sizes() -> Column:
    return (F.col("n") * 100 >= F.col("n2") * PERCENT) & (F.col("n2") * 100 >= F.col("n") * PERCENT)


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Whether the whole shingle sets of each pair (a, b) link, their sizes, and the shingles only one has."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("x", "y")))
    union = F.size("x") + F.size("y") - F.col("shared")
    return both.select(
        "a", "b", (F.col("shared") * 100 >= union * PERCENT).alias("linked"), F.size("x").alias("n"),
        F.size("y").alias("centre"), F.array_union(F.array_except("x", "y"), F.array_except("y", "x")).alias("apart"),
    )


def central_pairs(keys: DataFrame) -> DataFrame:
    """Each class with the most central class among those that offer its shingles.

    A class is central when most of its shingles are offered by others too, like the
    original of many slightly changed copies. Each class is paired with the one that
    most of its shingles name.
    """
    best = F.max(F.struct("common", (-F.col("doc_id")).alias("first"), "n"))
    hubs = keys.groupBy("shingle").agg(best.alias("hub"))
    named = (
        keys.join(hubs, "shingle").withColumns({"b": -F.col("hub.first"), "n2": F.col("hub.n")})
        .where(close_sizes() & (F.col("doc_id") != F.col("b")))
        .groupBy(F.col("doc_id").alias("a"), "b").agg(F.count("*").alias("times"))
    )
    return named.groupBy("a").agg(F.max_by("b", F.struct("times", "b")).alias("b"))


def pairs_with_main_family(keys: DataFrame) -> DataFrame:
    """Each class with the centre of another family, the one that most of its shingles lead to.

    A shingle leads to the family that offers it most often. So a class that first met a
    neighbour outside a large group still meets the centre of that group.
    """
    main = (
        keys.groupBy("shingle", "family").agg(F.count("*").alias("rows"), F.avg("n").alias("n2")).groupBy("shingle")
        .agg(F.max(F.struct("rows", F.col("family").alias("b"), "n2")).alias("main"), F.count("*").alias("families"))
        .where("families > 1").select("shingle", "main.b", "main.n2")
    )
    named = keys.join(main, "shingle").where((F.col("family") != F.col("b")) & close_sizes())
    times = named.groupBy(F.col("doc_id").alias("a"), "b", "component").agg(F.count("*").alias("times"))
    return times.groupBy("a", "component").agg(F.max_by("b", F.struct("times", "b")).alias("b"))


def with_labels(keys: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Add the label of each class; a class without one is labelled by itself."""
    joined = keys.join(labels.toDF("doc_id", name), "doc_id", "left")
    return joined.withColumn(name, F.coalesce(name, "doc_id"))


def pairs_across(keys: DataFrame, label: str) -> DataFrame:
    """Candidates of different ``label`` and component that share as many shingles as either requires.

    Classes that were compared with the same centre, the second one (``also``) included, are no candidates.

    Only members outside a shingle's most frequent label are paired, with all others, so a
    large group of one label makes no pairs within itself.
    """
    main = (
        keys.groupBy("shingle", label).agg(F.count("*").alias("rows"))
        .groupBy("shingle").agg(F.max_by(label, F.struct("rows", label)).alias("main"), F.count("*").alias("labels"))
        .where("labels > 1").drop("labels")
    )
    mixed = saved(keys.join(main, "shingle"))
    other = mixed.select("shingle", *[F.col(c).alias(c + "2") for c in ("doc_id", "n", "matches", "place", "component", "also", label)])
    apart = F.col("component") != F.col("component2")
    for mine in (label, "also"):
        for theirs in (label + "2", "also2"):
            apart &= F.col(mine) != F.col(theirs)
    once = (F.col(label + "2") == F.col("main")) | (F.col("doc_id") < F.col("doc_id2"))
    smaller = F.least("n", "n2")
    sure = F.least(F.ceil(smaller * PERCENT / 100), 16 + F.floor(smaller / 10))
    required, place = F.least("matches", "matches2"), F.least("place", "place2")
    # Similar classes share ``sure`` offered shingles, and the ``required`` rarest of these have at least such places.
    counted = place > sure - required
    met = mixed.where(F.col(label) != F.col("main")).join(other, "shingle").where(apart & once & close_sizes() & counted)
    return (
        met.groupBy(F.least("doc_id", "doc_id2").alias("a"), F.greatest("doc_id", "doc_id2").alias("b"))
        # No more offered shingles can be common than the place of the rarest one says.
        .agg(F.count("*").alias("shared"), F.min(required).alias("required"), F.max(place - sure).alias("spare"))
        .where("shared >= required and spare >= 0").select("a", "b")
    )


def pairs_around_centres(stars: DataFrame, parts: DataFrame) -> DataFrame:
    """Candidates among classes compared with the same central class, when one of them missed it.

    Two such classes can only link when they differ from the centre alike. Let D be the
    shingles in which a class differs from the centre c. If x misses c and links with y,
    x and y have more than |D(y)| / 2 + (|c| - |y|) / 18 of D(y) in common. So the
    rarest part of D(y), without that many of its most frequent shingles, meets D(x).
    """
    rows = stars.select("a", "b", "linked", "n", "centre", F.size("apart").alias("all"), F.explode("apart").alias("shingle"))
    missed = rows.where("not linked").select("b").distinct()
    used = rows.groupBy("b", "shingle").agg(F.count("*").alias("df")).where("df > 1")
    by_class = Window.partitionBy("a", "b")
    common = F.floor(F.col("all") / 2 + (F.col("centre") - F.col("n")) / 18)
    ranked = (
        rows.join(missed, "b", "left_semi").join(used, ["b", "shingle"])
        .withColumn("place", F.row_number().over(by_class.orderBy(F.desc("df"), "shingle")))
    )
    labelled = ranked.join(parts.toDF("a", "component"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    ranked = saved(labelled.withColumn("rare", F.col("place") > common))
    columns = ["a", "n", "all", "place", "component"]
    left = ranked.where("not linked").select("b", "shingle", *columns)
    right = ranked.where("rare").select("b", "shingle", *[F.col(c).alias(c + "2") for c in columns])
    # Seen from the rarest shingle they share, no more than ``place`` shingles can be common.
    enough = F.least("place", "place2") >= (F.col("all") + F.col("all2")) / 2 - (F.col("n") + F.col("n2")) / 18
    met = left.join(right, ["b", "shingle"]).where((F.col("component") != F.col("component2")) & enough)
    return met.select(F.least("a", "a2").alias("a"), F.greatest("a", "a2").alias("b")).distinct()


def link_similar(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links of similar documents reach.
    Rows that repeat a doc_id count as one document.
    """
    docs = docs.select("doc_id", "text")
    offers = saved(offered(docs))
    classes = offers.where("n > 0").groupBy("n", "key1", "key2").agg(F.min("doc_id").alias("first"))
    sizes = saved(offers.drop("shingles").join(classes, ["n", "key1", "key2"], "left").drop("key1", "key2"))
    copies = sizes.where("first is null or doc_id != first")
    firsts = by_ids(offers, copies, "left_anti").select("doc_id", "n", F.explode("shingles").alias("shingle"))
    keys = saved(prefixes(firsts))
    sets = saved(shingle_rows(by_ids(docs, keys), "doc_id long, shingles array<long>", lambda i, s: (i, s)))

    stars = saved(compared(central_pairs(keys), sets))
    parts = connected_components(stars.where("linked").select("a", "b"))
    families = stars.select("a", "b").join(stars.select(F.col("b").alias("a")).distinct(), "a", "left_anti")
    in_families = saved(with_labels(keys, families, "family"))
    second = with_labels(pairs_with_main_family(with_labels(in_families, parts, "component"))
                         .withColumnRenamed("b", "doc_id"), parts, "other")
    second = saved(second.where("component != other").select("a", F.col("doc_id").alias("b")))
    # A class that is a centre itself may have been compared with the centre of a larger family at first.
    also = second.union(stars.select("a", "b").join(second.select("a"), "a", "left_anti"))
    more = saved(compared(second, sets))
    stars = stars.union(more)
    parts = connected_components(parts.union(more.where("linked").select("a", "b")))
    around = compared(pairs_around_centres(stars, parts), sets).where("linked").select("a", "b")
    parts = connected_components(parts.union(around))
    labelled = with_labels(with_labels(in_families, also, "also"), parts, "component")
    across = compared(pairs_across(labelled, "family"), sets).where("linked").select("a", "b")
    parts = connected_components(parts.union(across)).toDF("first", "component")
    component = F.coalesce("component", "first", "doc_id").alias("component_id")
    return sizes.join(parts, "first", "left").select("doc_id", F.col("n").alias("n_shingles"), component)


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group of linked ones, the smallest doc_id stays."""
    found = link_similar(docs)
    return by_ids(docs, found.where("component_id != doc_id"), "left_anti")
