"""Mix sources to target sizes by copying whole documents.

Each source has a target in words. Its documents are wanted ``target / size`` times on
average: a whole number of copies and a fraction. Pivotal rounding turns the fractions
into whole copies. Two documents at a time, one hands part of its fraction, measured in
words, to the other until one of them is 0 or 1. So the words taken from a source stay
at its target, up to the last document left.

Documents meet in small blocks, and what is left of each block meets again in the next
level, so the rounding is a tree over any number of documents. All chances come from
hashes of the ids: reruns give the same mix. Rows that repeat a doc_id within a source
share one decision. Null texts have no words, and null is a source of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.text import saved, word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
BLOCK, FAN_IN = 64, 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its size and target, from rows with ``source`` and ``size``.

    Sources in code point order, null last, weigh as WEIGHTS repeats. Together they get
    SHARE of all words. No source gets more than MOST_COPIES times its size; what it
    cannot take goes to the others by weight. There is one row per source here, so
    ordering them in one task is no burden.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean"))
    order = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(order) - 1) % len(WEIGHTS)
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), place + 1))
    weighed = weighed.withColumn("most", F.col("source_size") * float(MOST_COPIES))
    full_first = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * SHARE - before) / open_weight
    filled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return filled.select("source", "source_size", "mean", F.least("most", F.col("weight") * F.col("level")).alias("target"))


def chance(*parts: Column | str) -> Column:
    """A number from 0 to 1 that depends on the parts alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1_000_003)) / 1_000_003.0


def settle(units: Column) -> Column:
    """Round the fractions ``p`` of one block: the settled units, and the one that is left."""

    def step(state: Column, j: Column) -> Column:
        i = state["left"]

        def outcome(done: Column, value: int, left: Column, p: Column) -> Column:
            settled = F.array(F.struct(done["doc_id"].alias("doc_id"), F.lit(value).alias("extra")))
            rest = F.struct(left["doc_id"].alias("doc_id"), left["words"].alias("words"), p.alias("p"))
            return F.struct(F.concat(state["done"], settled).alias("done"), rest.alias("left"))

        i_has, i_lacks = i["p"] * i["words"], (1 - i["p"]) * i["words"]
        j_has, j_lacks = j["p"] * j["words"], (1 - j["p"]) * j["words"]
        to_i, to_j = F.least(i_lacks, j_has), F.least(i_has, j_lacks)
        i_gains = chance(i["doc_id"], j["doc_id"]) * (to_i + to_j) < to_j
        return (
            F.when(i_gains & (i_lacks <= j_has), outcome(i, 1, j, j["p"] - i_lacks / j["words"]))
            .when(i_gains, outcome(j, 0, i, i["p"] + j_has / i["words"]))
            .when(i_has <= j_lacks, outcome(i, 0, j, j["p"] + i_has / j["words"]))
            .otherwise(outcome(j, 1, i, i["p"] - j_lacks / i["words"]))
        )

    none = F.expr("cast(array() as array<struct<doc_id: bigint, extra: int>>)")
    start = F.struct(none.alias("done"), F.element_at(units, 1).alias("left"))
    return F.aggregate(F.slice(units, 2, F.size(units)), start, step)


def rounded(units: DataFrame) -> DataFrame:
    """Settle ``p`` of every unit (source, doc_id, words, p) as ``extra`` 0 or 1."""
    blocks, level, results = -(-units.count() // BLOCK), 0, []
    left = units
    while blocks:
        key = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(blocks)).alias("block")
        members = F.sort_array(F.collect_list(F.struct("doc_id", "words", "p"))).alias("units")
        folded = saved(left.groupBy("source", key).agg(members).select("source", settle(F.col("units")).alias("s")))
        results.append(folded.select("source", F.inline("s.done")))
        left = folded.select("source", "s.left.*")
        blocks, level = 0 if blocks == 1 else -(-blocks // FAN_IN), level + 1
    last = left.select("source", "doc_id", (F.col("p") >= 0.5).cast("int").alias("extra"))
    for part in results:
        last = last.union(part)
    return last


def long_then_short(units: DataFrame) -> DataFrame:
    """Settle the documents longer than their source's mean first, and let the others make up for the rest.

    The last document of a tree is rounded as a whole. If it is a long one, the words it
    gets too many or too few are spread over the fractions of the short ones.
    """
    columns = ["source", "doc_id", "words", "p"]
    long, short = units.where("words > mean").select(columns), units.where("words <= mean").select(columns)
    settled = saved(rounded(long))
    done = settled.toDF("of", "id", "extra")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of"))
    rest = long.join(done, same).groupBy("of").agg(F.sum(F.col("words") * (F.col("p") - F.col("extra"))).alias("rest"))
    room = short.groupBy("source").agg(F.sum("words").alias("room")).withColumnRenamed("source", "short_of")
    shares = room.join(rest, F.col("short_of").eqNullSafe(F.col("of"))).select("short_of", (F.col("rest") / F.col("room")).alias("more"))
    p = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("p") + F.coalesce("more", F.lit(0.0))))
    shifted = short.join(shares, F.col("source").eqNullSafe(F.col("short_of")), "left").withColumn("p", p)
    return settled.unionByName(rounded(saved(shifted.select(columns))))


def copies(sizes: DataFrame) -> DataFrame:
    """Per doc_id and source: the source's size and target, and how often the mix takes the document."""
    documents = sizes.groupBy("doc_id", "source").agg(F.greatest(F.sum("size"), F.lit(1)).cast("double").alias("words"))
    targets = saved(source_targets(sizes)).withColumnRenamed("source", "of")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = documents.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("wanted", wanted)
    planned = saved(planned.withColumn("whole", F.floor("wanted").cast("int")))
    extra = long_then_short(planned.withColumn("p", F.col("wanted") - F.col("whole")).where("p > 0")).toDF("of", "id", "extra")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("of"))
    return planned.join(extra, same, "left").select(
        "doc_id", "source", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"))


def with_copies(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Join each row's number of copies, found from ``sizes`` (doc_id, source, size)."""
    decided = copies(sizes).withColumnsRenamed({"doc_id": "_id", "source": "_of"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_of"))
    return rows.join(decided, same).drop("_id", "_of")


def text_sizes(docs: DataFrame) -> DataFrame:
    return saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed documents: each row as often as its copies say, with its own columns."""
    whole = docs.select("doc_id", "source", F.struct(*docs.columns).alias("_doc"))
    taken = with_copies(whole, text_sizes(docs)).where("copies > 0")
    return taken.select("_doc", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")
