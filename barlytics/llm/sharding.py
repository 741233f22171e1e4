"""Put linked documents into the same shard while all shards get as many rows.

Links are given as (doc_id, key): documents with a common key are neighbours, so a group
of any size needs one row per member. Documents whose rarest key is the same start as one
unit in one shard; a unit of more than half a shard is divided first. In each round every
unit counts in which shards its neighbours are and asks to move to the most frequent one
that has room. Rounds go on as long as they bring more neighbours together.

At last all documents are laid in a line, shard by shard and unit by unit, with documents
without links where a shard has room left, and the line is cut into equal parts. So row
counts differ by at most one, and a cut separates one unit at most.

Every row comes back, equal rows and rows with a null doc_id included; a null doc_id has no
links. Rows that repeat a doc_id stay together if they have a key. Columns named ``shard``
and ``slot`` are replaced. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.mixing import chance
from barlytics.llm.text import in_order, saved, stored

# Rounds end when two of them, one in each direction, bring together less than this share of all neighbours.
LEAST_GAIN = 0.02
# Units that share a key are dealt over tasks in parts of this size.
PART = 10_000
# A table up to this many rows is sent to every task of a round instead of being shuffled.
SMALL = 100_000


def equal_text_links(docs: DataFrame) -> DataFrame:
    """Link documents whose texts are equal. Null texts count as empty ones."""
    text = F.coalesce("text", F.lit(""))
    return shared_keys(docs.select("doc_id", F.xxhash64(text, F.length(text)).alias("key")))


def shared_line_links(docs: DataFrame, least: int = 40) -> DataFrame:
    """Link documents that have a line of at least ``least`` characters in common."""
    lines = docs.select("doc_id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
    return shared_keys(lines.where(F.length("line") >= least).select("doc_id", F.xxhash64("line").alias("key")))


def shared_keys(links: DataFrame) -> DataFrame:
    """The links whose key more than one row has: doc_id, key, its ``rows`` and those ``sharing`` the key."""
    links = saved(links.where("doc_id is not null").groupBy("doc_id", "key").agg(F.count("*").alias("rows")))
    shared = links.groupBy("key").agg(F.sum("rows").alias("sharing")).where("sharing > 1")
    return stored(links.join(shared, "key").select("doc_id", "key", "rows", "sharing"))


def looked_up(values: Sequence[float], place: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), place.cast("int") + 1)


def first_units(links: DataFrame, shards: int, full: int) -> DataFrame:
    """Per linked document its ``unit`` and first ``shard``.

    A unit is the rarest of its keys. Where that is very common, there are eight units to
    a full shard; they have numbers next to each other and fill one shard after the other.
    """
    rarest = links.groupBy("doc_id").agg(F.min(F.struct("sharing", "key")).alias("first"))
    parts = F.when(F.col("first.sharing") > full / 2, F.ceil(F.col("first.sharing") * 8 / max(1, full))).otherwise(1)
    part, group = F.pmod(F.xxhash64("doc_id"), parts), F.shiftright(F.xxhash64("first.key"), 20)
    return rarest.select("doc_id", (F.shiftleft(group, 20) + part).alias("unit"),
                         F.pmod(group + F.floor(part / 8), F.lit(shards)).cast("int").alias("shard"))


def propagate(links: DataFrame, shards: int, full: int) -> DataFrame:
    """A unit and a shard for every linked document; a shard takes about its part of all linked rows.

    There may be many rounds, so each one writes a single table in few files: what every
    unit wishes. Who moves follows from that table and a few sums, without another join.
    """
    docs = stored(first_units(links, shards, full))
    # How many rows of a unit have a key; keys within a single unit move with it anyway.
    held = links.join(docs, "doc_id").groupBy("unit", "key").agg(F.sum("rows").alias("rows"), F.first("sharing").alias("sharing"))
    held = stored(held.where("rows < sharing").withColumn("part", F.pmod(F.xxhash64("unit"), F.ceil(F.col("sharing") / PART))))
    own = held.groupBy("unit").agg(F.sum(F.col("rows") * F.col("rows")).alias("own"))
    sizes = links.groupBy("doc_id").agg(F.max("rows").alias("rows")).join(docs, "doc_id").groupBy("unit")
    units = stored(sizes.agg(F.sum("rows").alias("size"), F.first("shard").alias("shard")).join(own, "unit", "left"))
    docs = docs.drop("shard")
    n_held, n_units = held.count(), units.count()
    if not n_held:
        return docs.join(units.select("unit", "shard"), "unit")
    met = held.drop("sharing") if n_held > SMALL else F.broadcast(held.drop("sharing"))
    limit, gained, together, turn = None, [], None, 0
    while True:
        places = units.select("unit", "shard")
        votes = held.join(places if n_units > SMALL else F.broadcast(places), "unit").groupBy("key", "shard").agg(
            F.sum("rows").alias("votes"), F.first("sharing").alias("sharing"))
        parts = F.explode(F.sequence(F.lit(0), F.ceil(F.col("sharing") / PART) - 1))
        # At most one entry per shard, key and part, however many units share the key.
        heard = votes.select("key", "shard", "votes", parts.alias("part")).join(met, ["key", "part"])
        heard = heard.groupBy("unit", "shard").agg(F.sum(F.col("rows") * F.col("votes")).alias("votes"))
        loads = {r["shard"]: r["size"] for r in units.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
        limit = limit or 1.05 * sum(loads.values()) / shards
        room = [limit - loads.get(s, 0) for s in range(shards)]
        here = units.withColumnRenamed("shard", "old").join(heard, "unit", "left")
        stay = F.max(F.when(F.col("shard") == F.col("old"), F.col("votes") - F.col("own"))).alias("stay")
        # Neighbours would swap places for ever, so one round moves up and the next one down.
        ahead = F.col("shard") > F.col("old") if turn % 2 else F.col("shard") < F.col("old")
        open_to = ahead & (looked_up(room, F.col("shard")) >= F.col("size"))
        wish = F.max(F.when(open_to, F.struct("votes", "shard"))).alias("wish")
        wishes = stored(here.groupBy("unit", "old", "size", "own").agg(stay, wish).coalesce(1 + n_units // PART))
        moving = F.col("wish.votes") > F.col("stay")
        totals = wishes.groupBy(F.when(moving, F.col("wish.shard")).alias("new")).agg(F.sum("size").alias("size"), F.sum("stay").alias("stay")).collect()
        now = sum(r["stay"] or 0 for r in totals)
        gained.append(now - together if together is not None else now + 1)
        together, turn = now, turn + 1
        if turn > 2 and sum(gained[-2:]) <= LEAST_GAIN * together:
            return docs.join(units.select("unit", "shard"), "unit")
        wanted = {r["new"]: r["size"] for r in totals}
        accepted = [max(0.0, room[s]) / wanted.get(s, 1) for s in range(shards)]
        moves = moving & (chance("unit", F.lit(turn)) < looked_up(accepted, F.col("wish.shard")))
        units = wishes.select("unit", "size", "own", F.when(moves, F.col("wish.shard")).otherwise(F.col("old")).alias("shard"))


def line(loads: list[int], free: int, total: int) -> tuple[list[int], list[int], list[int]]:
    """Where each shard's linked rows start in the line, where its free rows do, and how many free rows go before."""
    shards, position, given = len(loads), 0, 0
    linked_at, free_at, before = [], [], []
    for shard, load in enumerate(loads):
        goal = (shard + 1) * (total // shards) + min(shard + 1, total % shards)
        linked_at.append(position)
        position += load
        free_at.append(position)
        before.append(given)
        here = free - given if shard == shards - 1 else min(max(0, goal - position), free - given)
        position, given = position + here, given + here
    return linked_at, free_at, before


def balanced_shards(rows: DataFrame, links: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot``, which counts each shard's rows from 0.

    Places are given to ids and row hashes, so the whole rows move only once, at the end.
    """
    rows = rows.drop("shard", "slot")
    columns = [F.col(c) for c in rows.columns]
    keyed = rows.withColumns({
        "_id": F.coalesce("doc_id", F.lit(-1)), "_row": F.xxhash64(*columns, *[c.isNull() for c in columns])})
    narrow = saved(keyed.select("_id", "_row", "doc_id"))
    total = narrow.count()
    known = saved(narrow.join(propagate(links, shards, total // shards), "doc_id", "left").drop("doc_id"))
    loads = {r["shard"]: r["count"] for r in known.groupBy("shard").count().collect()}
    linked_at, free_at, before = line([loads.get(s, 0) for s in range(shards)], loads.get(None, 0), total)
    laid = in_order(known, ["shard"], [F.col("unit"), F.col("_id"), F.col("_row")])
    gap = F.size(F.filter(F.array(*map(F.lit, before)), lambda n: n <= F.col("place"))) - 1
    position = F.when(F.col("shard").isNull(), F.col("place") - looked_up(before, gap) + looked_up(free_at, gap)).otherwise(
        F.col("place") + looked_up(linked_at, F.col("shard")))
    # The first shards have one row more than the others.
    small, larger = total // shards, total % shards
    rest = F.col("position") - larger * (small + 1)
    cut = lambda size: F.floor((F.col("position") if size > small else rest) / max(1, size))
    shard = F.when(rest < 0, cut(small + 1)).otherwise(larger + cut(small))
    slot = F.when(rest < 0, F.col("position") % (small + 1)).otherwise(rest % max(1, small))
    places = laid.withColumn("position", position).select("_id", "_row", shard.cast("int").alias("shard"), slot.alias("slot"))
    # Equal rows are kept once and repeated by the join, one for each of their places.
    return keyed.dropDuplicates(["_id", "_row"]).join(places, ["_id", "_row"]).drop("_id", "_row")
