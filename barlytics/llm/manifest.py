"""A hash tree over a dataset, which proves for each row that it is unchanged.

Every row is a leaf. The leaves of a source, in the order of their ids, are hashed in
runs of three to parents, these again in runs of three, until one hash is left for the
source. The hashes of the sources, in the order of their names, lead to the root in the
same way. Whoever knows the root can check one row with nothing but the siblings of the
nodes on its way up.

The work is cut into blocks of ``BLOCK`` aligned leaves. A block keeps each of its levels
as one string of hashes, so parents and siblings are pieces of that string at known
places. The hashes of the blocks are the leaves of the next, much smaller, turn.

Null values are hashed as ``-``, which no other value gives. A null source is a source of
its own and comes first. Null ids come before others; rows that repeat an id are ordered
by their hash, and equal rows are leaves of their own. An empty table has no root and
gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.text import in_order, saved

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT**LEVELS
DIGITS = 64
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_hash(*values: Column) -> Column:
    """Hash the values with their lengths, so that moving a character between columns changes the hash."""
    tagged = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
              for v in values]
    return digest(F.concat(*tagged))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, s: digest(F.concat(s["left"], node, s["right"])))


def path_digest(path: Column) -> Column:
    """One hash for all siblings of a path, level by level and from left to right."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))


def level(number: int) -> Column:
    return F.col(f"level{number}")


def has_parents(number: int) -> Column:
    """A level is hashed on unless it is the single last node of its whole tree."""
    return (F.col("members") > BLOCK) | (F.length(level(number)) > DIGITS)


def parents(nodes: Column) -> Column:
    """Hash a level in runs of FANOUT nodes; the last run may be shorter."""
    run = F.lit(FANOUT * DIGITS)
    starts = F.sequence(F.lit(1), F.length(nodes), run)
    return F.array_join(F.transform(starts, lambda at: digest(F.substring(nodes, at, run))), "").cast("binary")


def hashed_blocks(nodes: DataFrame) -> DataFrame:
    """Hash whole trees from ``tree``, ``place``, ``members`` and ``row``, a struct whose field ``leaf`` is hashed.

    Per block of a tree: its ``rows`` in order, its levels, the ``root`` of the tree and
    the ``above`` part of the path, which all of its rows share.
    """
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.first("members").alias("members"), F.sort_array(F.collect_list(F.struct("place", "row"))).alias("rows"))
    # Bytes instead of characters: a piece of them is found at once, wherever it lies.
    blocks = blocks.withColumn("level0", F.array_join(F.transform("rows", lambda r: r["row"]["leaf"]), "").cast("binary"))
    for n in range(LEVELS):
        blocks = blocks.withColumn(f"level{n + 1}", F.when(has_parents(n), parents(level(n))).otherwise(level(n)))
    blocks = saved(blocks)
    tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("members") / BLOCK).alias("members"),
                         F.struct(level(LEVELS).cast("string").alias("leaf")).alias("row"))
    if tops.where("members > 1").isEmpty():
        above = tops.select("tree", "place", F.col("row.leaf").alias("root"), F.expr("array()").cast(PATH).alias("above"))
    else:
        above = with_paths(hashed_blocks(tops)).select("tree", "place", "root", F.col("path").alias("above"))
    above = above.withColumnsRenamed({"tree": "_tree", "place": "_block"})
    return blocks.join(above, blocks["tree"].eqNullSafe(above["_tree"]) & (blocks["block"] == above["_block"])).drop("_tree", "_block")


PATH = "array<struct<left: string, right: string>>"


def siblings(number: int) -> Column:
    """What stands left and right of a row's node in its run on one level of the block; null above the last node."""
    node = F.floor(F.col("place") % BLOCK / FANOUT**number).cast("int")
    left, start = node % FANOUT, (node - node % FANOUT) * DIGITS
    piece = lambda at, count: F.substring(level(number), at + 1, count * DIGITS).cast("string")
    return F.when(has_parents(number), F.struct(
        piece(start, left).alias("left"), piece((node + 1) * DIGITS, FANOUT - 1 - left).alias("right")))


def with_paths(blocks: DataFrame) -> DataFrame:
    """Per row of the blocks: tree, place, row, root and ``path``, the siblings from the leaf to the root."""
    rows = blocks.select("*", F.inline("rows"))
    own = F.array_compact(F.array(*map(siblings, range(LEVELS))))
    return rows.select("tree", "place", "row", "root", F.concat(own, "above").alias("path"))


def proofs(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows with ``source``, ``doc_id`` and ``leaf``."""
    columns = leaves.columns
    placed = in_order(saved(leaves), ["source"], [F.col("doc_id"), F.col("leaf")])
    blocks = saved(hashed_blocks(placed.select(F.col("source").alias("tree"), "place", "members", F.struct(*columns).alias("row"))))
    sources = saved(blocks.groupBy("tree").agg(F.first("root").alias("leaf")))
    sources = in_order(sources.withColumn("all", F.lit("all")), ["all"], [F.col("tree")])
    joined = with_paths(hashed_blocks(sources.select(
        F.col("all").alias("tree"), "place", "members", F.struct(F.col("tree").alias("source"), "leaf").alias("row"))))
    joined = joined.select(F.col("row.source").alias("_source"), F.col("root").alias("top"), F.col("path").alias("rest"))
    blocks = blocks.join(joined, blocks["tree"].eqNullSafe(joined["_source"])).withColumn("above", F.concat("above", "rest"))
    rows = with_paths(blocks.withColumn("root", F.struct(F.col("root").alias("subroot"), F.col("top").alias("root"))))
    return rows.select("row.*", "root.*", "path")


def manifest(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, source, its ``leaf``, the ``subroot`` of its source, the ``root`` and its ``path``."""
    return proofs(docs.select("doc_id", "source", row_hash(*map(F.col, FIELDS)).alias("leaf")))


def check_copies(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Check the text that arrived for each document against the manifest of the originals.

    ``folded_root`` follows from the received text and the original siblings; the copy is
    ``verified`` if it equals the root.
    """
    hashed = lambda text: row_hash(*[F.col(text if c == "text" else c) for c in FIELDS])
    proved = proofs(docs.select("doc_id", "source", hashed("text").alias("leaf"), hashed(received).alias("received")))
    checked = proved.withColumn("folded_root", folded(F.col("received"), F.col("path")))
    return checked.select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
