"""Words, word hashes and row numbers shared by the text operators.

A word is a run of characters other than ASCII white space. Null texts have no words.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.session import ensure_checkpoint_dir, shared_dir

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage: write the rows to the shared checkpoint folder and read them from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``saved``, as a Parquet table: Spark then knows its true size, also after many rounds of joins."""
    path = posixpath.join(shared_dir(df.sparkSession), "rounds", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# A list of ids up to this length is small enough for every executor's memory.
SMALL_IDS = 500_000


def by_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi", on: str = "doc_id") -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows whose id is in ``ids``.

    A short list is sent to every executor, so the texts need no shuffle. ``ids``
    is counted first; a longer list is joined by shuffling. Both give the same rows.
    """
    ids = saved(ids.select(on).distinct())
    return df.join(F.broadcast(ids) if ids.count() <= SMALL_IDS else ids, on, how)


def numbered(df: DataFrame, by: list[str], order: Column, name: str, block_rows: int = 50_000) -> DataFrame:
    """Number the rows of each ``by`` group from 0 without gaps, in no particular order.

    A group may hold most rows, so it is cut into blocks by a hash of ``order``.
    Blocks are numbered side by side and offset by the sizes of the blocks before
    them. The number of blocks grows with the table.
    """
    blocks = 64 + df.count() // block_rows
    cut = df.withColumn("_order", order).withColumn("_block", F.pmod(F.xxhash64("_order"), F.lit(blocks)))
    keys = [*by, "_block"]
    sizes = cut.groupBy(*keys).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_order"))
    return (
        cut.join(starts, keys)
        .withColumn(name, F.col("_start") + place - 1)
        .drop("_order", "_block", "_start")
    )


def in_order(df: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """Add ``place``, which counts the rows of each ``by`` group from 0 in the given order, and ``members``.

    Rows are sorted over all tasks at once, so a group may hold most of them: it then
    spans several tasks, and each continues where the one before it stopped. Nulls are
    a group like others. ``df`` is read twice and should be cheap to read.
    """
    keys = [*map(F.col, by), *order]
    laid = saved(df.repartitionByRange(*keys).sortWithinPartitions(*keys)).withColumn("_at", F.monotonically_increasing_id())
    # The upper bits of the number tell the task, the lower ones count its rows.
    laid = laid.withColumn("_task", F.shiftright("_at", 33))
    runs = laid.groupBy(*by, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(*by)
    before = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        *[F.col(c).alias(f"_{c}") for c in by], F.col("_task").alias("_run"), F.sum("_rows").over(group).alias("members"),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = [laid[c].eqNullSafe(runs[f"_{c}"]) for c in by]
    joined = laid.join(runs, [laid["_task"] == runs["_run"], *same])
    return joined.withColumn("place", F.col("_at") + F.col("_shift")).select(*df.columns, "place", "members")


# Bytes of text that one piece holds; a longer text is a piece of its own.
PIECE = 4_000_000


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column into pieces that fit in memory with all that is computed from them."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)) // PIECE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
