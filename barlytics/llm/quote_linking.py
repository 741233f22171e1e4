"""Rebuild conversations from messages that quote each other.

A quoted line starts with one ``>`` per level. Each quoted passage is normalised and
hashed, and leads to the message that wrote it as its own text. A reply belongs to the
message whose passages it quotes at the first level, or at the next deeper one when the
table has no writer of those. All passages of a level vote, and rare ones count most.
Messages without quotes, or with quotes nobody wrote, start a conversation.

Passages are looked up among all messages. A writer with the same ``subject`` is
preferred; subjects may differ or be null. For each passage only its first writer is
kept, overall and by subject, so a line that very many messages share costs few rows.
Null texts are empty messages, and repeated rows are linked alike. Where rows of one id have
different times, a parent must have begun before its reply did. A message with a null id
comes back as a first message without a conversation id. An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.text import saved

MARKS = r"^[> ]*>"


def parsed(messages: DataFrame) -> DataFrame:
    """Split each message into its own text and its lines with quote levels."""
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))
    normal = lambda line: F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return messages.select(
        "subject", "message_id", "sent",
        F.array_join(F.filter(lines, lambda x: ~x.rlike(MARKS)), "\n").alias("own_text"),
        F.transform(lines, lambda x: F.struct(level(x).alias("level"), normal(x).alias("passage"))).alias("lines"),
    )


def parents(messages: DataFrame) -> DataFrame:
    """The message that each reply quotes, from the output of ``parsed``."""
    passages = messages.select("subject", "message_id", "sent", F.inline("lines")).where("passage != ''").select(
        "subject", "message_id", "sent", "level", F.xxhash64("passage").alias("hash"), F.length("passage").alias("size"))
    near = passages.where("level = 0").groupBy("subject", "hash").agg(
        F.min(F.struct("sent", "message_id")).alias("near"), F.count("*").alias("writers"))
    written = near.groupBy("hash").agg(F.min("near").alias("first"), F.sum("writers").alias("writers"))
    quoted = passages.where("level > 0").join(written, "hash").join(near.drop("writers"), ["subject", "hash"], "left")
    quoted = quoted.withColumn("first", F.when(F.col("near.sent") < F.col("sent"), F.col("near")).otherwise(F.col("first")))
    quoted = quoted.where(F.col("first.sent") < F.col("sent"))
    votes = quoted.groupBy("message_id", "level", "first").agg(
        F.sum(1 / F.col("writers")).alias("votes"), F.sum("size").alias("size"))
    best = F.struct("level", -F.col("votes"), -F.col("size"), -F.col("first.sent"), "first.message_id")
    found = votes.groupBy("message_id").agg(F.min_by("first.message_id", best).alias("parent_id"))
    # Rows of one id may have different times. By its earliest, no message can come to answer itself.
    begun = messages.groupBy("message_id").agg(F.min("sent").alias("begun"))
    return found.join(begun, "message_id").join(begun.toDF("parent_id", "above"), "parent_id").where("above < begun").select(
        "message_id", "parent_id")


def conversations(messages: DataFrame) -> DataFrame:
    """One row per message: its own text, parent, conversation and place in the reply order.

    ``conversation_id`` is the first message, ``depth`` the number of replies before this
    one. Ordering a conversation by depth and ``sent`` puts every reply after its parent.
    Each round doubles the distance looked back, so long threads need few rounds, and
    only messages that have not reached their first message take part.
    """
    texts = saved(parsed(messages))
    replies = saved(parents(texts))
    known = texts.select("message_id").distinct().join(replies, "message_id", "left")
    up = saved(known.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                            F.col("parent_id").isNotNull().cast("int").alias("depth"), F.col("parent_id").isNotNull().alias("open")))
    while not up.where("open").isEmpty():
        above = up.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        moved = up.where("open").join(above, "top").select(
            "message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("open"))
        up = saved(up.where("not open").unionByName(moved))
    placed = up.select("message_id", F.col("top").alias("conversation_id"), "depth")
    linked = texts.drop("lines").join(placed, "message_id", "left").join(replies, "message_id", "left")
    return linked.withColumn("depth", F.coalesce("depth", F.lit(0)))
