"""The text operators applied to whole tables of one folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.llm import decontamination, importance, jaccard_join, lm_scoring, mixing, quality_rules, quality_trees, sharding
from barlytics.llm.personal_data import find_personal_data as personal_data_spans
from barlytics.llm.text import saved


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{table}.parquet"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its text statistics and whether the quality model keeps it."""
    judged = quality_rules.judge_quality(read(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "good_probability")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the size of its shingle set and the group of similar documents it is in."""
    return jaccard_join.link_similar(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark passage, with the item and the words they share."""
    return decontamination.benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its source's target and how many of its words the mix takes."""
    sizes = mixing.text_sizes(read(spark, folder, "documents"))
    return mixing.with_copies(sizes, sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, one of 16 shards of equal row counts, with equal texts and those with common lines kept together."""
    docs = read(spark, folder, "documents")
    rows = saved(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")))
    # Equal texts start together; common lines then bring different texts to the same shard.
    links = sharding.equal_text_links(docs).unionByName(sharding.shared_line_links(docs))
    placed = sharding.balanced_shards(rows, links)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how probable a small language model finds its words."""
    return lm_scoring.score_documents(read(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts of certain personal data, a digest of their places, and all spans."""
    found = personal_data_spans(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def learned_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the quality that boosted trees expect; a third of the labels is held out to measure them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_trees.score_quality(read(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much its wording is like that of the benchmark, and its rank if it is drawn."""
    return importance.draw_like(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
