"""Turn raw documents into a sharded training mix.

Each stage takes all that the one before it kept. Its result is written as Parquet and
read again as the next stage's documents, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from barlytics.llm import decontamination, jaccard_join, mixing, quality_rules, sharding
from barlytics.llm.queries import read
from barlytics.session import shared_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.without_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.without_benchmark(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target size."""
    return mixing.mix(docs)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a shard and a slot to every document; documents with a common line share a shard."""
    return sharding.balanced_shards(docs, sharding.shared_line_links(docs))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; results go below ``spark.checkpoint.dir``."""
    docs = read(spark, sf_dir, "documents")
    folder = posixpath.join(shared_dir(spark), "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
