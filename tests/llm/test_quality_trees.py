"""Boosted trees on invented texts, on the labelled documents, and on odd rows."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from barlytics.llm import quality_trees
from barlytics.llm.queries import learned_quality
from tests.conftest import data_dir

LABELS = "doc_id long, label int, score double"


def test_held_out_labels_are_predicted(spark):
    scored = learned_quality(spark, data_dir("sf0.01")).where("held_out")
    labels = spark.read.parquet(os.path.join(data_dir("sf0.01"), "labels.parquet"))
    right = scored.join(labels, "doc_id").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()
    assert len(right) == 2 and all(share >= 0.9 for _, share in right)


def test_statistics_of_known_texts():
    rows = quality_trees.described(pa.array(["The cat.\nThe cat.", None, "", "é é é", "a" * 100_000]))
    found = [dict(zip(quality_trees.STATS, map(float, row))) for row in rows]
    assert found[0]["distinct_words"] == found[0]["function_words"] == found[0]["stops"] == 0.5
    assert found[0]["repeated_lines"] == 0.5 and found[0]["word_size"] == 3.5 and found[0]["capital"] == 2 / 17
    assert np.array_equal(rows[1], rows[2]) and found[1]["n_words"] == 0
    assert found[3]["distinct_words"] == 1 / 3 and found[3]["stutter"] == 2 / 3 and found[4]["word_size"] == 100_000


def test_trees_learn_a_rule_of_two_statistics():
    rows = np.random.default_rng(1).random((4000, len(quality_trees.STATS)))
    label = ((rows[:, 2] > 0.5) ^ (rows[:, 7] > 0.3)).astype(float)
    model = quality_trees.grown(rows[:3000], label[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == label[3000:]).mean() > 0.97


def test_odd_rows(spark):
    """No labels, a single one, repeated and null ids, null and empty texts, and columns named like the results."""
    docs = spark.createDataFrame([(1, "some text", 5.0), (1, "some text", 5.0), (None, None, 5.0), (2**60 + 1, "", 5.0)],
                                 "doc_id long, text string, stats double")
    labels = spark.createDataFrame([(1, None, 1.0)], LABELS)
    found = quality_trees.score_quality(docs, labels).collect()
    assert sorted((r.doc_id or 0, r.score) for r in found) == [(0, 0.5), (1, 0.5), (1, 0.5), (2**60 + 1, 0.5)]
    found = quality_trees.score_quality(docs, spark.createDataFrame([(1, 1, 0.0)], LABELS)).collect()
    assert all(r.score > 0.5 for r in found)
    assert quality_trees.score_quality(docs.limit(0), labels).isEmpty()
