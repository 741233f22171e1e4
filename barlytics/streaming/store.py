"""Streaming jobs that keep per-series tables current: live labels and page ingest.

Both follow one pattern.  Each micro-batch finds the series it touches,
merges its rows with what is already stored for those series, recomputes
those series with the batch plans, and rewrites only their partitions
(dynamic partition overwrite).  Merging is idempotent, so a batch replayed
after a failure leaves the same tables; the stream checkpoint records which
input files were consumed, so a restart continues where the stop happened.
The merged rows are checkpointed (lineage cut into ``spark.checkpoint.dir``)
before a table is rewritten from data read out of it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from barlytics import SERIES_KEYS
from barlytics.operators import signals as S
from barlytics.operators.bars import latest_revision
from barlytics.operators.ingest import latest_run_bars
from barlytics.schemas import BAR_HISTORY, QUOTE_PAGES
from barlytics.session import ensure_checkpoint_dir
from barlytics.sources import pages as P
from barlytics.sources import sinks
from barlytics.streaming.common import file_stream, run_to_end

K = list(SERIES_KEYS)

STORED_BAR = T.StructType([f for f in BAR_HISTORY.fields])
LATEST = T.StructType([
    *[BAR_HISTORY[k] for k in K],
    T.StructField("ts", T.TimestampNTZType()), T.StructField("signal", T.StringType()),
    T.StructField("close", T.DoubleType()), T.StructField("atr14", T.DoubleType()),
])


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    return sinks.read_partitioned(spark, path, schema) if sinks.path_exists(spark, path) else None


def _apply_bars(out_dir: str):
    store_path = posixpath.join(out_dir, "store")
    latest_path = posixpath.join(out_dir, "latest")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        touched = batch.select(*K).distinct()
        rows = batch.select(*STORED_BAR.fieldNames())
        stored = _stored(spark, store_path, STORED_BAR)
        if stored is not None:
            rows = rows.unionByName(stored.join(touched, K, "left_semi").select(*STORED_BAR.fieldNames()))
        merged = latest_revision(rows).select(*STORED_BAR.fieldNames()).checkpoint()
        sinks.write_partitioned(merged, store_path, K, order_by=["ts"])
        fresh = S.latest_signal(S.signal_table(merged))
        # One row per series: partitioned by (exchange, interval), and only the
        # partitions holding touched series are rewritten.
        groups = ["exchange", "interval_min"]
        previous = _stored(spark, latest_path, LATEST)
        if previous is not None:
            kept = previous.join(touched.select(*groups).distinct(), groups, "left_semi").join(
                touched, K, "left_anti")
            fresh = kept.unionByName(fresh.select(*LATEST.fieldNames()))
        sinks.write_partitioned(fresh.checkpoint(), latest_path, groups)

    return apply


def run_latest_signals(spark: SparkSession, bar_history_path: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume stored-bar loads as a stream and keep each series' latest label current."""
    stream = file_stream(spark, bar_history_path, BAR_HISTORY, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(_apply_bars(out_dir))
         .option("checkpointLocation", posixpath.join(out_dir, "_checkpoints", "bars"))
         .trigger(availableNow=True).start())
    run_to_end(q)
    return sinks.read_partitioned(spark, posixpath.join(out_dir, "latest"), LATEST).select(*LATEST.fieldNames())


LANDED = T.StructType(list(QUOTE_PAGES.fields) + [T.StructField("batch", T.LongType())])
INGESTED = T.StructType([
    *[BAR_HISTORY[k] for k in K], T.StructField("ts", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume", "amount")],
    T.StructField("run_id", T.LongType()),
])


def _apply_pages(out_dir: str, fetch_runs: DataFrame):
    landed_path = posixpath.join(out_dir, "landed")
    bars_path = posixpath.join(out_dir, "bars")
    quarantine_path = posixpath.join(out_dir, "failed_pages")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        first = Window.partitionBy("page_id").orderBy("fetched_at")
        pages = batch.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")
        landed = _stored(spark, landed_path, LANDED)
        if landed is not None:
            earlier = landed.where(F.col("batch") < batch_id).select("page_id")
            pages = pages.join(earlier, "page_id", "left_anti")
        pages = pages.withColumn("batch", F.lit(batch_id).cast("long")).checkpoint()
        pages.write.mode("overwrite").parquet(posixpath.join(landed_path, f"batch={batch_id}"))
        failed = P.decode_pages(pages).where(~F.col("ok")).select(
            "page_id", "run_id", *K, "page_no", "status", "n_records")
        failed.write.mode("overwrite").parquet(posixpath.join(quarantine_path, f"batch={batch_id}"))
        touched = pages.select(*K).distinct()
        series_pages = _stored(spark, landed_path, LANDED).join(touched, K, "left_semi").drop("batch")
        usable = P.usable_pages(P.decode_pages(series_pages), fetch_runs)
        bars = latest_run_bars(P.record_bars(P.page_records(usable)), fetch_runs).checkpoint()
        sinks.write_partitioned(bars, bars_path, K, order_by=["ts"])

    return apply


def run_page_ingest(spark: SparkSession, quote_pages_path: str, fetch_runs: DataFrame, out_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume landed pages as a stream, applying each page once, and keep the bar table current."""
    stream = file_stream(spark, quote_pages_path, QUOTE_PAGES, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(_apply_pages(out_dir, fetch_runs))
         .option("checkpointLocation", posixpath.join(out_dir, "_checkpoints", "pages"))
         .trigger(availableNow=True).start())
    run_to_end(q)
    bars_path = posixpath.join(out_dir, "bars")
    if not sinks.path_exists(spark, bars_path):
        return spark.createDataFrame([], INGESTED)
    return sinks.read_partitioned(spark, bars_path, INGESTED).select(*INGESTED.fieldNames())
