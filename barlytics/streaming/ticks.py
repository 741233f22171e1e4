"""The trade feed as a stream: first copies, late trades and one-minute bars.

Two checkpointed hops, each restartable without losing or repeating input:

1. ticks -> the earliest received copy of each trade.  Each micro-batch
   picks its earliest copy per ``seq`` with an aggregation (JVM-side, with
   map-side combining), drops trades already recorded by earlier batches,
   however long ago, and writes its on-time trades and, apart, its
   late trades into folders named by the batch id -- a batch replayed after
   a failure overwrites exactly its own output.
2. on-time trades -> one-minute OHLCV bars, a windowed aggregation with a
   watermark; finished bars are appended to the bar table by the
   exactly-once file sink.

Input must arrive in ``received_at`` order across micro-batches (the feed's
arrival order).  A trade is late when its counted copy arrived more than
ten minutes after the trade; late trades never reach the bars.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from barlytics.operators.bars import bucket_start
from barlytics.operators.ticks import LATE_AFTER_MINUTES, first_copies, is_late, late_trades, minute_bars
from barlytics.schemas import TICKS
from barlytics.session import ensure_checkpoint_dir
from barlytics.sources import sinks
from barlytics.streaming.common import event_time, file_stream, run_to_end

_SEEN = T.StructType([T.StructField("seq", T.LongType()), T.StructField("batch", T.LongType()),
                      T.StructField("bucket", T.LongType())])
# Neighbouring sequence numbers share one of a fixed number of buckets, so a batch reads only those it touches.
BUCKET_SEQS, BUCKETS = 10_000_000, 1024


def record_batch(out_dir: str, late_minutes: int):
    """What to do with a micro-batch of ticks: record each trade once, on time or late."""
    trades_dir = posixpath.join(out_dir, "trades")
    late_dir = posixpath.join(out_dir, "late")
    seen_dir = posixpath.join(out_dir, "seen")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        firsts = first_copies(batch).drop("copies")
        bucket = F.pmod(F.floor(F.col("seq") / BUCKET_SEQS), F.lit(BUCKETS)).cast("long")
        if sinks.path_exists(spark, seen_dir):
            touched = [r[0] for r in batch.select(bucket).where("seq is not null").distinct().collect()]
            seen = (spark.read.schema(_SEEN).parquet(seen_dir)
                    .where((F.col("batch") < batch_id) & F.col("bucket").isin(touched)))
            firsts = firsts.join(seen.select("seq"), "seq", "left_anti")
        firsts = firsts.withColumn("_late", is_late(late_minutes)).checkpoint()
        (firsts.where(~F.col("_late")).drop("_late").withColumn("event_time", event_time("ts"))
         .write.mode("overwrite").parquet(posixpath.join(trades_dir, f"batch={batch_id}")))
        (late_trades(firsts.where(F.col("_late")), late_minutes)
         .write.mode("overwrite").parquet(posixpath.join(late_dir, f"batch={batch_id}")))
        (firsts.where("seq is not null").select("seq", bucket.alias("bucket")).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("bucket")
         .parquet(posixpath.join(seen_dir, f"batch={batch_id}")))

    return apply


def run_first_copies(spark: SparkSession, ticks_path: str, out_dir: str, late_minutes: int = LATE_AFTER_MINUTES,
                     max_files_per_trigger: int | None = None) -> None:
    """Hop 1: consume the tick files, recording each trade once (on time or late)."""
    stream = file_stream(spark, ticks_path, TICKS, max_files_per_trigger)
    q = (stream.writeStream.foreachBatch(record_batch(out_dir, late_minutes))
         .option("checkpointLocation", posixpath.join(out_dir, "_checkpoints", "first_copies"))
         .trigger(availableNow=True).start())
    run_to_end(q)


TRADE_ROW = T.StructType(list(TICKS.fields) + [T.StructField("event_time", T.TimestampType(), True),
                                               T.StructField("batch", T.LongType(), True)])
BAR_ROW = T.StructType([
    T.StructField("exchange", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("interval_min", T.IntegerType()), T.StructField("ts", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close", "volume", "amount")],
    T.StructField("ticks", T.LongType()),
])


def minute_bar_stream(trades: DataFrame, late_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """One-minute bars of a trade stream; a bar is emitted once the watermark passes it."""
    order = F.struct("ts", "seq")
    vol = F.col("volume")
    return (
        trades.withWatermark("event_time", f"{late_minutes} minutes")
        .groupBy("exchange", "symbol", F.window("event_time", "1 minute"), bucket_start("ts", 1).alias("bucket"))
        .agg(
            F.min_by("price", order).alias("open"), F.max("price").alias("high"),
            F.min("price").alias("low"), F.max_by("price", order).alias("close"),
            F.sum(vol).alias("volume"),
            F.sum(F.when(vol.isNotNull(), F.col("price") * vol)).alias("amount"),
            F.count(F.lit(1)).alias("ticks"),
        )
        .select("exchange", "symbol", F.lit(1).alias("interval_min"), F.col("bucket").alias("ts"),
                "open", "high", "low", "close", "volume", "amount", "ticks")
    )


def run_minute_bars(spark: SparkSession, out_dir: str) -> str | None:
    """Hop 2: append finished one-minute bars; returns the final watermark (ISO text) or None."""
    trades = spark.readStream.schema(TRADE_ROW).parquet(posixpath.join(out_dir, "trades"))
    q = (minute_bar_stream(trades).writeStream.format("parquet").outputMode("append")
         .option("path", posixpath.join(out_dir, "bars"))
         .option("checkpointLocation", posixpath.join(out_dir, "_checkpoints", "minute_bars"))
         .trigger(availableNow=True).start())
    run_to_end(q)
    progress = q.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark")


def current_minute_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """Finished bars from the bar table, plus the bars still open behind the watermark.

    Open bars are rebuilt from the on-time trades whose minute has no
    finished bar yet, so once the feed is consumed the result holds every bar.
    Bars finish in time order: if the finished ones hold all trades up to the
    last of them, only later trades are looked at.
    """
    finished = spark.read.schema(BAR_ROW).parquet(posixpath.join(out_dir, "bars"))
    trades = spark.read.schema(TRADE_ROW).parquet(posixpath.join(out_dir, "trades"))
    last, counted = finished.agg(F.max("ts"), F.sum("ticks")).first()
    if last is not None:
        later = bucket_start("ts", 1) > F.lit(str(last)).cast("timestamp_ntz")
        if trades.where(~later).count() == counted:
            return finished.unionByName(minute_bars(trades.where(later), 1).select(*BAR_ROW.fieldNames()))
    keys = ["exchange", "symbol", "interval_min", "ts"]
    open_bars = minute_bars(trades.drop("event_time", "batch"), 1).join(finished.select(*keys), keys, "left_anti")
    return finished.unionByName(open_bars.select(*BAR_ROW.fieldNames()))


def late_trade_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined late trades written by hop 1."""
    schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("exchange", T.StringType()),
        T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()), T.StructField("delay_s", T.DoubleType()),
        T.StructField("batch", T.LongType()),
    ])
    return spark.read.schema(schema).parquet(posixpath.join(out_dir, "late")).drop("batch")
