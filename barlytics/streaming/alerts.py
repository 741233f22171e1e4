"""Buy alerts from the trade feed, given as 15-minute bars settle.

A bar is settled once the feed has a trade received ten minutes after the bar's end: what
arrives later counts as late and changes no bar.  So each bar is built once, from the
trades of a narrow time range, and each alert is final.

Per symbol only a small state is kept: its newest bars for the moving windows, the end of
every exponential mean, and its last label.  Each micro-batch reads the state that the
batch before it left and writes its own alerts and state into folders named by the batch,
so a batch that is replayed after a failure gives the same files again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from barlytics import SERIES_KEYS
from barlytics.functions.rules import BUY
from barlytics.operators.bars import bar_positions, newest_ranks, series_window
from barlytics.operators.indicators import with_window_indicators
from barlytics.operators.signals import with_position_size, with_signals
from barlytics.operators.smoothing import STANDARD_MACD, STANDARD_SPANS, ema_states, with_emas
from barlytics.operators.ticks import LATE_AFTER_MINUTES, minute_bars
from barlytics.plans.refresh import TAIL_BARS
from barlytics.schemas import PRICE_COLUMNS, TICKS
from barlytics.streaming.common import file_stream, run_to_end
from barlytics.streaming.ticks import TRADE_ROW, record_batch

K = list(SERIES_KEYS)
MINUTES = 15
SPANS = {f"ema{s}": s for s in STANDARD_SPANS}
ALERT = T.StructType([
    T.StructField("exchange", T.StringType()), T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("close", T.DoubleType()), T.StructField("atr14", T.DoubleType()), T.StructField("qty", T.LongType()),
])


def settled_by(received: str) -> Column:
    """The latest end of a bar that is settled when a trade was received at this time."""
    return F.lit(received).cast("timestamp_ntz") - F.make_dt_interval(mins=F.lit(LATE_AFTER_MINUTES))


def newly_settled(trades: DataFrame, before: str | None, now: str) -> DataFrame:
    """The bars that became settled between two times of receipt."""
    width = F.make_dt_interval(mins=F.lit(MINUTES))
    recent = trades.where(F.col("ts") < settled_by(now))
    if before is not None:
        recent = recent.where(F.col("ts") >= settled_by(before) - width)
    bars = minute_bars(recent, MINUTES).select(*K, "ts", *PRICE_COLUMNS)
    end = F.col("ts") + width
    return bars.where((end <= settled_by(now)) & (F.lit(True) if before is None else end > settled_by(before)))


def continued(bars: DataFrame, states: DataFrame | None) -> DataFrame:
    """Indicators and labels of new bars, with the label ``before`` each, continuing from the states."""
    seeds = recent = None
    if states is not None:
        seeds = states.drop("tail", "last_signal")
        recent = states.join(bars.select(*K).distinct(), K, "left_semi").select(*K, F.inline("tail")).withColumn("new", F.lit(False))
    rows = bars.withColumn("new", F.lit(True))
    after = with_window_indicators(rows if recent is None else recent.unionByName(rows)).where("new").drop("new")
    means = with_emas(bar_positions(after), {**SPANS, "_fast": STANDARD_MACD[0], "_slow": STANDARD_MACD[1]}, STANDARD_MACD, seeds=seeds)
    labelled = with_signals(means).withColumn("before", F.lag("signal").over(series_window()))
    if states is None:
        return labelled
    return labelled.join(states.select(*K, "last_signal"), K, "left").withColumn(
        "before", F.coalesce("before", "last_signal")).drop("last_signal")


def next_states(labelled: DataFrame, states: DataFrame | None) -> DataFrame:
    """The state of every symbol after the new bars."""
    bars = labelled.select(*K, "ts", *PRICE_COLUMNS)
    if states is not None:
        bars = bars.unionByName(states.join(labelled.select(*K).distinct(), K, "left_semi").select(*K, F.inline("tail")))
    tail = newest_ranks(bars, TAIL_BARS, K, "ts").groupBy(*K).agg(F.collect_list(F.struct("ts", *PRICE_COLUMNS)).alias("tail"))
    label = labelled.groupBy(*K).agg(F.max_by("signal", "ts").alias("last_signal"))
    fresh = ema_states(labelled, SPANS, STANDARD_MACD).join(tail, K).join(label, K)
    return fresh if states is None else fresh.unionByName(states.join(fresh.select(*K), K, "left_anti"))


def _alert_batch(out_dir: str):
    record = record_batch(out_dir, LATE_AFTER_MINUTES)
    folder = lambda kind, batch_id: posixpath.join(out_dir, kind, f"batch={batch_id}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        record(batch, batch_id)
        before, states = None, None
        if batch_id > 0:
            before = spark.read.parquet(folder("clock", batch_id - 1)).first()["received"]
            states = spark.read.parquet(folder("states", batch_id - 1))
        latest = batch.agg(F.max("received_at").cast("string")).first()[0]
        now = max(filter(None, (before, latest)), default=None)
        trades = spark.read.schema(TRADE_ROW).parquet(posixpath.join(out_dir, "trades")).where(F.col("batch") <= batch_id)
        labelled = continued(newly_settled(trades, before, now or "1970-01-01"), states).checkpoint()
        starts = with_position_size(labelled).where((F.col("signal") == BUY) & ~F.col("before").eqNullSafe(F.lit(BUY)))
        starts.select(*ALERT.fieldNames()).write.mode("overwrite").parquet(folder("alerts", batch_id))
        next_states(labelled, states).write.mode("overwrite").parquet(folder("states", batch_id))
        spark.createDataFrame([(now,)], "received string").write.mode("overwrite").parquet(folder("clock", batch_id))

    return apply


def run_buy_alerts(spark: SparkSession, ticks_path: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the tick files that arrived since the last run and return all alerts given so far."""
    stream = file_stream(spark, ticks_path, TICKS, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(_alert_batch(out_dir))
               .option("checkpointLocation", posixpath.join(out_dir, "_checkpoints", "alerts"))
               .trigger(availableNow=True).start())
    return spark.read.schema(ALERT).parquet(posixpath.join(out_dir, "alerts")).select(*ALERT.fieldNames())
