"""Incremental indicator refresh: recompute only bars after a cutoff.

The state of every series at the cutoff is saved below the shared folder: its
last bars (enough for the longest window plus the previous close), the end
state of every exponential mean, and marks of the stored rows it was made from.
A refresh continues from that state.  Where rows at or before the cutoff were
added or revised since, the marks differ and the state of that series is made
anew, so values always equal those of a computation over the whole history.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from barlytics import SERIES_KEYS
from barlytics.operators.bars import bar_positions, newest_ranks, store_bars
from barlytics.operators.indicators import with_window_indicators
from barlytics.operators.signals import with_signals
from barlytics.operators.smoothing import STANDARD_MACD, STANDARD_SPANS, ema_states, with_emas
from barlytics.schemas import PRICE_COLUMNS
from barlytics.session import job_dir
from barlytics.sources import sinks
from barlytics.sources.tables import read_table

K = list(SERIES_KEYS)
# Bars kept per series: the longest window (20 bars) needs 19 earlier bars,
# RSI and ATR need the close before their first bar; 25 leaves margin.
TAIL_BARS = 25
DEFAULT_CUTOFF = "2025-03-01 00:00:00"
REFRESH_COLUMNS = ("ema10", "ema20", "ema50", "rsi14", "mom10", "macd", "macd_signal", "atr14", "signal")


def _cutoff(cutoff: str):
    return F.lit(cutoff).cast("timestamp_ntz")


def state_after(bars: DataFrame) -> DataFrame:
    """Per series after its last bar: its ``tail`` of newest bars and the state of every exponential mean."""
    before = bars.select(*K, "ts", *PRICE_COLUMNS)
    newest = newest_ranks(before, TAIL_BARS, K, "ts")
    tail = newest.groupBy(*K).agg(F.collect_list(F.struct("ts", *PRICE_COLUMNS)).alias("tail"))
    spans = {f"ema{s}": s for s in STANDARD_SPANS}
    emas = with_emas(bar_positions(before).select(*K, "ts", "close", "pos"),
                     {**spans, "_fast": STANDARD_MACD[0], "_slow": STANDARD_MACD[1]}, STANDARD_MACD)
    return ema_states(emas, spans, STANDARD_MACD).join(tail, K)


def row_marks(bar_history: DataFrame, cutoff: str) -> DataFrame:
    """Per series, marks that change whenever stored rows at or before ``cutoff`` do."""
    rows = bar_history.where(F.col("ts") <= _cutoff(cutoff))
    content = F.xxhash64("row_id", "ts", "loaded_at", *[F.coalesce(c, F.lit(-1.0)) for c in PRICE_COLUMNS])
    return rows.groupBy(*K).agg(F.count("*").alias("n_rows"), F.bit_xor(content).alias("content"))


def saved_state(spark: SparkSession, bar_history: DataFrame, cutoff: str, state_dir: str) -> DataFrame:
    """The state at ``cutoff``; only series whose stored rows changed since it was saved are computed."""
    tag = cutoff.replace("-", "").replace(":", "").replace(" ", "")
    path = posixpath.join(state_dir, f"cutoff={tag}")
    marks = row_marks(bar_history, cutoff)
    early = bar_history.where(F.col("ts") <= _cutoff(cutoff))
    current = sinks.current_version_path(spark, path)
    if current is None:
        fresh = state_after(store_bars(early)).join(marks, K)
        return spark.read.parquet(sinks.write_versioned(fresh, path))
    saved = spark.read.parquet(current)
    same = [*K, "n_rows", "content"]
    valid = saved.join(marks, same, "left_semi")
    known = F.col("exchange").isNotNull() & F.col("symbol").isNotNull() & F.col("interval_min").isNotNull()
    changed = marks.where(known).join(saved, same, "left_anti")
    if changed.isEmpty():
        return valid
    fresh = state_after(store_bars(early.join(changed.select(*K), K, "left_semi"))).join(marks, K)
    return spark.read.parquet(sinks.write_versioned(valid.unionByName(fresh), path))


def refresh_after(bars: DataFrame, states: DataFrame, cutoff: str) -> DataFrame:
    """Indicators and labels of ``bars``, all after ``cutoff``, continuing from the saved state."""
    new = bars.select(*K, "ts", *PRICE_COLUMNS)
    recent = states.select(*K, F.inline("tail")).unionByName(new)
    after = with_window_indicators(recent).where(F.col("ts") > _cutoff(cutoff))
    seeds = states.drop("tail", "n_rows", "content")
    return with_signals(with_emas(after, STANDARD_SPANS, STANDARD_MACD, seeds=seeds)).select(*K, "ts", *REFRESH_COLUMNS)


def incremental_indicator_refresh(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                                  out_dir: str | None = None) -> DataFrame:
    """Indicators and labels for stored bars after ``cutoff`` from saved per-series state."""
    out_dir = out_dir or job_dir(spark, "indicator_refresh", base)
    history = read_table(spark, base, "bar_history")
    states = saved_state(spark, history, cutoff, posixpath.join(out_dir, "series_state"))
    # Revisions of a bar share its time, so older rows can go before the latest ones are chosen.
    return refresh_after(store_bars(history.where(F.col("ts") > _cutoff(cutoff))), states, cutoff)
