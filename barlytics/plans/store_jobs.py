"""Jobs over the stored bar table.

Each job takes a session and the folder holding the source tables, and
returns a lazy DataFrame.  They all start from the same clean store view
(one bar per series and time, latest load winning) and, where they need
indicators, from the same single-shuffle indicator plan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from barlytics import SERIES_KEYS
from barlytics.functions.numeric import finite_or_null
from barlytics.operators import bars as B
from barlytics.operators import indicators as I
from barlytics.operators import quality as Q
from barlytics.operators import review as R
from barlytics.operators import signals as S
from barlytics.operators import tuning
from barlytics.operators.smoothing import with_emas
from barlytics.plans.file_layouts import SIGNAL_FILE_COLUMNS, SIGNAL_FILE_SCHEMA, signal_file_rows
from barlytics.plans.page_jobs import ingested_bars
from barlytics.schemas import BAR, PRICE_COLUMNS
from barlytics.session import ensure_checkpoint_dir, job_dir
from barlytics.sources import sinks
from barlytics.sources.tables import read_table

K = list(SERIES_KEYS)


def load_store_bars(spark: SparkSession, base: str) -> DataFrame:
    """The clean bar view of ``bar_history`` in ``base``."""
    return B.store_bars(read_table(spark, base, "bar_history"))


def load_signals(spark: SparkSession, base: str) -> DataFrame:
    """Every stored bar with indicators, stop and label."""
    bars = load_store_bars(spark, base)
    return S.signal_table(bars)


def bar_positions(spark: SparkSession, base: str) -> DataFrame:
    """0-based position of each bar within its series."""
    bars = load_store_bars(spark, base)
    return B.bar_positions(bars).select(*K, "ts", "pos")


def bar_changes(spark: SparkSession, base: str) -> DataFrame:
    """Previous close and the change since it, per bar."""
    bars = load_store_bars(spark, base)
    return B.bar_changes(bars).select(*K, "ts", "close", "prev_close", "close_change")


def bar_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Holes inside a trading day, per series."""
    bars = load_store_bars(spark, base)
    return B.bar_gaps(bars)


def sma_close(spark: SparkSession, base: str) -> DataFrame:
    """20-bar simple mean of close."""
    return I.with_sma(load_store_bars(spark, base), 20).select(*K, "ts", "sma20")


def rolling_stddev(spark: SparkSession, base: str) -> DataFrame:
    """20-bar sample standard deviation of close."""
    return I.with_std(load_store_bars(spark, base), 20).select(*K, "ts", "std20")


def rsi14(spark: SparkSession, base: str) -> DataFrame:
    """14-bar RSI from simple means of gains and losses."""
    return I.with_rsi(load_store_bars(spark, base), 14).select(*K, "ts", "rsi14")


def momentum10(spark: SparkSession, base: str) -> DataFrame:
    """Percent change of close over 10 bars."""
    return I.with_momentum(load_store_bars(spark, base), 10).select(*K, "ts", "mom10")


def bollinger_bands(spark: SparkSession, base: str) -> DataFrame:
    """Bollinger bands (20, 2)."""
    return I.with_bollinger(load_store_bars(spark, base), 20, 2.0).select(
        *K, "ts", "bb_mid", "bb_upper", "bb_lower")


def true_range(spark: SparkSession, base: str) -> DataFrame:
    """True range per bar."""
    return I.with_true_range(load_store_bars(spark, base)).select(*K, "ts", "tr")


def atr14(spark: SparkSession, base: str) -> DataFrame:
    """14-bar simple mean of the true range."""
    return I.with_atr(load_store_bars(spark, base), 14).select(*K, "ts", "atr14")


def trailing_stop(spark: SparkSession, base: str) -> DataFrame:
    """close - 2 * ATR14 per bar."""
    df = I.with_atr(load_store_bars(spark, base), 14)
    return df.select(*K, "ts", (F.col("close") - F.lit(2.0) * F.col("atr14")).alias("trailing_stop"))


def position_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per-bar risk-sized share quantity."""
    df = S.with_position_size(I.with_atr(load_store_bars(spark, base), 14))
    return df.select(*K, "ts", "close", "atr14", "qty")


def ema_close(spark: SparkSession, base: str) -> DataFrame:
    """Recursive EMAs of close with spans 10, 20 and 50."""
    bars = load_store_bars(spark, base)
    return with_emas(bars.select(*K, "ts", "close"), (10, 20, 50), macd=None).select(*K, "ts", "ema10", "ema20", "ema50")


def macd(spark: SparkSession, base: str) -> DataFrame:
    """MACD (12, 26, 9): line, signal line and histogram."""
    bars = load_store_bars(spark, base)
    return with_emas(bars.select(*K, "ts", "close"), (), macd=(12, 26, 9)).select(*K, "ts", "macd", "macd_signal", "macd_hist")


def indicator_table(spark: SparkSession, base: str) -> DataFrame:
    """The standard indicator set on every stored bar."""
    bars = load_store_bars(spark, base)
    return S.indicator_table(bars)


def bar_signals(spark: SparkSession, base: str) -> DataFrame:
    """BUY / SELL / HOLD label per bar."""
    return load_signals(spark, base).select(*K, "ts", "signal")


def latest_signal(spark: SparkSession, base: str) -> DataFrame:
    """Label, time, close and ATR14 of each series' latest bar."""
    return S.latest_signal(load_signals(spark, base))


def signal_report(spark: SparkSession, base: str) -> DataFrame:
    """Per series: bar count, latest label, close, ATR14, stop and a BUY quantity."""
    return S.signal_report(load_signals(spark, base))


def buy_orders(spark: SparkSession, base: str) -> DataFrame:
    """Sized orders for series whose latest bar is a BUY."""
    return S.buy_orders(S.signal_report(load_signals(spark, base)))


def watchlist_status(spark: SparkSession, base: str) -> DataFrame:
    """Latest label, or NO_DATA, per watchlist request."""
    latest = S.latest_signal(load_signals(spark, base))
    return S.watchlist_status(read_table(spark, base, "watchlist"), latest)


def watchlist_orders(spark: SparkSession, base: str) -> DataFrame:
    """The daily watchlist run with sized BUY orders."""
    report = S.signal_report(load_signals(spark, base))
    return S.watchlist_orders(read_table(spark, base, "watchlist"), report)


def watchlist_bars(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars of every series on the watchlist."""
    bars = load_store_bars(spark, base)
    return B.watchlist_bars(bars, read_table(spark, base, "watchlist")).select(
        *K, "ts", "open", "high", "low", "close", "volume", "amount")


def recent_bars(spark: SparkSession, base: str) -> DataFrame:
    """Newest 120 bars per requested page, per watchlist request."""
    bars = load_store_bars(spark, base)
    return B.recent_bars(bars, read_table(spark, base, "watchlist"))


def resample_bars(spark: SparkSession, base: str) -> DataFrame:
    """1- and 5-minute stored bars rolled up into 15, 30 and 60 minutes."""
    return B.resample_bars(load_store_bars(spark, base))


def signal_changes(spark: SparkSession, base: str) -> DataFrame:
    """Bars whose label differs from the previous bar's."""
    bars = load_store_bars(spark, base)
    return S.signal_changes(S.signal_table(bars))


def signal_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Maximal runs of equal labels per series."""
    bars = load_store_bars(spark, base)
    return S.signal_streaks(S.signal_table(bars))


def signal_breadth(spark: SparkSession, base: str) -> DataFrame:
    """BUY / SELL / HOLD counts per exchange, interval and bar time."""
    return S.signal_breadth(load_signals(spark, base))


def top_momentum(spark: SparkSession, base: str) -> DataFrame:
    """Ten strongest latest momentums per exchange and interval."""
    latest = S.latest_per_series(I.with_momentum(load_store_bars(spark, base), 10), ["mom10"])
    return S.top_momentum(latest)


def volatility_rank(spark: SparkSession, base: str) -> DataFrame:
    """Latest ATR as percent of price and its percentile rank."""
    latest = S.latest_per_series(I.with_atr(load_store_bars(spark, base), 14), ["close", "atr14"])
    return S.volatility_rank(latest)


def timeframe_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Whether the latest 15- and 30-minute labels of a symbol agree."""
    return S.timeframe_agreement(S.latest_signal(load_signals(spark, base)))


def ema_span_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Label counts per series over a grid of fast / slow EMA spans."""
    bars = load_store_bars(spark, base)
    return S.span_sweep(bars)



def series_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Per stored series: bars, time range, missing closes and latest load."""
    return Q.series_freshness(load_store_bars(spark, base))


def session_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per series and trading day: bars present against the 09:30-16:00 session grid."""
    return Q.session_coverage(load_store_bars(spark, base))


def conflicting_bar_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Stored keys loaded more than once, and whether the revisions differ."""
    return Q.conflicting_bar_revisions(read_table(spark, base, "bar_history"))


def bar_sanity_checks(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Raw stored bars breaking a price or volume rule, written to a quarantine table."""
    out_dir = out_dir or job_dir(spark, "bar_quarantine", base)
    sinks.write_table(Q.bar_sanity_checks(read_table(spark, base, "bar_history")), out_dir)
    return spark.read.parquet(out_dir).select("row_id", "reasons")


SERIES_SCHEMA = T.StructType([BAR[k] for k in K])


def write_signal_files(signals: DataFrame, path: str) -> None:
    """Every bar with indicators, stop and label as one CSV folder per series."""
    sinks.write_series_csv(signal_file_rows(signals), path, K, "ts", [n for n, _ in SIGNAL_FILE_COLUMNS], clustered=True)


def read_signal_files(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_series_csv(spark, path, SERIES_SCHEMA, SIGNAL_FILE_SCHEMA)


def export_signal_files(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write every stored bar with its indicators, stop and label per series, read back."""
    out_dir = out_dir or job_dir(spark, "signal_files", base)
    write_signal_files(load_signals(spark, base), out_dir)
    written = read_table(spark, base, "bar_history").select(*K).distinct()
    back = read_signal_files(spark, out_dir).join(written, K, "left_semi")
    return back.select(*K, *[n for n, _ in SIGNAL_FILE_COLUMNS])


def signal_report_with_files(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The flagship run: write the per-bar signal files, then the per-series report.

    The signal table is computed once and kept (memory and disk) while both
    outputs are written; the small report is stored and returned read back.
    """
    out_dir = out_dir or job_dir(spark, "signal_report", base)
    signals = load_signals(spark, base).persist()
    try:
        write_signal_files(signals, posixpath.join(out_dir, "signal_files"))
        sinks.write_table(S.signal_report(signals), posixpath.join(out_dir, "report"))
    finally:
        signals.unpersist()
    return spark.read.parquet(posixpath.join(out_dir, "report"))


def strategy_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Every trade the strategy would have made on the stored bars, with its profit."""
    return R.strategy_trades(S.with_position_size(load_signals(spark, base)))


def walk_forward_tuning(spark: SparkSession, base: str) -> DataFrame:
    """Per series and month, the EMA spans that past trades favour and what they then earned."""
    ensure_checkpoint_dir(spark)
    bars = load_store_bars(spark, base)
    # The trades are few and used twice; making them takes a pass through Python.
    return tuning.walk_forward(bars, tuning.pair_trades(bars).checkpoint())


def signal_cube(spark: SparkSession, base: str) -> DataFrame:
    """Bars per exchange, interval, day and label, with every subtotal."""
    return S.signal_cube(load_signals(spark, base))


def past_signal_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch run, the label its stored bars gave at its start and the one they give now."""
    return R.past_signals(read_table(spark, base, "fetch_runs"), read_table(spark, base, "bar_history"))


MERGED_STORE = T.StructType(list(BAR.fields) + [T.StructField("source", T.StringType(), True)])


def merge_bars(store_rows: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: one row per series and ts; keys in ``incoming`` take its values and
    source 'pages', other keys keep their stored row.

    Both sides go through one window over the series (incoming ranked first
    within a ts, then the latest stored load), so the merge costs the same
    single shuffle as reading the store.
    """
    stored = store_rows.select(
        *K, "ts", *PRICE_COLUMNS, "source",
        F.lit(1).alias("_side"),
        (F.col("loaded_at") if "loaded_at" in store_rows.columns else F.lit(None).cast("timestamp_ntz")).alias("_loaded"),
        (F.col("row_id") if "row_id" in store_rows.columns else F.lit(None).cast("long")).alias("_row"),
    )
    new = incoming.select(
        *K, "ts", *PRICE_COLUMNS, F.lit("pages").alias("source"), F.lit(0).alias("_side"),
        F.lit(None).cast("timestamp_ntz").alias("_loaded"), F.lit(None).cast("long").alias("_row"),
    )
    order = Window.partitionBy(*K).orderBy(
        F.col("ts"), F.col("_side"), F.col("_loaded").desc_nulls_last(), F.col("_row").desc_nulls_last())
    both = stored.unionByName(new).withColumn("_prev_ts", F.lag("ts").over(order))
    return both.where(F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("ts"))).select(
        *K, "ts", *[finite_or_null(c).alias(c) for c in PRICE_COLUMNS], "source")


def bar_store_upsert(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merge freshly ingested page bars into the stored bar table.

    Every merge starts from ``bar_history``, so it sees rows added since the last
    one, and rerunning with the same incoming bars changes nothing.  Each merge is written as a new version and
    readers switch to it only once it has committed.
    """
    out_dir = out_dir or job_dir(spark, "bar_store", base)
    merged = merge_bars(read_table(spark, base, "bar_history"), ingested_bars(spark, base))
    target = sinks.write_versioned(merged, out_dir)
    return spark.read.schema(MERGED_STORE).parquet(target)
