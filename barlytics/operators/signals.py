"""Indicator table, bar labels, latest-bar summaries and label analytics.

The per-bar plan is: the store reduction (one shuffle on the series keys,
one sort by time), the native window indicators on that same order, then the
EMA scan in Python workers.  Everything downstream that groups by series
reuses that clustering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from barlytics import SERIES_KEYS
from barlytics.functions.rules import (
    BUY, HOLD, NO_DATA, SELL, CAPITAL, RISK_PER_TRADE, STOP_MULTIPLIER,
    position_size, signal_label, trailing_stop,
)
from barlytics.operators.bars import normalize_request, series_window
from barlytics.operators.indicators import with_window_indicators
from barlytics.operators.smoothing import STANDARD_MACD, STANDARD_SPANS, with_emas
from barlytics.schemas import PRICE_COLUMNS

INDICATOR_COLUMNS = (
    "ema10", "ema20", "ema50", "rsi14", "mom10", "bb_mid", "bb_upper", "bb_lower",
    "macd", "macd_signal", "macd_hist", "atr14",
)


def indicator_table(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The standard indicator set on every bar, each over the whole series.

    EMA 10/20/50, RSI14, MOM10, Bollinger (20, 2), MACD (12, 26, 9) and ATR14.
    Input bar columns pass through.  Window indicators come first so the EMA
    scan reuses their shuffle and sort.
    """
    cols = [*keys, "ts", *PRICE_COLUMNS]
    staged = with_window_indicators(bars.select(*cols), keys)
    out = with_emas(staged, STANDARD_SPANS, STANDARD_MACD, keys=keys)
    return out.select(*cols, *INDICATOR_COLUMNS)


def with_signals(indicators: DataFrame, multiplier: float = STOP_MULTIPLIER) -> DataFrame:
    """Add ``trailing_stop`` (close - multiplier * ATR14) and the BUY / SELL / HOLD ``signal``."""
    return indicators.withColumn("trailing_stop", trailing_stop("close", "atr14", multiplier)).withColumn(
        "signal", signal_label()
    )


def signal_table(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every bar with its indicators, stop and label."""
    return with_signals(indicator_table(bars, keys))


def with_position_size(df: DataFrame, capital: float = CAPITAL, risk: float = RISK_PER_TRADE,
                       out: str = "qty") -> DataFrame:
    """Per-bar share quantity sized so a two-ATR fall loses ``capital * risk``."""
    return df.withColumn(out, position_size("close", "atr14", capital, risk))


def latest_per_series(df: DataFrame, fields: Sequence[str], keys: Sequence[str] = SERIES_KEYS,
                      ts: str = "ts", count_as: str | None = None) -> DataFrame:
    """Per series, ``fields`` of the bar with the greatest ``ts`` (and optionally the bar count).

    An aggregation keyed by series: on input already clustered by series it
    runs without a shuffle, and otherwise it combines map-side first.
    """
    aggs = [F.max_by(F.struct(*[F.col(f) for f in fields]), F.col(ts)).alias("_last"), F.max(ts).alias(ts)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, *extra, ts, *[F.col("_last")[f].alias(f) for f in fields])


def latest_signal(signals: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Label, time, close and ATR14 of each series' latest bar."""
    return latest_per_series(signals, ["signal", "close", "atr14"], keys).select(
        *keys, "ts", "signal", "close", "atr14"
    )


def signal_report(signals: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                  capital: float = CAPITAL, risk: float = RISK_PER_TRADE) -> DataFrame:
    """Per series: bar count and the latest bar's label, close, ATR14, stop and, when BUY, a quantity."""
    last = latest_per_series(signals, ["signal", "close", "atr14", "trailing_stop"], keys, count_as="n_bars")
    qty = F.when(F.col("signal") == BUY, position_size("close", "atr14", capital, risk))
    return last.select(
        *keys, "n_bars", "ts", "signal", "close", "atr14", "trailing_stop", qty.alias("qty")
    )


def buy_orders(report: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Orders for series whose latest bar is a BUY.  Filtering the report, not the bars,
    so an earlier BUY never stands in for a later SELL."""
    return report.where(F.col("signal") == BUY).select(*keys, "ts", "close", "atr14", "qty")


def watchlist_status(watchlist: DataFrame, latest: DataFrame) -> DataFrame:
    """Per watchlist request: its series' latest label, or NO_DATA when the series has no bars."""
    req = normalize_request(watchlist)
    return req.join(latest, list(SERIES_KEYS), "left").select(
        "watch_id", *SERIES_KEYS,
        F.coalesce(F.col("signal"), F.lit(NO_DATA)).alias("signal"), "ts",
    )


def watchlist_orders(watchlist: DataFrame, report: DataFrame) -> DataFrame:
    """The daily watchlist run: label or NO_DATA per request, with a sized order on BUY."""
    req = normalize_request(watchlist)
    return req.join(report, list(SERIES_KEYS), "left").select(
        "watch_id", *SERIES_KEYS,
        F.coalesce(F.col("signal"), F.lit(NO_DATA)).alias("signal"),
        "ts", "close", "atr14", "qty",
    )


def _with_previous(signals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Labels with the previous bar's ``prev_ts`` and ``prev_signal``."""
    w = series_window(keys)
    return signals.select(*keys, "ts", "signal", F.lag("ts").over(w).alias("prev_ts"), F.lag("signal").over(w).alias("prev_signal"))


def signal_changes(signals: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every bar whose label differs from the previous bar's label."""
    return (
        _with_previous(signals, keys)
        .where(F.col("prev_signal").isNotNull() & (F.col("prev_signal") != F.col("signal")))
        .select(*keys, "ts", "prev_ts", "prev_signal", "signal")
    )


def signal_streaks(signals: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Maximal runs of consecutive bars with the same label.

    A running count of label changes numbers the runs, and one aggregate per
    (series, run), combined map-side, measures them.
    """
    flagged = _with_previous(signals, keys).withColumn(
        "_chg", F.when(F.col("prev_signal").eqNullSafe(F.col("signal")), 0).otherwise(1))
    upto = Window.unboundedPreceding, 0
    runs = flagged.withColumn("_run", F.sum("_chg").over(series_window(keys).rowsBetween(*upto)))
    return runs.groupBy(*keys, "_run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.first("signal").alias("signal"), F.count(F.lit(1)).alias("n_bars"),
    ).select(*keys, "start_ts", "end_ts", "signal", "n_bars")


def signal_breadth(signals: DataFrame) -> DataFrame:
    """Per exchange, interval and bar time: how many series are BUY, SELL and HOLD."""
    s = F.col("signal")
    return signals.groupBy("exchange", "interval_min", "ts").agg(
        F.count(F.when(s == BUY, 1)).alias("n_buy"),
        F.count(F.when(s == SELL, 1)).alias("n_sell"),
        F.count(F.when(s == HOLD, 1)).alias("n_hold"),
    )


def signal_cube(signals: DataFrame) -> DataFrame:
    """Bars per exchange, interval, day and label, with every subtotal.

    A dimension that a row sums over is NULL and named in ``summed_over``. Bars are counted
    before the subtotals are formed, so only counts are multiplied.
    """
    sides = ["exchange", "interval_min", "day", "signal"]
    counts = signals.groupBy("exchange", "interval_min", F.to_date("ts").alias("day"), "signal").agg(F.count("*").alias("n"))
    names = F.array_compact(F.array(*[F.when(F.grouping(c) == 1, c) for c in sides]))
    return counts.cube(*sides).agg(F.array_join(names, ",").alias("summed_over"), F.sum("n").alias("n_bars")).select(
        *sides, "summed_over", "n_bars")


def label_counts(df: DataFrame, label: str, keys: Sequence[str]) -> DataFrame:
    """Per group, how many rows carry each label."""
    s = F.col(label)
    return df.groupBy(*keys).agg(
        F.count(F.when(s == BUY, 1)).alias("n_buy"),
        F.count(F.when(s == SELL, 1)).alias("n_sell"),
        F.count(F.when(s == HOLD, 1)).alias("n_hold"),
    )


def top_momentum(latest: DataFrame, k: int = 10) -> DataFrame:
    """Per exchange and interval, the ``k`` series with the strongest latest momentum.

    ``latest`` holds one row per series (bounded by the number of series);
    the top-k limit is the feature.  +infinity ranks highest, ties by symbol.
    """
    w = Window.partitionBy("exchange", "interval_min").orderBy(F.col("mom10").desc(), F.col("symbol"))
    return (
        latest.where(F.col("mom10").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("exchange", "interval_min", "rank", "symbol", "ts", "mom10")
    )


def volatility_rank(latest: DataFrame) -> DataFrame:
    """ATR as percent of price on each series' latest bar, and its percentile rank
    within (exchange, interval) among series that have one."""
    atr_pct = F.when((F.col("close") != 0), F.try_divide(F.lit(100.0) * F.col("atr14"), F.col("close")))
    base = latest.withColumn("atr_pct", atr_pct)
    w = Window.partitionBy("exchange", "interval_min", F.col("atr_pct").isNull()).orderBy("atr_pct")
    n = F.count(F.lit(1)).over(Window.partitionBy("exchange", "interval_min", F.col("atr_pct").isNull()))
    pct = F.when(F.col("atr_pct").isNull(), F.lit(None).cast("double")).when(
        n == 1, F.lit(0.0)
    ).otherwise((F.rank().over(w) - 1) / (n - 1))
    return base.select(*SERIES_KEYS, "ts", "atr_pct", pct.alias("pct_rank"))


def timeframe_agreement(latest: DataFrame, fast: int = 15, slow: int = 30) -> DataFrame:
    """Per symbol held at both intervals, whether the latest labels agree."""
    a = latest.where(F.col("interval_min") == fast).select(
        "exchange", "symbol", F.col("signal").alias("sig15"), F.col("ts").alias("ts15"))
    b = latest.where(F.col("interval_min") == slow).select(
        "exchange", "symbol", F.col("signal").alias("sig30"), F.col("ts").alias("ts30"))
    return a.join(b, ["exchange", "symbol"], "inner").select(
        "exchange", "symbol", "sig15", "ts15", "sig30", "ts30",
        (F.col("sig15") == F.col("sig30")).alias("agree"),
    )


FAST_SPANS, SLOW_SPANS = (5, 10, 20), (20, 50, 100)


def span_pairs(fast_spans: Sequence[int], slow_spans: Sequence[int]) -> list[tuple[int, int]]:
    return [(f, s) for f in fast_spans for s in slow_spans if f < s]


def span_labels(bars: DataFrame, fast_spans: Sequence[int], slow_spans: Sequence[int], keep: Sequence[str] = (),
                keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The ``label`` of every bar when the EMA pair of the rule is swapped for each ``fast``, ``slow`` pair.

    All spans come out of one EMA scan; the grid is unpivoted into rows. ``keep`` names
    further columns of the bars or their indicators.
    """
    spans = sorted(set(fast_spans) | set(slow_spans))
    staged = with_window_indicators(bars.select(*keys, "ts", *PRICE_COLUMNS), keys)
    emas = with_emas(staged, {f"_e{s}": s for s in spans}, STANDARD_MACD, keys=keys)
    grid = F.explode(F.array(*[
        F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"),
                 signal_label(f"_e{f}", f"_e{s}").alias("label"))
        for f, s in span_pairs(fast_spans, slow_spans)
    ])).alias("_g")
    return emas.select(*keys, *keep, grid).select(*keys, *keep, "_g.fast", "_g.slow", "_g.label")


def span_sweep(bars: DataFrame, fast_spans: Sequence[int] = FAST_SPANS,
               slow_spans: Sequence[int] = SLOW_SPANS, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Label counts per series under each pair of spans, in one aggregate combined map-side."""
    return label_counts(span_labels(bars, fast_spans, slow_spans, keys=keys), "label", [*keys, "fast", "slow"])
