"""Technical indicators computed with Spark's native window functions.

All windows count a series' bars in time order (``rowsBetween``), never time
ranges, and a rolling result is NULL until its frame holds the full number
of non-missing values, as a rolling mean with a minimum of ``n`` periods
would give.  Every window shares one specification, so Spark evaluates all
of them over a single shuffle and sort of the bars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from barlytics import SERIES_KEYS
from barlytics.operators.bars import series_window, trailing

_INF = float("inf")


def rolling_mean(col: str, n: int, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> Column:
    """Mean of ``col`` over this bar and the ``n - 1`` before; NULL unless all ``n`` are present."""
    w = trailing(n, keys, ts)
    return F.when(F.count(col).over(w) == n, F.avg(col).over(w))


def rolling_std(col: str, n: int, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> Column:
    """Sample standard deviation (divisor ``n - 1``) over ``n`` bars; NULL unless all are present."""
    w = trailing(n, keys, ts)
    return F.when(F.count(col).over(w) == n, F.stddev_samp(col).over(w))


def previous(col: str, n: int = 1, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> Column:
    """The value ``n`` bars back in the series."""
    return F.lag(col, n).over(series_window(keys, ts))


def rsi_column(col: str = "close", n: int = 14, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> Column:
    """Relative strength index from simple means of gains and losses.

    A missing change (first bar, or a missing close on either side) counts
    as zero gain and zero loss, so the first value appears at bar ``n``.
    All losses zero gives 100 (or NULL when gains are zero too); the
    division is branched explicitly because ANSI division by zero raises.
    """
    w = trailing(n, keys, ts)
    d = F.coalesce(F.col(col) - previous(col, 1, keys, ts), F.lit(0.0))
    gain = F.when(d > 0, d).otherwise(F.lit(0.0))
    loss = F.when(d < 0, -d).otherwise(F.lit(0.0))
    g = F.avg(gain).over(w)
    lo = F.avg(loss).over(w)
    full = F.count(F.lit(1)).over(w) == n
    value = (
        F.when(lo == 0, F.when(g > 0, F.lit(100.0)))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.try_divide(g, lo)))
    )
    return F.when(full, value)


def momentum_column(col: str = "close", n: int = 10, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> Column:
    """Percent change over ``n`` bars; a zero base gives +-infinity, or NULL when the value is zero too."""
    p = previous(col, n, keys, ts)
    x = F.col(col)
    return (
        F.when(p == 0, F.when(x > 0, F.lit(_INF)).when(x < 0, F.lit(-_INF)))
        .otherwise(F.try_divide(x - p, p) * F.lit(100.0))
    )


def true_range_column(high: str = "high", low: str = "low", close: str = "close",
                      keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> Column:
    """Largest non-missing of high - low, |high - previous close|, |low - previous close|."""
    pc = previous(close, 1, keys, ts)
    h, lo = F.col(high), F.col(low)
    return F.greatest(h - lo, F.abs(h - pc), F.abs(lo - pc))


def with_rsi(df: DataFrame, n: int = 14, col: str = "close", out: str | None = None,
             keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return df.withColumn(out or f"rsi{n}", rsi_column(col, n, keys))


def with_momentum(df: DataFrame, n: int = 10, col: str = "close", out: str | None = None,
                  keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return df.withColumn(out or f"mom{n}", momentum_column(col, n, keys))


def with_sma(df: DataFrame, n: int = 20, col: str = "close", out: str | None = None,
             keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return df.withColumn(out or f"sma{n}", rolling_mean(col, n, keys))


def with_std(df: DataFrame, n: int = 20, col: str = "close", out: str | None = None,
             keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return df.withColumn(out or f"std{n}", rolling_std(col, n, keys))


def with_bollinger(df: DataFrame, n: int = 20, k: float = 2.0, col: str = "close",
                   keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``bb_mid`` (n-bar mean), ``bb_upper`` / ``bb_lower`` (mean +- k sample deviations)."""
    return (
        df.withColumn("bb_mid", rolling_mean(col, n, keys))
        .withColumn("_bb_std", rolling_std(col, n, keys))
        .withColumn("bb_upper", F.col("bb_mid") + F.lit(k) * F.col("_bb_std"))
        .withColumn("bb_lower", F.col("bb_mid") - F.lit(k) * F.col("_bb_std"))
        .drop("_bb_std")
    )


def with_true_range(df: DataFrame, out: str = "tr", keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    return df.withColumn(out, true_range_column(keys=keys))


def with_atr(df: DataFrame, n: int = 14, out: str | None = None,
             keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``atr{n}``: the n-bar simple mean of the true range (not Wilder smoothing)."""
    return (
        df.withColumn("_tr", true_range_column(keys=keys))
        .withColumn(out or f"atr{n}", rolling_mean("_tr", n, keys))
        .drop("_tr")
    )


def with_window_indicators(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """RSI14, MOM10, Bollinger (20, 2) and ATR14: the standard set's window part."""
    df = with_rsi(df, 14, keys=keys)
    df = with_momentum(df, 10, keys=keys)
    df = with_bollinger(df, 20, 2.0, keys=keys)
    return with_atr(df, 14, keys=keys)
