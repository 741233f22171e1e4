"""Columns of the exported bar files and signal files, in file order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from barlytics import SERIES_KEYS

BAR_FILE_COLUMNS = T.StructType([
    T.StructField(n, t, True) for n, t in (
        ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
        ("last", T.DoubleType()), ("evol", T.DoubleType()), ("eamt", T.DoubleType()),
        ("datetime", T.StringType()))
])

# Signal files: the export names, in file order, and where each comes from.
SIGNAL_FILE_COLUMNS = (
    ("open", "open"), ("high", "high"), ("low", "low"), ("close", "close"),
    ("evol", "volume"), ("eamt", "amount"), ("datetime", None),
    ("EMA10", "ema10"), ("EMA20", "ema20"), ("EMA50", "ema50"), ("RSI14", "rsi14"), ("MOM10", "mom10"),
    ("BB_MID", "bb_mid"), ("BB_UPPER", "bb_upper"), ("BB_LOWER", "bb_lower"),
    ("MACD", "macd"), ("MACD_SIGNAL", "macd_signal"), ("MACD_HIST", "macd_hist"),
    ("ATR", "atr14"), ("ATR14", "atr14"), ("trailing_stop", "trailing_stop"), ("signal", "signal"),
)
SIGNAL_FILE_SCHEMA = T.StructType([
    T.StructField(name, T.StringType() if name in ("datetime", "signal") else T.DoubleType(), True)
    for name, _ in SIGNAL_FILE_COLUMNS
])


def time_text() -> Column:
    """``ts`` to the second.  It has no zone, and unlike ``date_format`` a cast does not give it the session's."""
    return F.substring(F.col("ts").cast("string"), 1, 19)


def bar_file_rows(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Bars under their export names, plus the keys and ts."""
    return bars.select(
        *keys, "ts", "open", "high", "low", F.col("close").alias("last"), F.col("volume").alias("evol"),
        F.col("amount").alias("eamt"), time_text().alias("datetime"))


def signal_file_rows(signals: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Signal rows under their export names, plus the keys and ts."""
    cols = [
        (time_text() if src is None else F.col(src)).alias(name)
        for name, src in SIGNAL_FILE_COLUMNS
    ]
    return signals.select(*keys, "ts", *cols)
