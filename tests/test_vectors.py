"""Hand-derived vectors for every formula and edge case, on small bars built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barlytics.functions.numeric import parse_decimal
from barlytics.functions.rules import position_size, signal_label
from barlytics.functions.timefmt import format_compact_time, minutes, parse_compact_time
from barlytics.operators import indicators as I
from barlytics.operators.bars import bucket_start, micros_between
from barlytics.operators.quality import session_coverage
from barlytics.operators.smoothing import with_emas

T0 = dt.datetime(2025, 1, 6, 9, 30)


def bars(spark, closes, highs=None, lows=None, symbol="AAA"):
    rows = []
    for i, c in enumerate(closes):
        h = highs[i] if highs else c
        lo = lows[i] if lows else c
        rows.append(("X", symbol, 15, T0 + dt.timedelta(minutes=15 * i), c, h, lo, c, 1.0, 1.0))
    schema = ("exchange string, symbol string, interval_min int, ts timestamp_ntz, open double, high double, "
              "low double, close double, volume double, amount double")
    return spark.createDataFrame(rows, schema)


def column(df, name):
    return [r[name] for r in df.orderBy("symbol", "ts").select("symbol", "ts", name).collect()]


def approx(actual, expected, tol=1e-9):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        if e is None:
            assert a is None, (actual, expected)
        elif math.isinf(e):
            assert a == e, (actual, expected)
        else:
            assert a is not None and abs(a - e) <= tol * max(1.0, abs(e)), (actual, expected)


def test_ema_span3(spark):
    approx(column(with_emas(bars(spark, [10.0, 20.0, 30.0, 40.0]), {"e": 3}, macd=None), "e"),
           [10, 15, 22.5, 31.25])


def test_ema_with_gaps(spark):
    approx(column(with_emas(bars(spark, [None, 10.0, None, 20.0, 30.0]), {"e": 4}, macd=None), "e"),
           [None, 10, 10, 15.2631578947, 21.1578947368])


def test_ema_flat_series_stays_exact(spark):
    out = column(with_emas(bars(spark, [123.45] * 60), {"e10": 10, "e20": 20}, macd=None), "e10")
    assert all(v == 123.45 for v in out)


def test_ema_carries_state_across_small_batches(spark):
    """Arrow batches of 3 rows split series; the carried state gives the same means."""
    closes = [float(x) for x in range(1, 40)] + [None, None, 7.0]
    df = bars(spark, closes).unionByName(bars(spark, list(reversed(closes)), symbol="BBB")).repartition(1)
    big = with_emas(df, {"e": 10}, macd=(3, 7, 3)).orderBy("symbol", "ts").collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        small = with_emas(df, {"e": 10}, macd=(3, 7, 3)).orderBy("symbol", "ts").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [(r.e, r.macd, r.macd_signal) for r in big] == [(r.e, r.macd, r.macd_signal) for r in small]


def test_rsi_period3(spark):
    df = bars(spark, [10.0, 11.0, 13.0, 12.0, 12.0, 12.0, 12.0]).withColumn("r", I.rsi_column("close", 3))
    approx(column(df, "r"), [None, None, 100, 75, 66.6666666667, 0, None])


def test_rsi_with_gap(spark):
    df = bars(spark, [10.0, 11.0, None, 9.0, 8.0]).withColumn("r", I.rsi_column("close", 3))
    approx(column(df, "r"), [None, None, 100, 100, 0])


def test_momentum_zero_base(spark):
    df = bars(spark, [10.0, 0.0, 15.0, 5.0, 0.0, 0.0, 0.0]).withColumn("m", I.momentum_column("close", 2))
    approx(column(df, "m"), [None, None, 50, math.inf, -100, -100, None])


def test_bollinger_blanks_on_missing(spark):
    df = I.with_bollinger(bars(spark, [1.0, 2.0, 3.0, None, 5.0, 5.0, 5.0]), 3, 2.0)
    approx(column(df, "bb_mid"), [None, None, 2, None, None, None, 5])
    approx(column(df, "bb_upper"), [None, None, 4, None, None, None, 5])
    approx(column(df, "bb_lower"), [None, None, 0, None, None, None, 5])


def test_macd_3_7_3(spark):
    df = with_emas(bars(spark, [10.0, 20.0, 30.0]), {}, macd=(3, 7, 3))
    approx(column(df, "macd"), [0, 2.5, 5.625])
    approx(column(df, "macd_signal"), [0, 1.25, 3.4375])
    approx(column(df, "macd_hist"), [0, 1.25, 2.1875])


def test_true_range_atr_and_stop(spark):
    df = bars(spark, [10.0, 14.0, 9.0, 8.0, 8.0], highs=[11.0, 15.0, 12.0, None, None],
              lows=[9.0, 13.0, 8.0, 7.0, None])
    df = df.withColumn("tr", I.true_range_column()).withColumn("atr", I.rolling_mean("tr", 2))
    df = df.withColumn("stop", F.col("close") - F.lit(2.0) * F.col("atr"))
    approx(column(df, "tr"), [2, 5, 6, 2, None])
    approx(column(df, "atr"), [None, 3.5, 5.5, 4, None])
    approx(column(df, "stop"), [None, 7, -2, 0, None])


@pytest.mark.parametrize("capital, price, atr, qty", [
    (10_000_000, 100.0, 2.5, 20_000),
    (10_000_000, 100.0, 1.5, 33_333),
    (10_000_000, 10.0, 5.0, 1),
    (100, 100.0, 2.5, 1),
    (10_000_000, 0.2, 0.05, 999_999),
    (10_000_000, 100.0, -1.0, 1),
    (10_000_000, 100.0, 0.0, None),
    (10_000_000, 100.0, None, None),
])
def test_position_size(spark, capital, price, atr, qty):
    df = spark.createDataFrame([(price, atr)], "close double, atr14 double")
    assert df.select(position_size("close", "atr14", capital=capital).alias("q")).first().q == qty


@pytest.mark.parametrize("row, label", [
    ((2, 1, 60, 1, 0, 5), "BUY"),
    ((2, 1, 60, 1, 0, math.inf), "BUY"),
    ((1, 2, 60, 1, 0, 5), "SELL"),
    ((2, 1, 71, 1, 0, 5), "SELL"),
    ((2, 1, 60, 0, 1, 5), "SELL"),
    ((2, 1, 60, 1, 0, -5), "SELL"),
    ((1, 2, None, 1, 0, None), "SELL"),
    ((2, 1, 70, 1, 0, 5), "HOLD"),
    ((2, 1, 60, 1, 0, 0), "HOLD"),
    ((2, 1, None, 1, 0, 5), "HOLD"),
])
def test_signal_rule(spark, row, label):
    schema = "ema10 double, ema20 double, rsi14 double, macd double, macd_signal double, mom10 double"
    df = spark.createDataFrame([tuple(None if v is None else float(v) for v in row)], schema)
    assert df.select(signal_label().alias("s")).first().s == label


def test_whole_series_labels(spark):
    from barlytics.operators.signals import signal_table
    rising = column(signal_table(bars(spark, [float(x) for x in range(1, 61)])), "signal")
    assert rising[:13] == ["HOLD"] * 13 and set(rising[13:]) == {"SELL"}
    falling = column(signal_table(bars(spark, [float(x) for x in range(60, 0, -1)])), "signal")
    assert falling[0] == "HOLD" and set(falling[1:]) == {"SELL"}
    flat = column(signal_table(bars(spark, [5.0] * 60)), "signal")
    assert set(flat) == {"HOLD"}


def test_number_text(spark):
    texts = ["12", "-0.5", "1.", ".5", "3e-2", "", "abc", "1,000.5", "NaN", "inf", "-", "1d", None, "1e400"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_decimal("t").alias("v")).collect()]
    assert got == [12.0, -0.5, 1.0, 0.5, 0.03, None, None, None, None, None, None, None, None, None]


def test_compact_times_and_cursor(spark):
    df = spark.createDataFrame([("20240103", "000000", 15), ("20250230", "093000", 15), ("2025011", "093000", 5),
                                (None, "093000", 5)], "d string, t string, n int")
    out = df.select(parse_compact_time("d", "t").alias("ts"),
                    format_compact_time(parse_compact_time("d", "t") - minutes(F.col("n"))).alias("cursor")).collect()
    assert out[0].ts == dt.datetime(2024, 1, 3) and out[0].cursor == "20240102234500"
    assert [r.ts for r in out[1:]] == [None, None, None]


def test_session_coverage_counts_grid_and_whole_missing_days(spark):
    def at(day, hh, mm, ss=0):
        return dt.datetime(2025, 1, day, hh, mm, ss)

    # 60-minute bars: the 09:30-16:00 session holds 7 starts (09:30 ... 15:30).
    rows = [
        ("X", "AAA", 60, at(6, 9, 30)), ("X", "AAA", 60, at(6, 10, 30)),
        ("X", "AAA", 60, at(6, 11, 0)),    # inside the session, off the grid
        ("X", "AAA", 60, at(6, 16, 0)),    # the close is outside
        ("X", "AAA", 60, at(8, 15, 30)),
        ("X", "BBB", 60, at(7, 9, 30)),    # gives X a trading day on the 7th
        ("Y", "CCC", 15, at(6, 9, 30, 1)), # one second past the grid
    ]
    df = spark.createDataFrame(rows, "exchange string, symbol string, interval_min int, ts timestamp_ntz")
    got = {(r.symbol, r.trade_date.day): r for r in session_coverage(df).collect()}
    assert sorted(got) == [("AAA", 6), ("AAA", 7), ("AAA", 8), ("BBB", 7), ("CCC", 6)]
    a6 = got[("AAA", 6)]
    assert (a6.n_bars, a6.on_grid, a6.off_grid, a6.outside_session, a6.expected_bars, a6.missing_bars) == (
        4, 2, 1, 1, 7, 5)
    assert (a6.first_ts, a6.last_ts) == (at(6, 9, 30), at(6, 16, 0))
    a7 = got[("AAA", 7)]
    assert (a7.n_bars, a7.missing_bars, a7.first_ts) == (0, 7, None)
    c6 = got[("CCC", 6)]
    assert (c6.on_grid, c6.off_grid, c6.expected_bars, c6.missing_bars) == (0, 1, 26, 26)


def test_buckets_and_gaps_ignore_the_session_zone(spark):
    """02:45 does not exist in New York on that day, yet zone-less bar times may hold it."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2025-03-09 01:45:00' a, timestamp_ntz'2025-03-09 02:50:10.5' b")
        row = df.select(bucket_start("b", 15).alias("bucket"), micros_between("a", "b").alias("gap")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.bucket == dt.datetime(2025, 3, 9, 2, 45) and row.gap == 3_910_500_000
