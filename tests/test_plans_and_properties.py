"""Physical-plan shape and properties that must hold whatever the data layout."""

from __future__ import annotations

import datetime as dt
import math
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from barlytics.operators.bars import store_bars
from barlytics.operators.signals import INDICATOR_COLUMNS, indicator_table, signal_table
from barlytics.plans import store_jobs as J
from barlytics.sources.tables import read_table
from tests.conftest import data_dir

KEY = ["exchange", "symbol", "interval_min", "ts"]
T0 = dt.datetime(2025, 1, 6, 9, 30)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_plan_has_one_shuffle_before_python(spark):
    plan = _plan(J.indicator_table(spark, data_dir("sf0.01")))
    python_at = plan.index("MapInPandas")
    below = plan[python_at:]
    assert below.count("Exchange hashpartitioning") == 1
    assert "Exchange SinglePartition" not in plan
    assert "Window [" not in plan or "windowspecdefinition(ts" not in plan


def test_session_coverage_reads_and_shuffles_bars_once(spark):
    """Per-day counts, exchange calendar and series spans share one scan and one shuffle of the bars."""
    df = J.session_coverage(spark, data_dir("sf0.01"))
    df.collect()
    plan = _plan(df)
    final = plan[plan.index("== Final Plan =="):plan.index("== Initial Plan ==")]
    assert final.count("FileScan parquet") == 1
    assert final.count("ReusedExchange") == 2


def test_scan_pushes_columns_and_filters(spark):
    """A series filter reaches the Parquet scan through the store window; unused columns are not read."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        df = J.load_store_bars(spark, data_dir("sf0.01")).where(F.col("symbol") == "QZVX").select(*KEY, "close")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,QZVX)]" in plan
    assert "ReadSchema: struct<row_id:bigint,exchange:string,symbol:string,interval_min:int,ts:timestamp_ntz," \
           "close:double,loaded_at:timestamp_ntz>" in plan


def _rows(spark, series):
    rows = []
    for sym, closes in series.items():
        for i, c in enumerate(closes):
            h = None if c is None else c + 0.5
            lo = None if c is None else c - 0.5
            rows.append((i, "X", sym, 15, T0 + dt.timedelta(minutes=15 * i), c, h, lo, c, 1.0, 1.0, "ticks", T0))
    schema = ("row_id long, exchange string, symbol string, interval_min int, ts timestamp_ntz, open double, "
              "high double, low double, close double, volume double, amount double, source string, "
              "loaded_at timestamp_ntz")
    return rows, schema


def _table(spark, rows, schema, partitions):
    df = spark.createDataFrame(rows, schema).repartition(partitions)
    out = indicator_table(store_bars(df)).select(*KEY, *INDICATOR_COLUMNS).collect()
    return {tuple(r[k] for k in KEY): tuple(r[c] for c in INDICATOR_COLUMNS) for r in out}


prices = st.one_of(st.none(), st.floats(min_value=0.0, max_value=500.0).map(lambda x: round(x, 2)))
series_st = st.lists(prices, min_size=1, max_size=60)


@settings(max_examples=4, deadline=None)
@given(a=series_st, b=series_st, seed=st.integers(0, 10_000))
def test_layout_independence(spark, a, b, seed):
    rows, schema = _rows(spark, {"AAA": a, "BBB": b})
    random.Random(seed).shuffle(rows)
    one = _table(spark, rows, schema, 1)
    many = _table(spark, rows, schema, 7)
    assert one == many
    alone = _table(spark, [r for r in rows if r[2] == "AAA"], schema, 3)
    assert {k: v for k, v in one.items() if k[1] == "AAA"} == alone
    for vals in one.values():
        ema10, ema20, ema50, rsi, mom, mid, up, low, macd, sig, hist, atr = vals
        assert all(v is None or not math.isnan(v) for v in vals)
        assert rsi is None or 0.0 <= rsi <= 100.0
        if mid is not None:
            assert low <= mid <= up


@settings(max_examples=3, deadline=None)
@given(a=series_st, extra=st.lists(prices, min_size=1, max_size=10))
def test_appending_bars_keeps_earlier_rows(spark, a, extra):
    rows, schema = _rows(spark, {"AAA": a})
    longer, _ = _rows(spark, {"AAA": a + extra})
    before = _table(spark, rows, schema, 2)
    after = _table(spark, longer, schema, 2)
    assert {k: after[k] for k in before} == before


def test_signals_have_no_nan_at_scale(spark):
    base = data_dir("sf0.01")
    sig = signal_table(store_bars(read_table(spark, base, "bar_history")))
    nan_any = None
    for c in INDICATOR_COLUMNS:
        cond = F.isnan(c)
        nan_any = cond if nan_any is None else nan_any | cond
    assert sig.where(nan_any).count() == 0


def test_signal_files_hold_each_series_once_and_in_order(spark, tmp_path):
    """Also in a session whose zone has daylight saving; the report beside them counts the same bars."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        report = J.signal_report_with_files(spark, data_dir("sf0.001"), str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert report
    for r in report:
        folder = tmp_path / "signal_files" / f"exchange={r.exchange}" / f"symbol={r.symbol}" / f"interval_min={r.interval_min}"
        (file,) = folder.glob("*.csv")
        header, *lines = file.read_text("utf-8").splitlines()
        at = header.split(",").index("datetime")
        times = [line.split(",")[at] for line in lines]
        assert len(times) == r.n_bars and times == sorted(times) and times[-1] == str(r.ts)
