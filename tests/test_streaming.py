"""Streaming jobs: final results against reference SQL, multi-batch arrival and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barlytics.operators.bars import series_window
from barlytics.operators.signals import signal_table, with_position_size
from barlytics.operators.ticks import first_copies, is_late, minute_bars
from barlytics.plans import page_reference_sql as PR
from barlytics.plans import reference_sql as R
from barlytics.plans import stream_jobs as J
from barlytics.plans import tick_reference_sql as TR
from barlytics.schemas import TICKS
from barlytics.sources.tables import read_table
from barlytics.streaming import alerts as AL
from barlytics.streaming import store as ST
from barlytics.streaming import ticks as TS
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

BAR_KEY = ["exchange", "symbol", "interval_min", "ts"]


@pytest.mark.parametrize("name, job, sql, key", [
    ("stream_ticks_to_bars", J.stream_ticks_to_bars, TR.STREAM_TICKS_TO_BARS, BAR_KEY),
    ("stream_late_ticks", J.stream_late_ticks, TR.STREAM_LATE_TICKS, ["seq"]),
    ("stream_latest_signals", J.stream_latest_signals, R.LATEST_SIGNAL, ["exchange", "symbol", "interval_min"]),
    ("stream_page_ingest", J.stream_page_ingest, PR.INGEST_QUOTE_PAGES, BAR_KEY),
])
def test_stream_final_result(spark, duck, name, job, sql, key):
    base = data_dir("odd")
    duck_views(duck, base)
    expected = duck.execute(sql).df()
    actual = job(spark, base).toPandas()
    assert_same_rows(actual, expected, key=key)


def _split_by(src: str, column: str, parts: int) -> str:
    """Write the rows of ``src`` into ``parts`` files in ``column`` order, named in that order."""
    table = pq.read_table(src).sort_by(column)
    folder = tempfile.mkdtemp(prefix="feed-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def test_tick_stream_over_many_batches(spark, duck):
    """Ticks arriving in four batches, in received_at order, give the same bars and late trades."""
    base = data_dir("odd")
    duck_views(duck, base)
    feed = _split_by(os.path.join(base, "ticks.parquet"), "received_at", 4)
    out = tempfile.mkdtemp(prefix="tick-stream-")
    TS.run_first_copies(spark, feed, out, max_files_per_trigger=1)
    TS.run_minute_bars(spark, out)
    assert_same_rows(TS.current_minute_bars(spark, out).toPandas(),
                     duck.execute(TR.STREAM_TICKS_TO_BARS).df(), key=BAR_KEY)
    assert_same_rows(TS.late_trade_table(spark, out).toPandas(), duck.execute(TR.STREAM_LATE_TICKS).df(),
                     key=["seq"])


def test_page_stream_restart_applies_each_page_once(spark, duck):
    """Pages consumed in two runs (a stop in between), then a rerun, equal one batch ingest."""
    base = data_dir("odd")
    duck_views(duck, base)
    feed = _split_by(os.path.join(base, "quote_pages.parquet"), "fetched_at", 3)
    staged = tempfile.mkdtemp(prefix="pages-")
    files = sorted(os.listdir(feed))
    out = tempfile.mkdtemp(prefix="page-stream-")
    runs = read_table(spark, base, "fetch_runs")
    os.link(os.path.join(feed, files[0]), os.path.join(staged, files[0]))
    ST.run_page_ingest(spark, staged, runs, out, max_files_per_trigger=1)
    for f in files[1:]:
        os.link(os.path.join(feed, f), os.path.join(staged, f))
    first = ST.run_page_ingest(spark, staged, runs, out, max_files_per_trigger=1).toPandas()
    again = ST.run_page_ingest(spark, staged, runs, out, max_files_per_trigger=1).toPandas()
    expected = duck.execute(PR.INGEST_QUOTE_PAGES).df()
    assert_same_rows(first, expected, key=BAR_KEY)
    assert_same_rows(again, expected, key=BAR_KEY)


def test_label_stream_in_load_order(spark, duck):
    """Stored bars arriving in loaded_at order over several batches end at the batch latest labels."""
    base = data_dir("odd")
    duck_views(duck, base)
    feed = _split_by(os.path.join(base, "bar_history.parquet"), "loaded_at", 3)
    out = tempfile.mkdtemp(prefix="label-stream-")
    actual = ST.run_latest_signals(spark, feed, out, max_files_per_trigger=1).toPandas()
    assert_same_rows(actual, duck.execute(R.LATEST_SIGNAL).df(), key=["exchange", "symbol", "interval_min"])


def test_old_replay_adds_no_trade_after_a_restart(spark, tmp_path):
    """A copy received 30 days later, in a second run, changes neither trades nor late trades."""
    schema = TS.TICKS
    day = dt.datetime(2025, 1, 6, 10)
    trade = {"seq": 7, "exchange": "X", "symbol": "AAA", "ts": day, "price": 5.0, "volume": 1.0, "received_at": day}
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for days in (0, 30):
        row = trade | {"received_at": day + dt.timedelta(days=days)}
        spark.createDataFrame([tuple(row[f] for f in schema.fieldNames())], schema).write.mode("append").parquet(feed)
        TS.run_first_copies(spark, feed, out)
    assert spark.read.parquet(out + "/trades").count() == 1
    assert TS.late_trade_table(spark, out).count() == 0


def test_alerts_over_restarts_equal_one_pass_over_all_settled_bars(spark):
    """Ticks arrive in five files: two runs with a stop in between, and a run without news."""
    base = data_dir("odd")
    feed, staged = _split_by(os.path.join(base, "ticks.parquet"), "received_at", 5), tempfile.mkdtemp(prefix="alerts-")
    out, files = tempfile.mkdtemp(prefix="alerts-out-"), sorted(os.listdir(feed))
    for some in (files[:2], files[2:], []):
        for f in some:
            os.link(os.path.join(feed, f), os.path.join(staged, f))
        found = AL.run_buy_alerts(spark, staged, out, max_files_per_trigger=1).toPandas()
    ticks = read_table(spark, base, "ticks")
    last = ticks.agg(F.max("received_at")).first()[0] - dt.timedelta(minutes=25)
    on_time = first_copies(ticks).where(~is_late())
    bars = minute_bars(on_time, 15).where(F.col("ts") <= F.lit(str(last)).cast("timestamp_ntz"))
    labels = with_position_size(signal_table(bars)).withColumn("before", F.lag("signal", 1, "").over(series_window()))
    expected = labels.where("signal = 'BUY' and before != 'BUY'").select(*AL.ALERT.fieldNames()).toPandas()
    assert len(expected) > 20
    assert_same_rows(found, expected, key=["exchange", "symbol", "ts"])


def test_open_bars_come_from_later_trades_unless_a_bar_is_missing(spark, tmp_path):
    start = dt.datetime(2025, 3, 3, 10)
    trades = [(k, "X", "a", start + dt.timedelta(minutes=k), 1.0 + k, 5.0, start + dt.timedelta(minutes=k)) for k in range(3)]
    ticks = spark.createDataFrame(trades, TICKS)
    bars = minute_bars(ticks).select(*TS.BAR_ROW.fieldNames())
    for name, finished, joins in (("all", (0, 1), False), ("missing", (1,), True)):
        out = str(tmp_path / name)
        ticks.withColumn("event_time", F.lit(None).cast("timestamp")).write.parquet(f"{out}/trades/batch=0")
        bars.where((F.col("open") - 1).isin(*finished)).write.parquet(f"{out}/bars")
        current = TS.current_minute_bars(spark, out)
        assert sorted(current.collect()) == sorted(bars.collect())
        assert ("Join" in current._jdf.queryExecution().optimizedPlan().toString()) == joins
