"""Backtest, past advice and fetch plan against plain Python over the same rows."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from barlytics.operators import review
from barlytics.operators.signals import signal_report, signal_table
from barlytics.operators.bars import latest_revision
from barlytics.plans import fetch_plan, page_jobs, store_jobs
from barlytics.sources.tables import read_table
from tests.conftest import data_dir

SIGNALS = "exchange string, symbol string, interval_min int, ts timestamp_ntz, close double, trailing_stop double, signal string, qty long"


def plain_trades(rows):
    """One pass over the bars of a series at a time."""
    found, held, before = [], None, None
    for r in sorted(rows, key=lambda r: (r.symbol, r.ts)):
        if before is not None and before.symbol != r.symbol:
            if held:
                found.append((held.symbol, held.ts, None, "OPEN"))
            held, before = None, None
        if r.close is not None:
            stop = before.trailing_stop if before else None
            if held is None:
                held = r if r.signal == "BUY" and r.qty is not None else None
            elif r.signal == "SELL" or (stop is not None and r.close <= stop):
                found.append((held.symbol, held.ts, r.ts, "SELL" if r.signal == "SELL" else "STOP"))
                held = None
        before = r
    return sorted(found + ([(held.symbol, held.ts, None, "OPEN")] if held else []))


def test_trades_match_a_plain_loop(spark):
    pick, start = random.Random(5), datetime(2025, 1, 6, 9, 30)
    rows = [("X", f"S{s}", 15, start + timedelta(minutes=15 * i), pick.choice([None, 1.0, 2.0, 3.0, 4.0]), pick.choice([None, 1.5, 3.0]),
             pick.choice(["BUY", "BUY", "HOLD", "SELL"]), pick.choice([None, 10, 20])) for s in range(40) for i in range(60)]
    signals = spark.createDataFrame(rows, SIGNALS)
    trades = review.strategy_trades(signals).collect()
    assert sorted((t.symbol, t.entry_ts, t.exit_ts, t.reason) for t in trades) == plain_trades(signals.collect())
    assert {t.reason for t in trades} == {"SELL", "STOP", "OPEN"}
    assert all(t.profit == (None if t.exit_ts is None else t.qty * (t.exit_price - t.entry_price)) for t in trades)
    assert review.strategy_trades(signals.limit(0)).isEmpty()


def test_past_advice_equals_a_report_over_the_rows_of_that_time(spark):
    base = data_dir("sf0.01")
    history, runs = (read_table(spark, base, t) for t in ("bar_history", "fetch_runs"))
    audit = store_jobs.past_signal_audit(spark, base).toPandas().set_index("run_id")
    assert len(audit) == runs.count() and set(audit.loc[audit.n_bars == 0, "signal"]) <= {"NO_DATA"}
    known = audit[audit.n_bars > 0].head(2).index
    for run in runs.where(runs.run_id.isin([int(i) for i in known])).collect():
        rows = history.where((history.exchange == run.exchange) & (history.symbol == run.symbol) & (history.interval_min == run.interval_min)
                             & (history.ts <= run.started_at) & (history.loaded_at <= run.started_at))
        bars = latest_revision(rows).orderBy("ts", ascending=False).limit(120 * max(run.pages_requested, 1))
        want, got = signal_report(signal_table(bars)).first(), audit.loc[run.run_id]
        assert (got.n_bars, got.ts, got.signal) == (want.n_bars, want.ts, want.signal)
        assert want.close is None and pd.isna(got.close) or got.close == want.close


def answer(page):
    """Records, next flag and cursor of a page; no records where its body is unusable."""
    try:
        body = json.loads(page.body or "")
        records, go_on = body.get("output2"), (body.get("output1") or {}).get("next")
        if page.status != 200 or not isinstance(records, list):
            return None, None, None
        last = records and datetime.strptime(records[-1]["xymd"] + records[-1]["xhms"], "%Y%m%d%H%M%S")
    except (ValueError, TypeError, KeyError):
        return None, None, None
    return len(records), go_on, last and (last - timedelta(minutes=page.interval_min)).strftime("%Y%m%d%H%M%S")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fetch_plan_matches_a_plain_walk(spark, scale):
    base = data_dir(scale)
    usable = {r.page_id for r in page_jobs.usable_pages(spark, base).collect()}
    pages, ends = {}, set()
    for archived, table in enumerate(("quote_pages", "archive_pages")):
        for p in read_table(spark, base, table).collect():
            records, go_on, cursor = answer(p)
            key = (p.exchange, p.symbol, p.interval_min, p.keyb)
            if records == 0:
                ends.add(key)
            if records and (archived or p.page_id in usable):
                pages[key] = max(pages.get(key, ()), (p.fetched_at, archived, p[0], cursor, go_on))
    found = {r.watch_id: tuple(r)[4:] for r in fetch_plan.fetch_plan(spark, base).collect()}
    want = {}
    for w in read_table(spark, base, "watchlist").collect():
        series, wanted = (w.exchange.strip().upper(), w.symbol.strip().upper(), w.interval_min), max(w.pages, 1)
        seen, cursor, go_on = [], "", ""
        while len(seen) < wanted and cursor not in seen and (*series, cursor) in pages:
            seen.append(cursor)
            *_, cursor, go_on = pages[(*series, cursor)]
        left = 0 if (*series, cursor) in ends else wanted - len(seen)
        want[w.watch_id] = (len(seen), left, *((cursor, go_on) if left and cursor is not None else (None, None)))
    assert found == want
