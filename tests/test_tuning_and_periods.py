"""Spans chosen from past trades, subtotals, merged sketches and bursts, against plain loops over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlytics.operators import periods, tuning
from barlytics.operators.ticks import first_copies
from barlytics.plans import market_jobs, store_jobs
from barlytics.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def by_symbol(spark):
    rows = defaultdict(list)
    for r in first_copies(read_table(spark, data_dir("odd"), "ticks")).collect():
        rows[r.exchange, r.symbol].append(r)
    return rows


def test_spans_follow_from_past_trades_only(spark):
    base = data_dir("odd")
    bars = store_jobs.load_store_bars(spark, base)
    trades = defaultdict(list)
    for t in tuning.pair_trades(bars).collect():
        trades[t.exchange, t.symbol, t.interval_min, t.fast, t.slow].append(t)
    standard = {tuple(r) for r in store_jobs.strategy_backtest(spark, base).collect()}
    assert standard == {(*t[:3], *t[5:]) for k, found in trades.items() if k[3:] == (10, 20) for t in found}
    expected = {}
    months = bars.select("exchange", "symbol", "interval_min", F.to_date(F.date_trunc("month", "ts"))).distinct().collect()
    pairs = [(f, s) for f, s in product((5, 10, 20), (20, 50, 100)) if f < s]
    of_month = lambda t, month: (t.year, t.month) == (month.year, month.month)
    for *series, month in months:
        past = {p: sum(t.profit for t in trades[(*series, *p)] if t.exit_ts and t.exit_ts.date() < month) for p in pairs}
        ties = [p for p in pairs if past[p] >= max(past.values()) - 0.01]
        chosen = (10, 20) if (10, 20) in ties else min(ties)
        own = {p: [t.profit or 0 for t in trades[(*series, *p)] if of_month(t.entry_ts, month)] for p in (chosen, (10, 20))}
        expected[(*series, month)] = (*chosen, len(own[chosen]), sum(own[chosen]), sum(own[10, 20]))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in store_jobs.walk_forward_tuning(spark, base).collect()}
    assert found.keys() == expected.keys() and len({v[:2] for v in found.values()}) > 1
    assert all(found[k] == pytest.approx(expected[k], abs=1e-4) for k in found)


def test_every_subtotal_equals_its_own_count(spark):
    base = data_dir("odd")
    expected = Counter()
    for r in store_jobs.load_signals(spark, base).select("exchange", "interval_min", F.to_date("ts"), "signal").collect():
        for kept in product((True, False), repeat=4):
            expected[tuple(v if k else None for v, k in zip(r, kept)), kept] += 1
    names = ("exchange", "interval_min", "day", "signal")
    found = {(tuple(r)[:4], tuple(n not in r.summed_over.split(",") for n in names)): r.n_bars
             for r in store_jobs.signal_cube(spark, base).collect()}
    assert found == expected


def test_months_from_daily_sketches(spark, by_symbol, tmp_path):
    groups = defaultdict(list)
    for symbol, rows in by_symbol.items():
        for r in rows:
            groups[(*symbol, r.ts.date().replace(day=1))].append(r)
    found = {tuple(r)[:3]: r for r in market_jobs.period_statistics(spark, data_dir("odd"), str(tmp_path)).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        got = found[key]
        assert got.n_trades == len(rows)
        assert got.distinct_prices == pytest.approx(len({r.price for r in rows}), rel=0.06, abs=1)
        for values, ranks in (([r.price for r in rows], ((got.median_price, 0.5), (got.high_price, 0.95))),
                              ([r.volume for r in rows if r.volume is not None], ((got.median_volume, 0.5), (got.high_volume, 0.95)))):
            values = np.array(values)
            for value, rank in ranks:
                if len(values) == 0:
                    assert value is None
                    continue
                slack = 0.03 + 1 / len(values)
                assert (values < value).mean() - slack <= rank <= (values <= value).mean() + slack


def test_bursts_equal_a_plain_loop(spark, by_symbol):
    expected = set()
    for symbol, rows in by_symbol.items():
        times = sorted(r.ts for r in rows)
        start, n = times[0], 0
        for t, after in zip(times, [*times[1:], None]):
            n += 1
            if after is None or after - t > timedelta(minutes=5):
                expected.add((*symbol, start, t, n))
                start, n = after, 0
    found = market_jobs.trading_bursts(spark, data_dir("odd")).select("exchange", "symbol", "start_ts", "end_ts", "n_trades")
    assert {tuple(r) for r in found.collect()} == expected
    assert periods.trading_bursts(first_copies(read_table(spark, data_dir("odd"), "ticks").limit(0))).isEmpty()
