"""Trades, fetches and series in their market, against plain loops over the same rows."""

from __future__ import annotations

import math
import shutil
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlytics.operators import asof, market, review
from barlytics.operators.bars import normalize_close
from barlytics.plans import market_jobs, page_jobs, store_jobs, tick_jobs
from barlytics.plans.file_layouts import bar_file_rows
from barlytics.sources import sinks
from barlytics.sources.tables import read_table
from tests.conftest import data_dir

DAY = datetime(2025, 3, 3)
TRADES = "seq long, exchange string, symbol string, ts timestamp_ntz, price double"


@pytest.fixture(scope="module")
def trades(spark):
    return tick_jobs.trades(spark, data_dir("odd")).cache()


def sound(trades):
    """Priced trades in time order."""
    rows = [r for r in trades.collect() if r.price is not None and math.isfinite(r.price) and r.price > 0]
    return sorted(rows, key=lambda r: (r.ts, r.seq))


def test_each_trade_gets_the_last_label_before_it(spark, trades):
    base = data_dir("odd")
    bars = defaultdict(list)
    for r in store_jobs.load_signals(spark, base).orderBy("ts").collect():
        bars[r.exchange, r.symbol, r.interval_min].append(r)
    found = {(r.seq, r.interval_min): (r.ts, r.price, r.bar_ts, r.signal, r.signal_close)
             for r in market_jobs.trade_context(spark, base).collect()}
    ends = {k: np.array([r.ts + timedelta(minutes=k[2]) for r in rows], "datetime64[us]") for k, rows in bars.items()}
    expected = {}
    for t in trades.collect():
        for k, rows in bars.items():
            if k[:2] == (t.exchange, t.symbol):
                at = int(np.searchsorted(ends[k], np.datetime64(t.ts), "right"))
                known = (rows[at - 1].ts, rows[at - 1].signal, rows[at - 1].close) if at else (None, None, None)
                expected[t.seq, k[2]] = (t.ts, t.price, *known)
    assert found == expected and any(v[2] for v in expected.values())


def test_index_carries_old_prices_forward(spark, trades):
    prices, index, last, ends = defaultdict(dict), {}, {}, defaultdict(set)
    rows = sound(trades)
    end = lambda r: r.ts.replace(minute=r.ts.minute // 15 * 15, second=0, microsecond=0) + timedelta(minutes=15)
    for r in rows:
        ends[r.exchange].add(end(r))
    for exchange, times in ends.items():
        own, k, value = [r for r in rows if r.exchange == exchange], 0, 100.0
        for t in sorted(times):
            before = dict(prices[exchange])
            while k < len(own) and own[k].ts < t:
                prices[exchange][own[k].symbol] = own[k].price
                k += 1
            if before:
                value *= sum(prices[exchange][s] / p for s, p in before.items()) / len(before)
            index[exchange, t] = (value, len(prices[exchange]))
    found = {(r.exchange, r.ts): (r.index_value, r.n_symbols) for r in market.market_index(trades).collect()}
    assert found.keys() == index.keys()
    assert all(math.isclose(found[k][0], index[k][0], rel_tol=1e-9) and found[k][1] == index[k][1] for k in index)


@pytest.mark.parametrize("block", [3, 2000])
def test_most_similar_symbols_equal_all_pairs(spark, block):
    """Thirteen invented symbols over 30 days; one never moves, one has too few days, two are the same."""
    draw = np.random.default_rng(5)
    moves = {f"s{k:02}": 1 + draw.normal(0, 0.02, 30) for k in range(11)}
    moves |= {"still": np.ones(30), "twin": moves["s03"].copy()}
    price = {s: 100 * np.cumprod(m) for s, m in moves.items()}
    rows = [(100 * k + d, "X", s, DAY + timedelta(days=d, hours=10), float(p[d])) for k, (s, p) in enumerate(price.items())
            for d in range(30) if (s != "s05" or d < 15) and (s != "s06" or d % 9)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")  # blocks must also meet when they lie in different partitions
    try:
        found = market.similar_symbols(spark.createDataFrame(rows, TRADES), block=block).collect()
    finally:
        spark.conf.set(coalesce, "true")
    change = {s: {} for s in price}
    for (_, _, s, t, p), (_, _, s2, _, before) in zip(rows[1:], rows):
        if s == s2:
            change[s][t] = p / before - 1
    best = {}
    for s in change:
        near = []
        for o in change.keys() - {s}:
            common = change[s].keys() & change[o].keys()
            x, y = [change[s][t] for t in common], [change[o][t] for t in common]
            if len(common) >= 20 and len(set(x)) > 1 and len(set(y)) > 1:
                near.append((-np.corrcoef(x, y)[0, 1], o, len(common)))
        best |= {(s, o): (n, -r) for r, o, n in sorted(near)[:5]}
    assert {(r.symbol, r.other_symbol): r.n_days for r in found} == {k: n for k, (n, _) in best.items()}
    assert all(math.isclose(r.correlation, best[r.symbol, r.other_symbol][1], abs_tol=1e-9) for r in found)


def test_only_the_best_partners_are_compared_exactly(monkeypatch):
    changes, exact, compared = np.random.default_rng(7).normal(0, 0.02, (300, 60)), market.exact_correlations, []
    monkeypatch.setattr(market, "exact_correlations", lambda x, y: (compared.append(len(x)), exact(x, y))[1])
    row, other, days, r = market.best_partners(changes, changes, np.arange(300), 5, 20)
    every = np.corrcoef(changes) - 2 * np.eye(300)
    assert np.array_equal(other.reshape(300, 5), np.argsort(-every, axis=1)[:, :5]) and set(days) == {60}
    assert np.allclose(r, every[row, other]) and sum(compared) < 300 * 6


def test_stretches_of_calm_and_wild_days():
    draw = np.random.default_rng(2)
    returns = np.concatenate([draw.normal(0, s, 300) for s in (0.01, 0.05, 0.01)])
    cuts = [start for start, _ in market.stretches(returns)]
    assert len(cuts) == 3 and abs(cuts[1] - 300) < 15 and abs(cuts[2] - 600) < 15
    assert market.stretches(np.zeros(50)) == [(0, 50)] and market.stretches(np.ones(1)) == [(0, 1)]


def test_each_return_lies_in_one_stretch(spark):
    base = data_dir("odd")
    found = market_jobs.volatility_breaks(spark, base).groupBy("exchange", "symbol", "interval_min").agg(F.sum("n_returns")).collect()
    bars = store_jobs.load_store_bars(spark, base).where("close > 0").groupBy("exchange", "symbol", "interval_min").count()
    assert {tuple(r) for r in found} == {(*r[:3], r[3] - 1) for r in bars.where("count > 1").collect()}


def test_repeated_and_changed_bars_of_earlier_runs(spark):
    runs = [(2, "X", "a", 5, DAY), (1, "X", "a", 5, DAY), (3, "X", "a", 5, DAY + timedelta(1)), (4, "X", "b", 5, DAY), (5, "X", "b", 5, DAY)]
    bar = lambda run, minute, close: (run, DAY + timedelta(minutes=minute), 1.0, 1.0, 1.0, close, None, 1.0)
    bars = [bar(1, 0, 2.0), bar(2, 0, 2.0), bar(2, 5, 3.0), bar(3, 0, 2.5), bar(3, 5, None), bar(3, 10, 1.0), bar(4, 0, 9.0)]
    found = review.overlapping_fetches(
        spark.createDataFrame(bars, "run_id long, ts timestamp_ntz, open double, high double, low double, close double, volume double, amount double"),
        spark.createDataFrame(runs, "run_id long, exchange string, symbol string, interval_min int, started_at timestamp_ntz")).collect()
    assert {r.run_id: tuple(r)[4:] for r in found} == {1: (1, 0, 0), 2: (2, 1, 0), 3: (3, 2, 2), 4: (1, 0, 0), 5: (0, 0, 0)}


def test_last_is_the_close_only_without_one(spark):
    text = spark.createDataFrame([("1.5", "NaN", "x"), ("1,000.5", None, "y")], "last string, open string, note string")
    assert [tuple(r) for r in normalize_close(text).select("close", "open", "note").collect()] == [(1.5, None, "x"), (None, None, "y")]
    both = spark.createDataFrame([(1, 2.0), (3, float("inf"))], "close int, last double")
    assert [tuple(r) for r in normalize_close(both).collect()] == [(1.0, 2.0), (3.0, None)]


def test_outputs_of_earlier_runs_do_not_come_back(spark, tmp_path):
    """The inputs lose symbols and bars between two runs; the second equals a fresh one, in the written table too."""
    source = data_dir("sf0.001")
    for name in ("ticks", "quote_pages", "fetch_runs"):
        read_table(spark, source, name).write.parquet(str(tmp_path / "one" / f"{name}.parquet"))
    two = str(tmp_path / "two")
    keep = read_table(spark, source, "ticks").groupBy("symbol").count().orderBy("count").first().symbol
    read_table(spark, source, "ticks").where(F.col("symbol") == keep).write.parquet(f"{two}/ticks.parquet")
    series = page_jobs.ingested_bars(spark, source).select("symbol").first().symbol
    read_table(spark, source, "quote_pages").withColumn("status", F.when(F.col("symbol") == series, 500).otherwise(F.col("status"))).write.parquet(f"{two}/quote_pages.parquet")
    shutil.copytree(tmp_path / "one" / "fetch_runs.parquet", tmp_path / "two" / "fetch_runs.parquet")
    for job, out in ((tick_jobs.ticks_to_bars, "ticks"), (page_jobs.ingest_quote_pages, "pages")):
        job(spark, str(tmp_path / "one"), str(tmp_path / out))
        again = job(spark, two, str(tmp_path / out))
        fresh = job(spark, two, str(tmp_path / f"fresh-{out}"))
        assert fresh.count() == again.count() > 0 and again.exceptAll(fresh).isEmpty()
    table = sinks.current_version_path(spark, str(tmp_path / "pages" / "bars"))
    assert spark.read.parquet(table).where(F.col("symbol") == series).isEmpty()
    read_table(spark, two, "fetch_runs").where(F.col("symbol") == keep).write.parquet(str(tmp_path / "none" / "fetch_runs.parquet"))
    read_table(spark, two, "quote_pages").limit(0).write.parquet(str(tmp_path / "none" / "quote_pages.parquet"))
    page_jobs.ingest_quote_pages(spark, str(tmp_path / "none"), str(tmp_path / "pages"))
    latest = sinks.current_version_path(spark, str(tmp_path / "pages" / "bars"))
    kept = spark.read.parquet(table).where(F.col("symbol") != keep)
    assert latest != table and kept.count() > 0 and kept.exceptAll(spark.read.parquet(latest)).isEmpty()


def test_bar_table_has_few_folders_and_each_series_in_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "SERIES_PARTITIONS", 4)
    bars = tick_jobs.ticks_to_bars(spark, data_dir("sf0.001"), str(tmp_path / "bars"))
    table = spark.read.parquet(sinks.current_version_path(spark, str(tmp_path / "bars")))
    held = table.groupBy("exchange", "symbol", "interval_min").agg(F.count_distinct("series_partition").alias("n"))
    assert held.count() > 4 and held.where("n > 1").isEmpty() and table.select("series_partition").distinct().count() <= 4
    assert bars.exceptAll(tick_jobs.tick_bars(spark, data_dir("sf0.001")).select(*bars.columns)).isEmpty()


def test_bars_of_all_widths_need_two_shuffles(spark):
    bars = tick_jobs.tick_bars(spark, data_dir("sf0.001"))
    assert bars._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_file_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        bar = spark.createDataFrame([("X", "a", 5, datetime(2025, 3, 9, 2, 45), *[1.0] * 6)],
                                    "exchange string, symbol string, interval_min int, ts timestamp_ntz, open double, high double, "
                                    "low double, close double, volume double, amount double")
        assert bar_file_rows(bar).first().datetime == "2025-03-09 02:45:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
