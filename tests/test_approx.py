"""Approximate tick statistics against exact values computed in DuckDB."""

from __future__ import annotations

from barlytics.plans import tick_jobs as T
from tests.conftest import data_dir, duck_views


def test_symbol_activity_within_tolerance(spark, duck):
    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        duck_views(duck, base)
        exact = {(r[0], r[1]): (r[2], r[3]) for r in duck.execute(
            "SELECT exchange, CAST(ts AS DATE), count(DISTINCT symbol), count(*) FROM ticks GROUP BY ALL").fetchall()}
        got = T.approx_symbol_activity(spark, base).collect()
        assert len(got) == len(exact)
        close = 0
        for r in got:
            n_sym, n_ticks = exact[(r.exchange, r.day)]
            assert r.n_ticks == n_ticks
            close += abs(r.approx_symbols - n_sym) <= 0.05 * n_sym
        assert close >= 0.95 * len(got)


def test_price_quantiles_within_rank_tolerance(spark, duck):
    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        duck_views(duck, base)
        duck.execute("""
          CREATE OR REPLACE TEMP TABLE trades AS
          SELECT exchange, symbol, CAST(ts AS DATE) AS day, price FROM (
            SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at, ts, exchange, symbol,
                                         price NULLS FIRST, volume NULLS FIRST) AS rn FROM ticks) WHERE rn = 1""")
        groups = {}
        for ex, sy, day, price in duck.execute("SELECT exchange, symbol, day, price FROM trades").fetchall():
            groups.setdefault((ex, sy, day), []).append(price)
        got = T.approx_price_quantiles(spark, base).collect()
        assert len(got) == len(groups)
        for r in got:
            prices = sorted(groups[(r.exchange, r.symbol, r.day)])
            n = len(prices)
            assert r.trades == n
            for q, value in ((0.5, r.p50), (0.95, r.p95)):
                ranks = [i for i, p in enumerate(prices) if p == value]
                assert ranks, (r, q)
                target = q * n
                assert min(abs(i - target) for i in ranks) <= 0.01 * n + 1, (r, q)


def test_top_symbols_lists_every_clear_leader(spark, duck):
    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        duck_views(duck, base)
        counts = {}
        for day, ex, sy, n in duck.execute(
                "SELECT CAST(ts AS DATE), exchange, symbol, count(*) FROM ticks GROUP BY ALL").fetchall():
            counts.setdefault(day, {})[(ex, sy)] = n
        got = T.approx_top_symbols(spark, base).collect()
        by_day = {}
        for r in got:
            by_day.setdefault(r.day, []).append(r)
        for day, pairs in counts.items():
            rows = sorted(by_day[day], key=lambda r: r.rank)
            total = sum(pairs.values())
            assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
            for r in rows:
                assert abs(r.approx_ticks - pairs[(r.exchange, r.symbol)]) <= 0.001 * total
            tenth = sorted(pairs.values(), reverse=True)[min(9, len(pairs) - 1)]
            listed = {(r.exchange, r.symbol) for r in rows}
            for pair, n in pairs.items():
                if n > tenth + 0.002 * total:
                    assert pair in listed
