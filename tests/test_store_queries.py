"""Stored-bar jobs against their reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from barlytics.plans import reference_sql as R
from barlytics.plans import store_jobs as J
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

SERIES = ["exchange", "symbol", "interval_min"]
BAR_KEY = SERIES + ["ts"]

CASES = {
    "bar_positions": (J.bar_positions, R.BAR_POSITIONS, BAR_KEY),
    "bar_changes": (J.bar_changes, R.BAR_CHANGES, BAR_KEY),
    "bar_gaps": (J.bar_gaps, R.BAR_GAPS, BAR_KEY),
    "sma_close": (J.sma_close, R.SMA_CLOSE, BAR_KEY),
    "rolling_stddev": (J.rolling_stddev, R.ROLLING_STDDEV, BAR_KEY),
    "rsi14": (J.rsi14, R.RSI14, BAR_KEY),
    "momentum10": (J.momentum10, R.MOMENTUM10, BAR_KEY),
    "bollinger_bands": (J.bollinger_bands, R.BOLLINGER_BANDS, BAR_KEY),
    "true_range": (J.true_range, R.TRUE_RANGE, BAR_KEY),
    "atr14": (J.atr14, R.ATR14, BAR_KEY),
    "trailing_stop": (J.trailing_stop, R.TRAILING_STOP, BAR_KEY),
    "position_sizes": (J.position_sizes, R.POSITION_SIZES, BAR_KEY),
    "ema_close": (J.ema_close, R.EMA_CLOSE, BAR_KEY),
    "macd": (J.macd, R.MACD, BAR_KEY),
    "indicator_table": (J.indicator_table, R.INDICATOR_TABLE, BAR_KEY),
    "bar_signals": (J.bar_signals, R.BAR_SIGNALS, BAR_KEY),
    "latest_signal": (J.latest_signal, R.LATEST_SIGNAL, SERIES),
    "signal_report": (J.signal_report, R.SIGNAL_REPORT, SERIES),
    "buy_orders": (J.buy_orders, R.BUY_ORDERS, SERIES),
    "watchlist_status": (J.watchlist_status, R.WATCHLIST_STATUS, ["watch_id"]),
    "watchlist_orders": (J.watchlist_orders, R.WATCHLIST_ORDERS, ["watch_id"]),
    "watchlist_bars": (J.watchlist_bars, R.WATCHLIST_BARS, BAR_KEY),
    "recent_bars": (J.recent_bars, R.RECENT_BARS, ["watch_id", "ts"]),
    "signal_changes": (J.signal_changes, R.SIGNAL_CHANGES, BAR_KEY),
    "signal_streaks": (J.signal_streaks, R.SIGNAL_STREAKS, SERIES + ["start_ts"]),
    "signal_breadth": (J.signal_breadth, R.SIGNAL_BREADTH, ["exchange", "interval_min", "ts"]),
    "timeframe_agreement": (J.timeframe_agreement, R.TIMEFRAME_AGREEMENT, ["exchange", "symbol"]),
    "top_momentum": (J.top_momentum, R.TOP_MOMENTUM, ["exchange", "interval_min", "rank"]),
    "volatility_rank": (J.volatility_rank, R.VOLATILITY_RANK, SERIES),
    "series_freshness": (J.series_freshness, R.SERIES_FRESHNESS, SERIES),
    "session_coverage": (J.session_coverage, R.SESSION_COVERAGE, SERIES + ["trade_date"]),
    "conflicting_bar_revisions": (J.conflicting_bar_revisions, R.CONFLICTING_BAR_REVISIONS, BAR_KEY),
    "bar_sanity_checks": (J.bar_sanity_checks, R.BAR_SANITY_CHECKS, ["row_id"]),
    "resample_bars": (J.resample_bars, R.RESAMPLE_BARS, ["exchange", "symbol", "source_interval", "interval_min", "ts"]),
    "ema_span_sweep": (J.ema_span_sweep, R.EMA_SPAN_SWEEP, SERIES + ["fast", "slow"]),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, scale, name):
    job, sql, key = CASES[name]
    base = data_dir(scale)
    duck_views(duck, base)
    expected = duck.execute(sql).df()
    actual = job(spark, base).toPandas()
    expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
    assert_same_rows(actual, expected, key=key, rel=1e-9, abs_=1e-9)
