"""Page, fetch-run and trade-feed jobs against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from barlytics.plans import page_jobs as P
from barlytics.plans import reference_sql as R
from barlytics.plans import store_jobs as S
from barlytics.plans import page_reference_sql as PR
from barlytics.plans import tick_jobs as T
from barlytics.plans import tick_reference_sql as TR
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

SERIES = ["exchange", "symbol", "interval_min"]

CASES = {
    "quote_page_status": (P.quote_page_status, PR.QUOTE_PAGE_STATUS, ["page_id"]),
    "usable_pages": (P.usable_pages, PR.USABLE_PAGES, ["page_id"]),
    "explode_page_records": (P.explode_page_records, PR.EXPLODE_PAGE_RECORDS, ["page_id", "pos"]),
    "coerce_record_numbers": (P.coerce_record_numbers, PR.COERCE_RECORD_NUMBERS, ["page_id", "pos"]),
    "parse_record_times": (P.parse_record_times, PR.PARSE_RECORD_TIMES, ["page_id", "pos"]),
    "quarantine_page_records": (P.quarantine_page_records, PR.QUARANTINE_PAGE_RECORDS, ["page_id", "pos"]),
    "dedup_page_bars": (P.dedup_page_bars, PR.DEDUP_PAGE_BARS, ["run_id", "ts"]),
    "page_overlaps": (P.page_overlaps, PR.PAGE_OVERLAPS, ["run_id", "ts"]),
    "fetch_run_audit": (P.fetch_run_audit, PR.FETCH_RUN_AUDIT, ["run_id"]),
    "resume_cursors": (P.resume_cursors, PR.RESUME_CURSORS, ["run_id"]),
    "cursor_chain_check": (P.cursor_chain_check, PR.CURSOR_CHAIN_CHECK, ["page_id"]),
    "ingest_quote_pages": (P.ingest_quote_pages, PR.INGEST_QUOTE_PAGES, SERIES + ["ts"]),
    "export_bar_files": (P.export_bar_files, PR.EXPORT_BAR_FILES, SERIES + ["datetime"]),
    "tick_replay_dedup": (T.tick_replay_dedup, TR.TICK_REPLAY_DEDUP, ["seq"]),
    "ticks_to_bars": (T.ticks_to_bars, TR.TICKS_TO_BARS, SERIES + ["ts"]),
    "daily_summary": (T.daily_summary, TR.DAILY_SUMMARY, ["exchange", "symbol", "day"]),
    "tick_quality_summary": (T.tick_quality_summary, TR.TICK_QUALITY_SUMMARY, ["exchange", "symbol", "day"]),
    "approx_top_symbols": (T.approx_top_symbols, TR.APPROX_TOP_SYMBOLS, ["day", "rank"]),
    "tick_signal_report": (T.tick_signal_report, TR.TICK_SIGNAL_REPORT, ["exchange", "symbol"]),
    "uncovered_instruments": (T.uncovered_instruments, PR.UNCOVERED_INSTRUMENTS, ["instrument_id"]),
    "watchlist_validation": (T.watchlist_validation, PR.WATCHLIST_VALIDATION, ["watch_id"]),
    "union_bar_sources": (T.union_bar_sources, TR.UNION_BAR_SOURCES,
                          ["origin"] + SERIES + ["ts", "open", "high", "low", "close", "volume", "run_id"]),
    "bars_against_trades": (T.bars_against_trades, TR.BARS_AGAINST_TRADES, SERIES + ["ts"]),
    "repair_bar_store": (T.repair_bar_store, TR.REPAIR_BAR_STORE, SERIES + ["ts"]),
    "bar_store_upsert": (S.bar_store_upsert, PR.BAR_STORE_UPSERT, SERIES + ["ts"]),
    "export_signal_files": (S.export_signal_files, R.EXPORT_SIGNAL_FILES, SERIES + ["datetime"]),
    "run_signal_report": (P.run_signal_report, PR.RUN_SIGNAL_REPORT, ["run_id"]),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, scale, name):
    job, sql, key = CASES[name]
    base = data_dir(scale)
    duck_views(duck, base)
    expected = duck.execute(sql).df()
    actual = job(spark, base).toPandas()
    assert_same_rows(actual, expected, key=key, rel=1e-9, abs_=1e-9)
