"""Streaming jobs over the source tables, run until the current input is consumed.

Each job checkpoints below the session's shared folder, so running it again
continues from where the last run stopped instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.session import job_dir
from barlytics.sources.tables import read_table, table_path
from barlytics.streaming import alerts
from barlytics.streaming import store as ST
from barlytics.streaming import ticks as TS


def _tick_stream(spark: SparkSession, base: str) -> str:
    out_dir = job_dir(spark, "tick_stream", base)
    TS.run_first_copies(spark, table_path(base, "ticks"), out_dir)
    return out_dir


def stream_ticks_to_bars(spark: SparkSession, base: str) -> DataFrame:
    """One-minute bars from the tick stream, late trades left out."""
    out_dir = _tick_stream(spark, base)
    TS.run_minute_bars(spark, out_dir)
    return TS.current_minute_bars(spark, out_dir)


def stream_late_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Trades of the tick stream that arrived too late to count."""
    return TS.late_trade_table(spark, _tick_stream(spark, base))


def stream_latest_signals(spark: SparkSession, base: str) -> DataFrame:
    """Each series' current label, kept up to date as stored bars arrive."""
    return ST.run_latest_signals(spark, table_path(base, "bar_history"), job_dir(spark, "label_stream", base))


def stream_page_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The bar table kept current as landed pages arrive."""
    return ST.run_page_ingest(spark, table_path(base, "quote_pages"), read_table(spark, base, "fetch_runs"),
                              job_dir(spark, "page_stream", base))


def live_buy_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One sized order each time the 15-minute label of a symbol turns to BUY."""
    return alerts.run_buy_alerts(spark, table_path(base, "ticks"), job_dir(spark, "buy_alerts", base))
