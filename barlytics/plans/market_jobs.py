"""Jobs that set trades, fetches and series against the market around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barlytics import SERIES_KEYS
from barlytics.operators import asof, market, periods, review
from barlytics.plans.page_jobs import dedup_page_bars
from barlytics.plans.store_jobs import load_signals, load_store_bars
from barlytics.plans.tick_jobs import trades
from barlytics.session import ensure_checkpoint_dir, job_dir
from barlytics.sources import sinks
from barlytics.sources.tables import read_table


def trade_context(spark: SparkSession, base: str) -> DataFrame:
    """Per trade and stored series of its symbol, the last label known when it happened."""
    ensure_checkpoint_dir(spark)
    # The labels are used several times, and making them includes a pass through Python.
    signals = load_signals(spark, base).select(*SERIES_KEYS, "ts", "signal", "close").checkpoint()
    return asof.trade_context(trades(spark, base), signals)


def market_index(spark: SparkSession, base: str) -> DataFrame:
    """Per exchange, an index of all its symbols' prices every 15 minutes."""
    return market.market_index(trades(spark, base))


def similar_symbols(spark: SparkSession, base: str) -> DataFrame:
    """For each symbol, the five whose daily price changes are most like its own."""
    return market.similar_symbols(trades(spark, base))


def volatility_breaks(spark: SparkSession, base: str) -> DataFrame:
    """Per stored series, the stretches between lasting changes of its volatility."""
    return market.volatility_breaks(load_store_bars(spark, base))


def overlapping_fetches(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch run, how many of its bars had been fetched before, and how many came back changed."""
    return review.overlapping_fetches(dedup_page_bars(spark, base), read_table(spark, base, "fetch_runs"))


def period_statistics(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per symbol and month, distinct prices and typical prices and volumes, from stored daily sketches."""
    out_dir = out_dir or job_dir(spark, "daily_sketches", base)
    stored = spark.read.parquet(sinks.write_versioned(periods.daily_sketches(trades(spark, base)), out_dir))
    return periods.period_statistics(stored, F.to_date(F.date_trunc("month", "day")))


def trading_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, the runs of trades that no pause of more than five minutes separates."""
    return periods.trading_bursts(trades(spark, base))
