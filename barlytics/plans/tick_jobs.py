"""Jobs over the trade feed, and jobs that combine every bar source."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from barlytics import SERIES_KEYS, SYMBOL_KEYS
from barlytics.functions.numeric import finite_or_null
from barlytics.operators import quality as Q
from barlytics.operators import review as R
from barlytics.operators import signals as S
from barlytics.operators.bars import store_bars
from barlytics.operators import ticks as TK
from barlytics.operators.repair import repaired_bars
from barlytics.plans.page_jobs import ingested_bars
from barlytics.schemas import BAR, PRICE_COLUMNS
from barlytics.session import ensure_checkpoint_dir, job_dir
from barlytics.sources import sinks
from barlytics.sources.tables import read_table

TICK_BAR = T.StructType([
    T.StructField("exchange", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("interval_min", T.IntegerType()), T.StructField("ts", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS],
    T.StructField("ticks", T.LongType()),
])


def trades(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated trades (first received copy per sequence number) with copy counts."""
    return TK.first_copies(read_table(spark, base, "ticks"))


def tick_replay_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per trade sequence number, the first received copy."""
    return trades(spark, base).drop("copies")


def tick_bars(spark: SparkSession, base: str) -> DataFrame:
    """1, 5, 15, 30 and 60 minute bars from the trade feed (lazy)."""
    return TK.ticks_to_bars(trades(spark, base))


def ticks_to_bars(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Tick bars written as a new version of a bar table partitioned by series, read back.

    A version holds the bars of one run only, so symbols that left the feed leave the table.
    """
    out_dir = out_dir or job_dir(spark, "tick_bars", base)
    version = sinks.write_series_versioned(tick_bars(spark, base), out_dir, SERIES_KEYS, "ts")
    return spark.read.schema(TICK_BAR).parquet(version).select(*TICK_BAR.fieldNames())


def daily_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily OHLC, volume, trade count and VWAP per symbol."""
    return TK.daily_summary(trades(spark, base))


def tick_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Feed quality counts per symbol and date."""
    return TK.tick_quality_summary(trades(spark, base))


def approx_symbol_activity(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct symbols traded per exchange and day."""
    return TK.approx_symbol_activity(read_table(spark, base, "ticks"))


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 95th percentile trade price per symbol and day."""
    return TK.approx_price_quantiles(trades(spark, base))


def approx_top_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Ten most traded symbols per day."""
    return TK.top_symbols(read_table(spark, base, "ticks"))


def tick_signal_report(spark: SparkSession, base: str) -> DataFrame:
    """15-minute bars from ticks, indicators, and the latest label, stop and size per symbol."""
    bars = TK.ticks_to_bars(trades(spark, base), widths=(15,))
    signals = S.signal_table(bars, keys=list(SYMBOL_KEYS))
    return S.signal_report(signals, keys=list(SYMBOL_KEYS))


def union_bar_sources(spark: SparkSession, base: str) -> DataFrame:
    """Bars from pages, ticks and the store appended by column name, every row kept."""
    pages = ingested_bars(spark, base).withColumn("origin", F.lit("pages"))
    ticks = tick_bars(spark, base).withColumn("origin", F.lit("ticks"))
    store = read_table(spark, base, "bar_history").select(
        *SERIES_KEYS, "ts", *[finite_or_null(c).alias(c) for c in PRICE_COLUMNS]
    ).withColumn("origin", F.lit("store"))
    cols = ["origin", *SERIES_KEYS, "ts", *PRICE_COLUMNS, "ticks", "run_id"]
    out = pages.unionByName(ticks, allowMissingColumns=True).unionByName(store, allowMissingColumns=True)
    return out.select(*cols)


def bars_against_trades(spark: SparkSession, base: str) -> DataFrame:
    """Each stored bar next to the trades in its span, and whether their prices agree."""
    return R.bars_against_trades(store_bars(read_table(spark, base, "bar_history")), trades(spark, base))


REPAIRED_BAR = T.StructType([*BAR.fields, T.StructField("origin", T.StringType())])


def repair_bar_store(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stored bars with missing and impossible ones replaced by fetched bars or by trades.

    Written as a new version of the repaired store and read back from it.
    """
    out_dir = out_dir or job_dir(spark, "repaired_bars", base)
    ensure_checkpoint_dir(spark)
    bars = store_bars(read_table(spark, base, "bar_history")).checkpoint()
    mended = repaired_bars(bars, ingested_bars(spark, base), trades(spark, base))
    version = sinks.write_versioned(mended.select(*REPAIRED_BAR.fieldNames()), out_dir)
    return spark.read.schema(REPAIRED_BAR).parquet(version)


def uncovered_instruments(spark: SparkSession, base: str) -> DataFrame:
    """Listed instruments that no source holds any data for."""
    return Q.uncovered_instruments(
        read_table(spark, base, "instruments"),
        read_table(spark, base, "bar_history"),
        read_table(spark, base, "ticks"),
        read_table(spark, base, "quote_pages"),
    )


def watchlist_validation(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Validated watchlist requests; invalid ones (unlisted or repeated) are written apart."""
    out_dir = out_dir or job_dir(spark, "watchlist_validation", base)
    checked = Q.watchlist_validation(read_table(spark, base, "watchlist"), read_table(spark, base, "instruments"))
    sinks.write_table(checked.where(F.col("listed") & ~F.col("duplicate")), posixpath.join(out_dir, "valid"))
    sinks.write_table(checked.where(~F.col("listed") | F.col("duplicate")), posixpath.join(out_dir, "invalid"))
    return spark.read.parquet(posixpath.join(out_dir, "valid")).unionByName(
        spark.read.parquet(posixpath.join(out_dir, "invalid")))
