"""Trades over longer stretches: stored daily sketches merged into any period, and bursts of trading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from barlytics import SYMBOL_KEYS
from barlytics.operators.bars import bucket_start, micros_between

K = list(SYMBOL_KEYS)


def daily_sketches(trades: DataFrame) -> DataFrame:
    """Per symbol and day: trade count and mergeable sketches of prices and volumes.

    A sketch takes a few kilobytes however many trades it stands for, and partial sketches
    are combined before the shuffle. Missing values are left out.
    """
    return trades.groupBy(*K, F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_trades"), F.hll_sketch_agg(F.col("price").cast("string")).alias("price_set"),
        F.kll_sketch_agg_double("price").alias("prices"), F.kll_sketch_agg_double("volume").alias("volumes"))


def period_statistics(sketches: DataFrame, period: Column) -> DataFrame:
    """Per symbol and ``period`` (an expression of ``day``), merged from daily sketches without reading a trade.

    Distinct prices come within about 5%, quantiles within 2% of the rank asked for. A
    period without any volume has null volume quantiles.
    """
    merged = sketches.groupBy(*K, period.alias("period")).agg(
        F.sum("n_trades").alias("n_trades"), F.hll_sketch_estimate(F.hll_union_agg("price_set")).alias("distinct_prices"),
        F.kll_merge_agg_double("prices").alias("prices"), F.kll_merge_agg_double("volumes").alias("volumes"))

    def quantile(sketch: str, rank: float) -> Column:
        return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(rank)))

    return merged.select(
        *K, "period", "n_trades", "distinct_prices", quantile("prices", 0.5).alias("median_price"),
        quantile("prices", 0.95).alias("high_price"), quantile("volumes", 0.5).alias("median_volume"),
        quantile("volumes", 0.95).alias("high_volume"))


def trading_bursts(trades: DataFrame, gap_minutes: int = 5) -> DataFrame:
    """Per symbol, the runs of trades in which none is more than ``gap_minutes`` after the one before it.

    No such gap fits into a minute, so trades are first combined to minutes. A busy symbol
    then has a bounded number of rows for the window that finds the gaps.
    """
    minutes = trades.where("ts is not null").groupBy(*K, bucket_start("ts", 1).alias("minute")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"),
        F.sum("volume").alias("volume"), F.min("price").alias("low"), F.max("price").alias("high"))
    series = Window.partitionBy(*K).orderBy("minute")
    apart = micros_between("before", "first") > gap_minutes * 60_000_000
    begins = F.when(F.col("before").isNull() | apart, 1).otherwise(0)
    return (
        minutes.withColumn("before", F.lag("last").over(series)).withColumn("begins", begins)
        .withColumn("burst", F.sum("begins").over(series.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*K, "burst")
        .agg(F.min("first").alias("start_ts"), F.max("last").alias("end_ts"), F.sum("n").alias("n_trades"),
             F.sum("volume").alias("volume"), F.min("low").alias("low"), F.max("high").alias("high"))
        .drop("burst")
    )
