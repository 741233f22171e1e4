"""Choose the spans of the label rule from past trades only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from barlytics import SERIES_KEYS
from barlytics.operators.review import strategy_trades
from barlytics.operators.signals import FAST_SPANS, SLOW_SPANS, span_labels, span_pairs, with_position_size
from barlytics.functions.rules import trailing_stop

K = list(SERIES_KEYS)
STANDARD_PAIR = (10, 20)
# Total profits this close count as equal.
TIE = 0.01


def pair_trades(bars: DataFrame) -> DataFrame:
    """The trades of every series under each pair of spans (``fast``, ``slow``)."""
    labels = span_labels(bars, FAST_SPANS, SLOW_SPANS, ["ts", "close", "atr14"])
    signals = with_position_size(labels.withColumn("trailing_stop", trailing_stop()).withColumnRenamed("label", "signal"))
    return strategy_trades(signals, [*K, "fast", "slow"])


def walk_forward(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Per series and month, the pair whose trades earned most before it, and what its trades of the month earned.

    ``trades`` are those of :func:`pair_trades`. They are summed to months first, so running
    totals pass over a few rows a series.
    """
    pair = [*K, "fast", "slow"]
    month = lambda ts: F.to_date(F.date_trunc("month", ts)).alias("month")
    none = lambda c, kind: F.coalesce(c, F.lit(0).cast(kind)).alias(c)
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow")) for f, s in span_pairs(FAST_SPANS, SLOW_SPANS)]))
    months = bars.select(*K, month("ts")).distinct().select("*", pairs)
    ended = trades.where("exit_ts is not null").groupBy(*pair, month("exit_ts")).agg(F.sum("profit").alias("earned"))
    begun = trades.groupBy(*pair, month("entry_ts")).agg(F.count("*").alias("n_trades"), F.sum("profit").alias("profit"))
    earlier = Window.partitionBy(*pair).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    table = (
        months.join(ended, [*pair, "month"], "left").join(begun, [*pair, "month"], "left")
        .withColumn("past", F.coalesce(F.sum("earned").over(earlier), F.lit(0.0)))
        .withColumn("best", F.max("past").over(Window.partitionBy(*K, "month")))
        .select(*pair, "month", "past", "best", none("n_trades", "long"), none("profit", "double"))
    )
    standard = (F.col("fast") == STANDARD_PAIR[0]) & (F.col("slow") == STANDARD_PAIR[1])
    candidate = F.when(F.col("past") >= F.col("best") - TIE, F.struct((~standard).alias("other"), "fast", "slow", "n_trades", "profit"))
    return table.groupBy(*K, "month").agg(
        F.min(candidate).alias("chosen"), F.max(F.when(standard, F.col("profit"))).alias("default_profit")
    ).select(*K, "month", "chosen.fast", "chosen.slow", "chosen.n_trades", "chosen.profit", "default_profit")
