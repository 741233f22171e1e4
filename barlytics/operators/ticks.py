"""Trade-tick operators: replay removal, OHLCV bars, daily summaries, feed quality
and approximate activity statistics.

Replays share a sequence number.  The counted copy of a trade is the one
received first; it is chosen by an aggregation keyed by ``seq`` whose
map-side partial step already collapses copies that land in the same input
split, so even a trade replayed very many times is combined before it is
shuffled.  Bars are first built at one minute, and the coarser widths are
rolled up from the one-minute bars: every width divides the hour, so each
minute lies wholly inside one bucket of every width, and the trades of an hour
that lie together need no other shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from barlytics import SYMBOL_KEYS
from barlytics.operators.bars import bucket_start, micros_between

BAR_WIDTHS = (1, 5, 15, 30, 60)
LATE_AFTER_MINUTES = 10


def first_copies(ticks: DataFrame) -> DataFrame:
    """One row per ``seq``: the copy with the least ``received_at``, plus ``copies``.

    Ties in ``received_at`` are broken by the copy's own values so that the
    choice is deterministic.
    """
    pick = F.min(F.struct("received_at", "ts", "exchange", "symbol", "price", "volume"))
    return ticks.groupBy("seq").agg(pick.alias("_c"), F.count(F.lit(1)).alias("copies")).select(
        "seq", "_c.exchange", "_c.symbol", "_c.ts", "_c.price", "_c.volume", "_c.received_at", "copies"
    )


def is_late(minutes: int = LATE_AFTER_MINUTES) -> Column:
    """The counted copy arrived more than ``minutes`` after the trade time."""
    return micros_between("ts", "received_at") > F.lit(minutes * 60_000_000)


def late_trades(trades: DataFrame, minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Trades whose counted copy arrived too late, with the delay in seconds."""
    return trades.where(is_late(minutes)).select(
        "seq", "exchange", "symbol", "ts", "received_at",
        (micros_between("ts", "received_at") / F.lit(1e6)).alias("delay_s"),
    )


def minute_bars(trades: DataFrame, width: int = 1, within: Sequence[str] = ()) -> DataFrame:
    """``width``-minute OHLCV bars from trades; open and close by (ts, seq).

    Columns ``within`` that are the same for all trades of a bar are kept.
    """
    order = F.struct("ts", "seq")
    vol = F.col("volume")
    return (
        trades.withColumn("_bucket", bucket_start("ts", width))
        .groupBy(*SYMBOL_KEYS, *within, "_bucket")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum(vol).alias("volume"),
            F.sum(F.when(vol.isNotNull(), F.col("price") * vol)).alias("amount"),
            F.count(F.lit(1)).alias("ticks"),
        )
        .select(*SYMBOL_KEYS, F.lit(width).cast("int").alias("interval_min"),
                F.col("_bucket").alias("ts"), "open", "high", "low", "close", "volume", "amount", "ticks", *within)
    )


def roll_up(bars: DataFrame, widths: Sequence[int], within: Sequence[str] = ()) -> DataFrame:
    """Coarser bars from finer bars of one width whose buckets nest in every target width.

    Columns ``within`` that are the same for all bars of a coarser one are kept.
    """
    tagged = bars.select(
        *SYMBOL_KEYS, *within, "ts", "open", "high", "low", "close", "volume", "amount", "ticks",
        F.explode(F.array(*[F.lit(w) for w in widths])).alias("interval_min"),
    ).withColumn("_bucket", bucket_start("ts", F.col("interval_min")))
    return (
        tagged.groupBy(*SYMBOL_KEYS, *within, "interval_min", "_bucket")
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("amount").alias("amount"),
            F.sum("ticks").alias("ticks"),
        )
        .select(*SYMBOL_KEYS, F.col("interval_min").cast("int").alias("interval_min"),
                F.col("_bucket").alias("ts"), "open", "high", "low", "close", "volume", "amount", "ticks", *within)
    )


def ticks_to_bars(trades: DataFrame, widths: Sequence[int] = BAR_WIDTHS) -> DataFrame:
    """OHLCV bars at every width in ``widths`` (each a divisor of 60) from deduplicated trades.

    One pipeline: trades -> one-minute bars -> one roll-up into every width
    (the one-minute width included), so the trades are read and aggregated
    once whatever the number of widths.  They are shuffled once, by symbol and
    hour; rows of trades are smaller than half-made bars, and few share a minute.
    """
    hour = bucket_start("ts", 60)
    together = trades.select(*SYMBOL_KEYS, "ts", "seq", "price", "volume", hour.alias("_hour")).repartition(*SYMBOL_KEYS, "_hour")
    return roll_up(minute_bars(together, 1, ["_hour"]), widths, ["_hour"]).drop("_hour")


def daily_summary(trades: DataFrame) -> DataFrame:
    """Per symbol and trade date: OHLC, volume, trade count and volume-weighted price."""
    order = F.struct("ts", "seq")
    vol = F.col("volume")
    return (
        trades.withColumn("day", F.to_date("ts"))
        .groupBy(*SYMBOL_KEYS, "day")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum(vol).alias("volume"),
            F.count(F.lit(1)).alias("trades"),
            F.sum(F.when(vol.isNotNull(), F.col("price") * vol)).alias("_pv"),
        )
        .withColumn("vwap", F.when(F.col("volume") != 0, F.try_divide(F.col("_pv"), F.col("volume"))))
        .select(*SYMBOL_KEYS, "day", "open", "high", "low", "close", "volume", "trades", "vwap")
    )


def tick_quality_summary(trades: DataFrame, minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Per symbol and date of the counted copies: rows, trades, replays, zero prices,
    missing volumes and late trades."""
    return (
        trades.withColumn("day", F.to_date("ts"))
        .groupBy(*SYMBOL_KEYS, "day")
        .agg(
            F.sum("copies").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(F.col("price") == 0, 1)).alias("zero_prices"),
            F.count(F.when(F.col("volume").isNull(), 1)).alias("null_volumes"),
            F.count(F.when(is_late(minutes), 1)).alias("late"),
        )
        .select(*SYMBOL_KEYS, "day", "rows", "trades", (F.col("rows") - F.col("trades")).alias("replays"),
                "zero_prices", "null_volumes", "late")
    )


def approx_symbol_activity(ticks: DataFrame) -> DataFrame:
    """Per exchange and day: distinct symbols traded and tick rows.

    The symbols of an exchange-day are few, so the count is exact at the
    cost of a sketch: ticks are first reduced to (exchange, day, symbol)
    with a row count -- a hash aggregation combined map-side, so a busy
    symbol costs one partial row per input split -- and then counted.
    """
    per_symbol = ticks.groupBy("exchange", F.to_date("ts").alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("_n"))
    return per_symbol.groupBy("exchange", "day").agg(
        F.count(F.lit(1)).alias("approx_symbols"),
        F.sum("_n").cast("long").alias("n_ticks"),
    )


def approx_price_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol and day: approximate median and 95th percentile of trade price."""
    q = F.percentile_approx("price", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    return (
        trades.groupBy(*SYMBOL_KEYS, F.to_date("ts").alias("day"))
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("trades"))
        .select(*SYMBOL_KEYS, "day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "trades")
    )


def top_symbols(ticks: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` symbols with the most tick rows.

    Counts per (day, symbol) come from a hash aggregation with map-side
    combining, so a hot symbol costs one partial count per input split; the
    ranking then runs over that small table.  The counts are exact, which is
    within any tolerance an estimate is allowed.
    """
    counts = ticks.groupBy(F.to_date("ts").alias("day"), *SYMBOL_KEYS).agg(
        F.count(F.lit(1)).alias("approx_ticks"))
    w = Window.partitionBy("day").orderBy(F.col("approx_ticks").desc(), "exchange", "symbol")
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", *SYMBOL_KEYS, "approx_ticks")
    )
