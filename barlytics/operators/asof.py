"""As-of joins: what was known at the moment something happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from barlytics import SERIES_KEYS, SYMBOL_KEYS

K = list(SERIES_KEYS)


def with_last_known(events: DataFrame, states: DataFrame, keys: Sequence[str], at: str = "at") -> DataFrame:
    """Add ``known``, the columns of the latest state of the same keys at or before each event; null if none.

    ``events`` and ``states`` have the keys and the time ``at``; at most one state per
    keys and time.  Both are read twice, and both are cut into days, so a key with very many events is spread over
    as many tasks as it has days.  A small table of each day's last state carries what is
    known into the days after it.
    """
    keys = list(keys)
    day = F.to_date(at).alias("_day")
    held = [c for c in states.columns if c not in keys]
    state = F.struct(*held)
    last = states.groupBy(*keys, day).agg(F.max_by(state, at).alias("known"))
    days = events.groupBy(*keys, day).agg(F.lit(None).cast(last.schema["known"].dataType).alias("known"))
    known_by_day = last.unionByName(days).groupBy(*keys, "_day").agg(F.first("known", ignorenulls=True).alias("known"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = known_by_day.withColumn("known", F.last("known", ignorenulls=True).over(before)).where("known is not null")

    event = F.struct(*[c for c in events.columns if c not in keys])
    rows = events.select(*keys, day, F.col(at).alias("_at"), F.lit(2).alias("_order"), event.alias("event"))
    rows = rows.unionByName(states.select(*keys, day, F.col(at).alias("_at"), F.lit(1).alias("_order"), state.alias("known")), True)
    rows = rows.unionByName(carried.select(*keys, "_day", F.col("_day").cast("timestamp_ntz").alias("_at"), F.lit(0).alias("_order"), "known"), True)
    so_far = Window.partitionBy(*keys, "_day").orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("known", F.last("known", ignorenulls=True).over(so_far)).where("event is not null").select(
        *keys, "event.*", "known")


def trade_context(trades: DataFrame, signals: DataFrame) -> DataFrame:
    """Each trade with the label of the last bar that had ended by then, once per stored series of its symbol."""
    ended = F.col("ts") + F.make_dt_interval(mins="interval_min")
    states = signals.select(*K, ended.alias("at"), "ts", "signal", "close")
    traded = trades.join(signals.select(*K).distinct(), list(SYMBOL_KEYS)).select(*K, F.col("ts").alias("at"), "seq", "price")
    return with_last_known(traded, states, K).select(
        "seq", *K, F.col("at").alias("ts"), "price", F.col("known.ts").alias("bar_ts"), F.col("known.signal").alias("signal"),
        F.col("known.close").alias("signal_close"))
