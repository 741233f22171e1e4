"""The market around a series: exchange indices, symbols that move alike, and changes of volatility."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from barlytics import SERIES_KEYS, SYMBOL_KEYS
from barlytics.functions.numeric import finite_or_null
from barlytics.operators.bars import bucket_start, series_window
from barlytics.session import ensure_checkpoint_dir

K, S = list(SERIES_KEYS), list(SYMBOL_KEYS)


def priced(trades: DataFrame) -> DataFrame:
    """Trades at a finite price above 0."""
    return trades.where(finite_or_null("price") > 0)


def market_index(trades: DataFrame, minutes: int = 15) -> DataFrame:
    """Per exchange, 100 times the mean growth of all its symbols' prices since its first trades.

    A symbol without new trades keeps its price and counts with a growth of 1.  So only
    symbols that traded need a row: they add what they differ from 1.
    """
    last = priced(trades).groupBy(*S, bucket_start("ts", minutes).alias("bucket")).agg(
        F.max_by("price", F.struct("ts", "seq")).alias("price"))
    before = F.lag("price").over(Window.partitionBy(*S).orderBy("bucket"))
    moved = last.withColumn("before", before).groupBy("exchange", "bucket").agg(
        F.sum(F.col("price") / F.col("before") - 1).alias("moved"), F.count_if(F.col("before").isNull()).alias("joined"))
    order = Window.partitionBy("exchange").orderBy("bucket")
    counted = moved.withColumn("n_symbols", F.sum("joined").over(order))
    growth = 1 + F.coalesce("moved", F.lit(0.0)) / (F.col("n_symbols") - F.col("joined"))
    grown = F.when(F.col("n_symbols") > F.col("joined"), F.log(growth)).otherwise(0.0)
    return counted.select("exchange", (F.col("bucket") + F.make_dt_interval(mins=F.lit(minutes))).alias("ts"),
                          (100 * F.exp(F.sum(grown).over(order))).alias("index_value"), "n_symbols")


def daily_changes(trades: DataFrame) -> DataFrame:
    """Per symbol and date with trades, the last price over that of its date before, less 1."""
    last = priced(trades).groupBy(*S, F.to_date("ts").alias("day")).agg(F.max_by("price", F.struct("ts", "seq")).alias("price"))
    before = F.lag("price").over(Window.partitionBy(*S).orderBy("day"))
    return last.withColumn("change", F.col("price") / before - 1).where("change is not null").select(*S, "day", "change")


def correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Days in common and Pearson correlation of each row of ``x`` with each of ``y``; NaN marks missing days.

    The third result marks pairs of which one hardly varies, so that rounding decides about it.
    """
    seen_x, seen_y = ~np.isnan(x), ~np.isnan(y)
    a, b, p, q = np.where(seen_x, x, 0), np.where(seen_y, y, 0), seen_x.astype(float), seen_y.astype(float)
    n, sum_a, sum_b, squares_a, squares_b = p @ q.T, a @ q.T, p @ b.T, a**2 @ q.T, p @ (b**2).T
    spread_a, spread_b = n * squares_a - sum_a**2, n * squares_b - sum_b**2
    unsure = (spread_a <= 1e-9 * n * squares_a) | (spread_b <= 1e-9 * n * squares_b)
    with np.errstate(all="ignore"):
        return n, (n * (a @ b.T) - sum_a * sum_b) / np.sqrt(spread_a * spread_b), unsure


def exact_correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Correlation of each row of ``x`` with the same row of ``y`` over their common days; NaN if one never varies there."""
    common = ~np.isnan(x) & ~np.isnan(y)
    centred, varies = [], np.ones(len(x), dtype=bool)
    for v in (x, y):
        varies &= np.where(common, v, -np.inf).max(axis=1) > np.where(common, v, np.inf).min(axis=1)
        mean = np.where(common, v, 0).sum(axis=1) / np.maximum(1, common.sum(axis=1))
        centred.append(np.where(common, v - mean[:, None], 0))
    a, b = centred
    with np.errstate(all="ignore"):
        r = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    return np.where(varies, r, np.nan)


def best_partners(x: np.ndarray, y: np.ndarray, itself: np.ndarray, most: int, least_days: int, pairs: int = 50_000):
    """For rows of ``x`` the ``most`` rows of ``y`` that correlate best, ties by their order: row, partner, days, correlation.

    ``itself`` is the row of ``y`` that is the same symbol, or -1.  Matrix products find
    the few pairs that can be among the best; only these are computed exactly, ``pairs`` at a time.
    """
    n, near, unsure = correlations(x, y)
    allowed = n >= least_days
    allowed[np.flatnonzero(itself >= 0), itself[itself >= 0]] = False
    near = np.where(allowed & ~unsure, near, -np.inf)
    # Rounding may change the order of near ties, so all of them are computed anew.
    limit = np.partition(near, -most, axis=1)[:, -most] - 1e-6 if near.shape[1] > most else np.full(len(x), -np.inf)
    row, other = np.nonzero(allowed & (unsure | (near >= limit[:, None])))
    r = np.concatenate([np.empty(0), *(exact_correlations(x[row[k:k + pairs]], y[other[k:k + pairs]])
                                       for k in range(0, len(row), pairs))])
    row, other, r = row[~np.isnan(r)], other[~np.isnan(r)], r[~np.isnan(r)]
    order = np.lexsort((other, -r, row))
    row, other, r = row[order], other[order], r[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[best], other[best], n[row[best], other[best]].astype(int), r[best]


SIMILAR = "exchange string, symbol string, other_exchange string, other_symbol string, n_days long, correlation double"


def similar_symbols(trades: DataFrame, most: int = 5, least_days: int = 20, block: int = 4000) -> DataFrame:
    """For each symbol the ``most`` others whose daily changes correlate best with its own.

    Symbols are dealt to blocks of about ``block``.  Each pair of blocks is compared by
    matrix products in one task, which returns only the best few of each symbol, so pairs
    are never rows.  The result is exact.
    """
    ensure_checkpoint_dir(trades.sparkSession)
    changes = daily_changes(trades).select(*S, F.unix_date("day").alias("day"), "change").checkpoint()  # few rows, read several times
    days = np.array(sorted(r["day"] for r in changes.select("day").distinct().collect()))
    vectors = changes.groupBy(*S).agg(F.collect_list(F.struct("day", "change")).alias("c"))
    # A symbol whose changes are all equal correlates with none.
    vectors = vectors.select(*S, F.col("c.day").alias("days"), F.col("c.change").alias("changes")).where(
        (F.size("days") >= least_days) & (F.array_min("changes") < F.array_max("changes")))
    blocks = 1 + changes.select(*S).distinct().count() // block
    dealt = vectors.withColumn("own", F.pmod(F.xxhash64(*S), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    columns = [c.split()[0] for c in SIMILAR.split(", ")]

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        out = np.full((len(rows), len(days)), np.nan)
        at = np.searchsorted(days, np.concatenate(rows["days"].tolist()))
        out[np.repeat(np.arange(len(rows)), rows["days"].map(len)), at] = np.concatenate(rows["changes"].tolist())
        return out

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values(S)
        left, right = pair[pair["asks"]], pair[~pair["asks"]]
        if not len(left) or not len(right):  # a block without symbols
            return pd.DataFrame(columns=columns)
        x, y, found = matrix(left), matrix(right), []
        # A block compared with itself has the same symbols in the same order on both sides.
        itself = np.arange(len(x)) if pair["own"].iloc[0] == pair["other"].iloc[0] else np.full(len(x), -1)
        for k in range(0, len(x), 64):  # arrays of pairs stay small enough for the processor's cache
            row, other, n, r = best_partners(x[k:k + 64], y, itself[k:k + 64], most, least_days)
            names = [side[c].to_numpy()[at] for side, at in ((left, row + k), (right, other)) for c in S]
            found.append(pd.DataFrame(dict(zip(columns, [*names, n, r]))))
        return pd.concat(found)

    asking = dealt.withColumns({"other": every, "asks": F.lit(True)})
    asked = dealt.withColumnRenamed("own", "other").withColumns({"own": every, "asks": F.lit(False)})
    best = asking.unionByName(asked).groupBy("own", "other").applyInPandas(compare, SIMILAR)
    order = Window.partitionBy(*S).orderBy(F.desc("correlation"), "other_exchange", "other_symbol")
    return best.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= most).drop("_rank")


def stretches(returns: np.ndarray, critical: float = 1.358) -> list[tuple[int, int]]:
    """Cut returns where their cumulated squares leave the straight line by more than chance allows."""
    found, open_ = [], [(0, len(returns))]
    while open_:
        start, end = open_.pop()
        squares = np.cumsum(returns[start:end] ** 2)
        size = end - start
        away = np.abs(squares / squares[-1] - np.arange(1, size + 1) / size) if squares[-1] > 0 else np.zeros(size)
        cut = int(away.argmax()) + 1
        if math.sqrt(size / 2) * away.max() > critical and cut < size:
            open_ += [(start + cut, end), (start, start + cut)]
        else:
            found.append((start, end))
    return found


BREAKS = "exchange string, symbol string, interval_min int, from_ts timestamp_ntz, to_ts timestamp_ntz, n_returns long, volatility double"


def volatility_breaks(bars: DataFrame) -> DataFrame:
    """Per series, the stretches between lasting changes of its volatility.

    A series has at most one bar a minute, so its returns fit in one task.
    """
    back = F.lag("close").over(series_window())
    returns = bars.where("close > 0").select(*K, "ts", F.log(F.col("close") / back).alias("r")).where("r is not null")

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("ts")
        r, ts = series["r"].to_numpy(), series["ts"].to_numpy()
        rows = [(*series.iloc[0][K], ts[a], ts[b - 1], b - a, math.sqrt((r[a:b] ** 2).mean())) for a, b in stretches(r)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in BREAKS.split(", ")])

    return returns.groupBy(*K).applyInPandas(cut, BREAKS)
