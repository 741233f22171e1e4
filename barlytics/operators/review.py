"""Look back at the strategy: its trades, its past advice, and the bars against the trades of the market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from barlytics import SERIES_KEYS
from barlytics.functions.rules import BUY, NO_DATA, SELL
from barlytics.operators.bars import latest_revision, series_window
from barlytics.operators.signals import signal_report, signal_table
from barlytics.operators.ticks import minute_bars
from barlytics.schemas import PRICE_COLUMNS

K = list(SERIES_KEYS)


def strategy_trades(signals: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every trade that labels, stops and quantities (``qty``) would have made, one at a time per series.

    A BUY bar with a quantity opens a trade at its close. A later bar ends it when it is
    SELL, or closes at or below the stop of the bar before it. Whether a bar can open or
    end a trade does not depend on the trade, so running counts replace a loop: a bar that
    can do only one of the two settles the state, and one that can do both flips it.
    """
    series = series_window(keys)
    upto = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sell = F.col("signal") == SELL
    stopped = F.col("close") <= F.lag("trailing_stop").over(series)
    can = lambda rule: F.coalesce(F.col("close").isNotNull() & rule, F.lit(False))
    turns = (
        signals.select(
            *keys, "ts", "close", "qty", can((F.col("signal") == BUY) & F.col("qty").isNotNull()).alias("opens"),
            can(sell | stopped).alias("ends"), F.when(sell, "SELL").otherwise("STOP").alias("reason"))
        .where("opens or ends")
        .withColumn("flips", F.count(F.when(F.col("opens") & F.col("ends"), 1)).over(upto))
        .withColumn("settled", F.last(F.when(F.col("opens") != F.col("ends"), F.struct("opens", "flips")), True).over(upto))
    )
    since = F.col("flips") - F.coalesce("settled.flips", F.lit(0))
    held = F.coalesce("settled.opens", F.lit(False)) != (since % 2 == 1)
    changes = (
        turns.withColumn("held", held).withColumn("before", F.coalesce(F.lag("held").over(series), F.lit(False)))
        .where("held != before")
    )
    after = lambda name: F.lead(name).over(series)
    return (
        changes.withColumns({"exit_ts": after("ts"), "exit_price": after("close"), "exit": after("reason")}).where("held")
        .select(*keys, F.col("ts").alias("entry_ts"), F.col("close").alias("entry_price"), "qty", "exit_ts", "exit_price",
                F.coalesce("exit", F.lit("OPEN")).alias("reason"),
                (F.col("qty") * (F.col("exit_price") - F.col("close"))).alias("profit"))
    )


def needed_days(runs: DataFrame, bar_history: DataFrame) -> DataFrame:
    """Per run, the days that can hold the newest ``reach`` bars stored when it started.

    Bars are counted per day and day of their first load, so a run meets a few rows a day.
    Days count as stored only when they and the load lie wholly before the run; older
    days are left out once these hold ``reach`` bars.
    """
    first_loads = bar_history.groupBy(*K, "ts").agg(F.to_date(F.min("loaded_at")).alias("known"))
    days = first_loads.groupBy(*K, F.to_date("ts").alias("day"), "known").agg(F.count("*").alias("n"))
    start = F.to_date("started_at")
    sure = F.when((F.col("day") < start) & (F.col("known") < start), F.col("n")).otherwise(0)
    newer = Window.partitionBy("run_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        runs.join(days, K).where(F.col("day") <= start).groupBy(*runs.columns, "day").agg(F.sum(sure).alias("n"))
        .withColumn("newer", F.coalesce(F.sum("n").over(newer), F.lit(0))).where("newer < reach").drop("n", "newer")
    )


def past_signals(fetch_runs: DataFrame, bar_history: DataFrame, bars_per_page: int = 120) -> DataFrame:
    """What each fetch run's bars advised when it started, and what they advise with later loads.

    A run meets only the rows of its own series and of the days it can need, and only its newest
    bars, as many as it asked for, go through the indicators. Both views of a run share one pass.
    """
    reach = F.greatest("pages_requested", F.lit(1)) * bars_per_page
    runs = fetch_runs.select("run_id", *K, "started_at", reach.alias("reach"))
    stored = F.col("loaded_at") <= F.col("started_at")
    views = F.explode(F.when(stored, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(1))))
    rows = bar_history.withColumn("day", F.to_date("ts")).join(needed_days(runs, bar_history), [*K, "day"])
    rows = rows.where("ts <= started_at").withColumn("later", views)
    by_run = ["run_id", "later", "reach"]
    newest = F.row_number().over(Window.partitionBy(*by_run).orderBy(F.desc("ts")))
    bars = latest_revision(rows, by_run).withColumn("place", newest).where("place <= reach")
    report = signal_report(signal_table(bars, by_run), by_run)
    view = lambda later: F.first(F.when(F.col("later") == later, F.struct("n_bars", "ts", "signal", "close", "atr14", "qty")), True)
    found = fetch_runs.select("run_id", *K).join(
        report.groupBy("run_id").agg(view(0).alias("then"), view(1).alias("now")), "run_id", "left")
    signal, now = (F.coalesce(f"{v}.signal", F.lit(NO_DATA)) for v in ("then", "now"))
    return found.select(
        "run_id", *K, F.coalesce("then.n_bars", F.lit(0).cast("long")).alias("n_bars"), "then.ts", signal.alias("signal"),
        "then.close", "then.atr14", "then.qty", F.col("now.ts").alias("ts_now"), now.alias("signal_now"),
        F.col("now.close").alias("close_now"), (signal != now).alias("changed"))


def traded_spans(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Prices, volume and number of the trades in each bar's span; no row where there are none.

    Bars start on whole minutes, so trades are first combined to minutes, which also
    thins out a busy symbol before it moves. Each bar then meets the minutes it covers.
    """
    minutes = minute_bars(trades).drop("interval_min").withColumnRenamed("ts", "minute")
    covered = F.explode(F.sequence(F.lit(0), F.col("interval_min") - 1))
    spans = bars.select(*K, "ts", covered.alias("offset")).withColumn("minute", F.col("ts") + F.make_dt_interval(mins="offset"))
    return spans.join(minutes, ["exchange", "symbol", "minute"]).groupBy(*K, "ts").agg(
        F.min_by("open", "minute").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "minute").alias("close"), F.sum("volume").alias("volume"), F.sum("amount").alias("amount"),
        F.sum("ticks").alias("n_trades"))


def bars_against_trades(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Each bar with the prices and volume of the trades in its span, and whether the prices agree."""
    traded = traded_spans(bars, trades).drop("amount").withColumnsRenamed(
        {c: f"trade_{c}" for c in ("open", "high", "low", "close", "volume")})
    prices = ("open", "high", "low", "close")
    same = F.lit(True)
    for c in prices:
        same &= F.col(c).eqNullSafe(F.col(f"trade_{c}"))
    return bars.join(traded, [*K, "ts"], "left").select(
        *K, "ts", *prices, "volume", F.coalesce("n_trades", F.lit(0).cast("long")).alias("n_trades"),
        *[f"trade_{c}" for c in (*prices, "volume")], F.when(F.col("n_trades") > 0, same).alias("agrees"))


def overlapping_fetches(run_bars: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per fetch run, how many of its bars an earlier run of the series had, and how many of those came back changed.

    The runs that fetched the same bar are neighbours in one small window, so no run is
    joined with another.
    """
    runs = fetch_runs.select("run_id", *K, "started_at")
    same_bar = Window.partitionBy(*K, "ts").orderBy("started_at", "run_id")
    values = F.struct(*PRICE_COLUMNS)
    before = run_bars.join(runs, "run_id").withColumn("_before", F.lag(values).over(same_bar))
    changed = F.lit(False)
    for c in PRICE_COLUMNS:
        changed |= ~F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    repeated = F.col("_before").isNotNull()
    counts = before.groupBy("run_id").agg(
        F.count("*").alias("n_bars"), F.count_if(repeated).alias("n_repeated"), F.count_if(repeated & changed).alias("n_changed"))
    none = F.lit(0).cast("long")
    return runs.join(counts, "run_id", "left").select(
        "run_id", *K, *[F.coalesce(c, none).alias(c) for c in ("n_bars", "n_repeated", "n_changed")])
