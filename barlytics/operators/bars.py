"""Bar-table operators: the clean store view, positions, changes, gaps,
resampling, appends and watchlist lookups.

Per-series work in time order is one window per series: a single shuffle and
sort that chained operators share. A series cannot outgrow a task, since its bars
are at least a minute apart: about 98,000 a year within trading hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from barlytics import SERIES_KEYS
from barlytics.functions.numeric import finite_or_null, parse_decimal
from barlytics.schemas import PRICE_COLUMNS

EPOCH = "1970-01-01 00:00:00"


def series_window(keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> Window:
    """Window over one series in time order."""
    return Window.partitionBy(*keys).orderBy(ts)


def trailing(n: int, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> Window:
    """This bar and the ``n - 1`` bars before it; windows count bars, not time."""
    return series_window(keys, ts).rowsBetween(-(n - 1), 0)


def latest_revision(bar_history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One bar per series and ``ts``: the latest load wins, ties by higher ``row_id``.

    NaN and infinite prices or volumes become NULL.  A window over the series ordered by
    ``(ts, loaded_at desc, row_id desc)`` keeps the first row of each ``ts``;
    its output is clustered by series and sorted by ``ts``, which the
    per-series indicator windows then reuse with no further shuffle.
    """
    kept = (*PRICE_COLUMNS, "source", "loaded_at", "row_id")
    order = Window.partitionBy(*keys).orderBy(
        F.col("ts"), F.col("loaded_at").desc(), F.col("row_id").desc()
    )
    return (
        bar_history.withColumn("_prev_ts", F.lag("ts").over(order))
        .where(F.col("_prev_ts").isNull() | (F.col("_prev_ts") != F.col("ts")))
        .select(
            *keys, "ts",
            *[finite_or_null(c).alias(c) for c in PRICE_COLUMNS],
            *kept[len(PRICE_COLUMNS):],
        )
    )


def store_bars(bar_history: DataFrame) -> DataFrame:
    """The clean bar view of a stored bar table (see :func:`latest_revision`)."""
    return latest_revision(bar_history)


def bar_positions(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> DataFrame:
    """0-based position of each bar in time order within its series."""
    return bars.withColumn("pos", (F.row_number().over(series_window(keys, ts)) - 1).cast("long"))


def bar_changes(bars: DataFrame, col: str = "close", n: int = 1,
                keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> DataFrame:
    """The value ``n`` bars back and the change since then (``prev_close``, ``close_change``)."""
    prev = F.lag(col, n).over(series_window(keys, ts))
    return bars.withColumn(f"prev_{col}", prev).withColumn(f"{col}_change", F.col(col) - F.col(f"prev_{col}"))


def micros_of_day(t: Column) -> Column:
    return (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * 1_000_000 + (
        F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (zone-less timestamps), whatever the session's time zone."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.date_diff(e, s).cast("long") * 86_400_000_000 + micros_of_day(e) - micros_of_day(s)


def bar_gaps(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS, ts: str = "ts") -> DataFrame:
    """Holes inside a trading day: consecutive bars further apart than one interval.

    ``missing`` is the number of whole intervals that fit in the hole.  Pairs
    on different calendar dates (overnight, weekends) are not gaps.
    """
    step = F.col("interval_min").cast("long") * F.lit(60_000_000)
    d = micros_between("prev_ts", ts)
    pairs = bars.select(*keys, ts).withColumn("prev_ts", F.lag(ts).over(series_window(keys, ts)))
    return (
        pairs
        .where(F.col("prev_ts").isNotNull()
               & (F.to_date("prev_ts") == F.to_date(ts))
               & (d > step))
        .select(*keys, "prev_ts", ts, (F.floor(d / step) - 1).cast("long").alias("missing"))
    )


def bucket_start(ts: str | Column, minutes: int | Column) -> Column:
    """Start of the ``minutes``-wide bucket holding ``ts``, aligned to 1970-01-01 00:00."""
    t = F.col(ts) if isinstance(ts, str) else ts
    n = F.lit(minutes) if isinstance(minutes, int) else minutes
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    since = F.date_diff(t, epoch) * 1440 + F.hour(t) * 60 + F.minute(t)
    return epoch + F.make_dt_interval(mins=(F.floor(since / n) * n).cast("int"))


def resample_bars(bars: DataFrame, source_intervals: Sequence[int] = (1, 5),
                  targets: Sequence[int] = (15, 30, 60)) -> DataFrame:
    """Roll fine bars up into coarser, epoch-aligned bars.

    Each source bar is tagged with every target width and the result is one
    aggregation keyed by (series, target, bucket): a single shuffle, with
    map-side partial aggregation so a busy series is combined before it
    moves.  open is the earliest bar's open and close the latest bar's close;
    empty buckets give no row.
    """
    src = bars.where(F.col("interval_min").isin(list(source_intervals)))
    tagged = src.select(
        "exchange", "symbol", F.col("interval_min").alias("source_interval"), "ts",
        *PRICE_COLUMNS,
        F.explode(F.array(*[F.lit(t) for t in targets])).alias("target"),
    ).withColumn("bucket", bucket_start("ts", F.col("target")))
    return (
        tagged.groupBy("exchange", "symbol", "source_interval", "target", "bucket")
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("amount").alias("amount"),
            F.count(F.lit(1)).alias("n_source"),
        )
        .select(
            "exchange", "symbol", "source_interval",
            F.col("target").cast("int").alias("interval_min"),
            F.col("bucket").alias("ts"),
            *PRICE_COLUMNS, "n_source",
        )
    )


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates; missing columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def normalize_request(watchlist: DataFrame) -> DataFrame:
    """Watchlist names as the tables spell them: trimmed and upper-cased."""
    name = lambda c: F.upper(F.regexp_replace(c, r"^\s+|\s+\z", "")).alias(c)
    return watchlist.withColumns({c: name(c) for c in ("exchange", "symbol")})


def requested_series(watchlist: DataFrame) -> DataFrame:
    """Distinct series named on the watchlist (a small, bounded table)."""
    return normalize_request(watchlist).select(*SERIES_KEYS).distinct()


def watchlist_bars(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Bars of every series named on the watchlist, each bar once.

    A semi join: the watchlist side is deduplicated first, so a series
    requested many times still contributes each bar once.
    """
    return bars.join(requested_series(watchlist), list(SERIES_KEYS), "left_semi")


def newest_ranks(bars: DataFrame, reach: DataFrame | int, keys: Sequence[str] = SERIES_KEYS,
                 ts: str = "ts") -> DataFrame:
    """Bars of each series ranked newest first (``_rank`` 1 is the newest), up to its reach.

    ``reach`` is a number of bars, or a table of ``keys`` and ``_reach``
    (series absent from it are dropped).
    """
    if isinstance(reach, int):
        staged = bars.withColumn("_reach", F.lit(reach))
    else:
        staged = bars.join(reach.select(*keys, "_reach"), list(keys), "inner")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(ts).desc()))
    return staged.withColumn("_rank", rank).where(F.col("_rank") <= F.col("_reach"))


def recent_bars(bars: DataFrame, watchlist: DataFrame, bars_per_page: int = 120,
                until: str | None = None) -> DataFrame:
    """Per watchlist request, the newest ``bars_per_page * max(pages, 1)`` bars of its series.

    Only requested series are ranked (newest first), and each series keeps
    the ranks up to its largest request before the requests are joined back
    on the series, so repeated requests never pair with a whole series.
    With ``until`` only bars at or before that time count.
    """
    if until is not None:
        bars = bars.where(F.col("ts") <= F.lit(until).cast("timestamp_ntz"))
    req = normalize_request(watchlist).select(
        "watch_id", *SERIES_KEYS,
        (F.greatest(F.col("pages"), F.lit(1)) * F.lit(bars_per_page)).alias("_limit"),
    )
    reach = req.groupBy(*SERIES_KEYS).agg(F.max("_limit").alias("_reach"))
    ranked = newest_ranks(bars.select(*SERIES_KEYS, "ts", "close"), reach, SERIES_KEYS, "ts")
    return (
        req.join(ranked, list(SERIES_KEYS), "inner")
        .where(F.col("_rank") <= F.col("_limit"))
        .select("watch_id", *SERIES_KEYS, "ts", "close")
    )


def normalize_close(frame: DataFrame) -> DataFrame:
    """A bar frame whose closing price is ``close`` and whose prices are finite numbers.

    ``last`` is renamed only where there is no ``close``.  Text becomes a number if it is
    wholly one; NaN and infinite values become NULL.  Other columns stay as they are.
    """
    if "close" not in frame.columns:
        frame = frame.withColumnRenamed("last", "close")
    text = {f.name for f in frame.schema.fields if isinstance(f.dataType, T.StringType)}
    numbers = [c for c in (*PRICE_COLUMNS, "last") if c in frame.columns]
    return frame.withColumns({c: parse_decimal(c) if c in text else finite_or_null(F.col(c).cast("double")) for c in numbers})
