"""Data-quality checks on the stored bars, the instrument list and the watchlist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from barlytics import SERIES_KEYS, SYMBOL_KEYS
from barlytics.operators.bars import micros_between, normalize_request
from barlytics.schemas import PRICE_COLUMNS

PRICES = ("open", "high", "low", "close")
# The trading session the stored bars are laid out on, local time as HHMMSS: 09:30 to 16:00.
SESSION = ("093000", "160000")
_INF = float("inf")


def _finite(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(_INF))


def _nonfinite(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & (F.isnan(x) | (F.abs(x) == F.lit(_INF)))


def _both(a: str, b: str) -> Column:
    return _finite(a) & _finite(b)


def sanity_reasons() -> Column:
    """Comma-separated names of the rules a raw stored bar breaks, or NULL for none.

    nan: a price or the volume is NaN or infinite; null_close: close is NULL;
    nonpositive: a finite price <= 0; high_low: high < low; range: open or
    close outside [low, high]; negative_volume: volume < 0.  Comparisons
    after null_close use only non-null finite values.
    """
    rules = [
        ("nan", _nonfinite("open") | _nonfinite("high") | _nonfinite("low")
         | _nonfinite("close") | _nonfinite("volume")),
        ("null_close", F.col("close").isNull()),
        ("nonpositive", (_finite("open") & (F.col("open") <= 0)) | (_finite("high") & (F.col("high") <= 0))
         | (_finite("low") & (F.col("low") <= 0)) | (_finite("close") & (F.col("close") <= 0))),
        ("high_low", _both("high", "low") & (F.col("high") < F.col("low"))),
        ("range", (_both("open", "low") & (F.col("open") < F.col("low")))
         | (_both("open", "high") & (F.col("open") > F.col("high")))
         | (_both("close", "low") & (F.col("close") < F.col("low")))
         | (_both("close", "high") & (F.col("close") > F.col("high")))),
        ("negative_volume", _finite("volume") & (F.col("volume") < 0)),
    ]
    parts = [F.when(test, F.lit(name)) for name, test in rules]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def bar_sanity_checks(bar_history: DataFrame) -> DataFrame:
    """Every raw stored bar breaking at least one rule, with the rules it breaks."""
    return (
        bar_history.withColumn("reasons", sanity_reasons())
        .where(F.col("reasons").isNotNull())
    )


def _differs(c: str) -> Column:
    """True when the group's values of ``c`` are not all equal (NULL equals NULL, NaN equals NaN)."""
    n = F.count(F.lit(1))
    present = F.count(c)
    return ((present > 0) & (present < n)) | F.coalesce(F.min(c) != F.max(c), F.lit(False))


def conflicting_bar_revisions(bar_history: DataFrame) -> DataFrame:
    """Stored keys loaded more than once, and whether the revisions changed any value.

    A hash aggregation keyed by (series, ts) with map-side combining; the
    change test uses per-column min / max / count, which need no sort.
    """
    changed = _differs(PRICE_COLUMNS[0])
    for c in PRICE_COLUMNS[1:]:
        changed = changed | _differs(c)
    return (
        bar_history.groupBy(*SERIES_KEYS, "ts")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
            changed.alias("changed"),
        )
        .where(F.col("n_rows") > 1)
    )


def series_freshness(bars: DataFrame) -> DataFrame:
    """Per stored series: bars, first and last time, missing closes and latest load.

    Each kept bar is the latest load of its time, so the greatest load time
    over kept bars equals the greatest over every revision.
    """
    return bars.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.when(F.col("close").isNull(), 1)).alias("null_closes"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _micros_of_day(hhmmss: str) -> int:
    return (int(hhmmss[0:2]) * 3600 + int(hhmmss[2:4]) * 60 + int(hhmmss[4:6])) * 1_000_000


def session_coverage(bars: DataFrame, session: tuple[str, str] = SESSION) -> DataFrame:
    """Per series and trading day: the bars present against the bars the session holds.

    A session from ``open`` to ``close`` holds ``ceil(minutes / interval_min)``
    bar starts, on the grid that begins at ``open``.  A bar is on the grid
    when it starts inside the session a whole number of intervals after the
    open; other bars count as off the grid or outside the session, and
    ``missing_bars`` is the grid starts with no bar.  Trading days are the
    dates on which the series' exchange has any bar, and each series is
    reported on every such day from its first to its last bar date, so a
    day without a single bar shows as wholly missing.

    Bars are combined per series and day map-side before the shuffle; the
    exchange calendar is one row per exchange and date, so it stays small
    however many bars there are.
    """
    start, end = (_micros_of_day(t) for t in session)
    tod = micros_between(F.date_trunc("DAY", F.col("ts")), F.col("ts"))
    step = F.col("interval_min").cast("long") * F.lit(60_000_000)
    inside = (tod >= F.lit(start)) & (tod < F.lit(end))
    on_grid = inside & (((tod - F.lit(start)) % step) == 0)
    keys = list(SERIES_KEYS)
    # A series needs all its keys.  Filtering them here gives every branch
    # below the same input, so the bars are shuffled once and reused.
    keyed = bars.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull())
    days = (
        keyed.select(*keys, "ts", F.to_date("ts").alias("trade_date"))
        .groupBy(*keys, "trade_date")
        .agg(
            F.count(F.lit(1)).alias("n_bars"),
            F.count(F.when(on_grid, 1)).alias("on_grid"),
            F.count(F.when(inside & ~on_grid, 1)).alias("off_grid"),
            F.count(F.when(~inside, 1)).alias("outside_session"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    calendar = days.select("exchange", "trade_date").distinct()
    spans = days.groupBy(*keys).agg(F.min("trade_date").alias("_first"), F.max("trade_date").alias("_last"))
    wanted = (
        spans.select(*keys, F.explode(F.sequence("_first", "_last")).alias("trade_date"))
        .join(calendar, ["exchange", "trade_date"], "left_semi")
    )
    expected = F.ceil(F.lit((end - start) / 60_000_000) / F.col("interval_min")).cast("long")
    counts = ("n_bars", "on_grid", "off_grid", "outside_session")
    return (
        wanted.join(days, keys + ["trade_date"], "left")
        .select(*keys, "trade_date", *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts),
                expected.alias("expected_bars"), "first_ts", "last_ts")
        .withColumn("missing_bars", F.col("expected_bars") - F.col("on_grid"))
    )


def uncovered_instruments(instruments: DataFrame, *sources: DataFrame) -> DataFrame:
    """Listed instruments that no source mentions (exact text match on exchange and symbol).

    Each source contributes only its distinct name pairs (aggregated
    map-side), and an anti join keeps the instruments none of them names.
    """
    names = None
    for s in sources:
        pairs = s.select(*SYMBOL_KEYS).distinct()
        names = pairs if names is None else names.unionByName(pairs)
    return instruments.join(names.distinct(), list(SYMBOL_KEYS), "left_anti").select(
        "instrument_id", "exchange", "symbol")


def watchlist_validation(watchlist: DataFrame, instruments: DataFrame) -> DataFrame:
    """Normalised names, listing, repeats and effective page count per request."""
    req = normalize_request(watchlist).withColumnRenamed("exchange", "norm_exchange").withColumnRenamed(
        "symbol", "norm_symbol")
    listed = instruments.select(
        F.col("exchange").alias("norm_exchange"), F.col("symbol").alias("norm_symbol"), F.lit(True).alias("_listed")
    ).distinct()
    first = F.min("watch_id").over(Window.partitionBy("norm_exchange", "norm_symbol", "interval_min"))
    return (
        req.join(listed, ["norm_exchange", "norm_symbol"], "left")
        .select(
            "watch_id", "norm_exchange", "norm_symbol", "interval_min",
            F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
            (F.col("watch_id") > first).alias("duplicate"),
            F.greatest(F.col("pages"), F.lit(1)).alias("pages_effective"),
        )
    )
