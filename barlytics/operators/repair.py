"""Mend stored bars with fetched ones, or with bars built from trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from barlytics import SERIES_KEYS
from barlytics.operators.bars import bar_gaps
from barlytics.operators.review import traded_spans
from barlytics.schemas import PRICE_COLUMNS

K = list(SERIES_KEYS)


def is_sound() -> Column:
    """All four prices are there and above zero, and open and close lie within low to high."""
    inside = F.lit(True)
    for c in ("open", "close"):
        inside &= F.col(c).between(F.col("low"), F.col("high"))
    return F.coalesce(inside & (F.least("open", "high", "low", "close") > 0), F.lit(False))


def missing_bars(bars: DataFrame) -> DataFrame:
    """Series and times of the bars that the holes inside trading days lack."""
    steps = F.explode(F.sequence(F.lit(1), F.col("missing").cast("int"))).alias("step")
    holes = bar_gaps(bars).where("missing > 0").select(*K, "prev_ts", steps)
    return holes.select(*K, (F.col("prev_ts") + F.make_dt_interval(mins=F.col("step") * F.col("interval_min"))).alias("ts"))


def repaired_bars(bars: DataFrame, fetched: DataFrame, trades: DataFrame) -> DataFrame:
    """Every stored or missing bar with sound prices where any source has them, and its ``origin``.

    Sound bars stay (``store``). Others are replaced whole by a sound fetched bar (``pages``),
    else by a sound bar of the trades in their span (``ticks``). A stored bar that neither can
    mend keeps its values (``broken``); a missing one stays missing. Only bars that need it
    meet the other sources. ``bars`` is read several times, so pass it saved.
    """
    whole = F.struct(*PRICE_COLUMNS)
    wanted = bars.where(~is_sound()).select(*K, "ts", whole.alias("own")).unionByName(missing_bars(bars), allowMissingColumns=True)
    pages = fetched.where(is_sound()).select(*K, "ts", whole.alias("page"))
    spans = traded_spans(wanted.select(*K, "ts"), trades).where(is_sound()).select(*K, "ts", whole.alias("traded"))
    mended = wanted.join(pages, [*K, "ts"], "left").join(spans, [*K, "ts"], "left").select(
        *K, "ts", F.coalesce("page", "traded", "own").alias("bar"),
        F.when(F.col("page").isNotNull(), "pages").when(F.col("traded").isNotNull(), "ticks").otherwise("broken").alias("origin"))
    kept = bars.where(is_sound()).select(*K, "ts", *PRICE_COLUMNS, F.lit("store").alias("origin"))
    return kept.unionByName(mended.where("bar is not null").select(*K, "ts", "bar.*", "origin"))
