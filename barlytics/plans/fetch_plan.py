"""What is still to fetch for every watchlist request.

Landed pages form a walk: it starts at the page that answers an empty cursor, and the last
record of each page gives the cursor of the next. Requests of one series share its walk,
so it is followed once per series, with one join per step up to the longest request.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from barlytics import SERIES_KEYS
from barlytics.operators.bars import normalize_request
from barlytics.session import ensure_checkpoint_dir
from barlytics.sources import pages as P
from barlytics.sources.tables import read_table

K = list(SERIES_KEYS)


def answers(pages: DataFrame, page_id: str, *more: str) -> DataFrame:
    """What a walk needs of each page; ``at_end`` marks an answer that holds no older bars."""
    at_end = (F.col("status") == 200) & F.col("output2").isNotNull() & (F.col("n_records") == 0)
    return P.decode_pages(pages).select(
        *K, "keyb", "fetched_at", F.col(page_id).alias("id"), "ok", at_end.alias("at_end"), "next",
        P.last_record_cursor(F.col("output2"), F.col("interval_min")).alias("cursor"), *more).checkpoint()


def walks(series: DataFrame, pages: DataFrame) -> DataFrame:
    """Per series, the cursor and next flag after each page of its walk, in order."""
    frontier = series.select(*K, "wanted", F.lit("").alias("keyb"), F.lit(0).alias("step"), F.array().cast("array<string>").alias("seen"))
    steps = []
    while not steps or not steps[-1].isEmpty():
        steps.append(frontier.join(pages, [*K, "keyb"]).select(
            *K, "wanted", (F.col("step") + 1).alias("step"), F.array_append("seen", F.col("keyb")).alias("seen"),
            "page.cursor", "page.next").checkpoint())
        frontier = steps[-1].where("step < wanted and not array_contains(seen, cursor)").withColumn("keyb", F.col("cursor"))
    return reduce(DataFrame.unionByName, steps).groupBy(*K).agg(
        F.array_sort(F.collect_list(F.struct("step", "cursor", "next"))).alias("walk"))


def plan_fetches(watchlist: DataFrame, quote_pages: DataFrame, archive_pages: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per request: pages landed, pages left, and the cursor and next flag to go on with."""
    ensure_checkpoint_dir(watchlist.sparkSession)
    fetched = answers(quote_pages, "page_id", "run_id", "page_no")
    archived = answers(archive_pages, "archive_id")
    counted = P.usable_pages(fetched, fetch_runs).withColumn("archived", F.lit(0)).unionByName(
        archived.where("ok").withColumn("archived", F.lit(1)), allowMissingColumns=True)
    pages = counted.groupBy(*K, "keyb").agg(F.max(F.struct("fetched_at", "archived", "id", "cursor", "next")).alias("page"))
    ends = fetched.unionByName(archived, allowMissingColumns=True).where("at_end").select(*K, "keyb", "at_end").distinct()

    requests = normalize_request(watchlist).select("watch_id", *K, F.greatest("pages", F.lit(1)).alias("wanted"))
    walked = walks(requests.groupBy(*K).agg(F.max("wanted").alias("wanted")), pages.checkpoint())
    reached = requests.join(walked, K, "left").withColumn("landed", F.when(F.col("walk").isNull(), 0).otherwise(F.least("wanted", F.size("walk"))))
    last = lambda name: F.when(F.col("landed") == 0, "").otherwise(F.get("walk", F.col("landed") - 1)[name]).alias(name)
    after = reached.select("watch_id", *K, "wanted", "landed", last("cursor"), last("next")).withColumnRenamed("cursor", "keyb")
    left = F.when(F.col("at_end"), 0).otherwise(F.col("wanted") - F.col("landed"))
    goes_on = (left > 0) & F.col("keyb").isNotNull()
    return after.join(ends, [*K, "keyb"], "left").select(
        "watch_id", *K, F.col("landed").cast("int").alias("pages_landed"), left.cast("int").alias("pages_left"),
        F.when(goes_on, F.col("keyb")).alias("keyb"), F.when(goes_on, F.col("next")).alias("next_value"))


def fetch_plan(spark: SparkSession, base: str) -> DataFrame:
    """The fetches still to make for the watchlist in ``base``."""
    return plan_fetches(*(read_table(spark, base, t) for t in ("watchlist", "quote_pages", "archive_pages", "fetch_runs")))
