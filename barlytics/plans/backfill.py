"""Backfill walk: page backwards through landed history, series by series.

The landed responses stand in for the quote service: a request is a series
and a cursor (``keyb``), and its answer is the newest ok page landed for
that request.  Every series starts from a fresh request (empty cursor) and
follows each answer's cursor -- its last record's time minus one interval --
to the next request, until the answer reaches the target start, the
history ends (no records, no cursor) or the next answer has not landed yet
(the cursor to fetch is reported).

Each step is one join of the frontier (one row per series still walking)
with the answers keyed by (series, cursor); the frontier is checkpointed
every step so the plan never grows.  A page that reaches no older record
ends its walk with the status ``no_progress``, so every walk ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barlytics import SERIES_KEYS
from barlytics.session import ensure_checkpoint_dir
from barlytics.sources import pages as P
from barlytics.sources.tables import read_table

K = list(SERIES_KEYS)
STEP_COLUMNS = (*K, "step", "keyb", "page_id", "run_id", "records", "oldest_ts", "newest_ts",
                "next_keyb", "next_value", "status")


def landed_answers(quote_pages: DataFrame) -> DataFrame:
    """Per series and request cursor, the newest ok landed page answering it."""
    decoded = P.decode_pages(quote_pages).where(F.col("ok"))
    times = F.transform("output2", lambda r: P.parse_compact_time(r["tymd"], r["xhms"]))
    answers = decoded.select(
        *K, "keyb", "page_id", "run_id", "fetched_at", "n_records", "next",
        F.array_min(times).alias("oldest_ts"), F.array_max(times).alias("newest_ts"),
        P.last_record_cursor(F.col("output2"), F.col("interval_min")).alias("cursor"),
    )
    newest = Window.partitionBy(*K, "keyb").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return answers.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r", "fetched_at")


def backfill_walk(spark: SparkSession, quote_pages: DataFrame, target_start: str | None = None,
                  days: int | None = None) -> DataFrame:
    """Every step of every series' walk back through landed history.

    A walk ends at ``target_start``, or else ``days`` before the series' newest
    record; with neither it goes as far back as pages have landed.
    """
    ensure_checkpoint_dir(spark)
    answers = landed_answers(quote_pages).checkpoint()
    given = F.lit(target_start).cast("timestamp_ntz")
    target = F.col("_target") if days is None else F.coalesce("_target", F.col("newest_ts") - F.make_dt_interval(F.lit(days)))
    frontier = (answers.where(F.col("keyb") == "").select(*K).distinct()
                .withColumn("keyb", F.lit("")).withColumn("step", F.lit(1))
                .withColumn("_prev_oldest", F.lit(None).cast("timestamp_ntz")).withColumn("_target", given))
    steps = []
    while True:
        frontier = frontier.checkpoint()
        if frontier.isEmpty():
            break
        hit = frontier.join(answers, [*K, "keyb"], "left")
        status = (
            F.when(F.col("page_id").isNull(), F.lit("not_landed"))
            .when(F.col("oldest_ts") >= F.col("_prev_oldest"), F.lit("no_progress"))
            .when(F.col("oldest_ts") <= target, F.lit("reached_target"))
            .when(F.col("cursor").isNull(), F.lit("history_start"))
            .otherwise(F.lit("continue"))
        )
        step = hit.select(
            *K, "step", "keyb", "page_id", "run_id", F.col("n_records").cast("long").alias("records"),
            "oldest_ts", "newest_ts", F.col("cursor").alias("next_keyb"), F.col("next").alias("next_value"),
            status.alias("status"), target.alias("_target"),
        ).checkpoint()
        steps.append(step)
        frontier = step.where(F.col("status") == "continue").select(
            *K, F.col("next_keyb").alias("keyb"), (F.col("step") + 1).alias("step"),
            F.col("oldest_ts").alias("_prev_oldest"), "_target")
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out.select(*STEP_COLUMNS)


def backfill_history(spark: SparkSession, base: str, target_start: str | None = None, days: int = 60) -> DataFrame:
    """Walk each series back to ``target_start``, or else to ``days`` before its newest record.

    Pages archived outside fetch runs answer older cursors; their ``page_id`` is the
    archive's and their ``run_id`` is null.
    """
    archived = read_table(spark, base, "archive_pages").withColumnRenamed("archive_id", "page_id")
    pages = read_table(spark, base, "quote_pages").unionByName(archived, allowMissingColumns=True)
    return backfill_walk(spark, pages, target_start, days)
