"""Landed quote-service pages: decoding, usable pages and page records.

A page is one landed response.  It is *ok* when its status is 200 and its
body decodes to JSON whose ``output2`` is a non-empty list.  A fetch run
asks for ``max(pages_requested, 1)`` pages, each request carrying the cursor
its predecessor implies, so a run's *usable* pages are page 1 onwards up to
the first page that failed or never landed.

Decoding is ``from_json`` with a declared body schema (JVM-side; a truncated
or non-JSON body decodes to NULL fields and marks the page failed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from barlytics.functions.numeric import is_decimal_text, parse_decimal
from barlytics.functions.timefmt import format_compact_time, minutes, parse_compact_time
from barlytics.schemas import PAGE_BODY, RECORD_FIELDS

# Record text fields that carry numbers, and the bar column each becomes.
NUMERIC_FIELDS = (("open", "open"), ("high", "high"), ("low", "low"), ("last", "close"),
                  ("evol", "volume"), ("eamt", "amount"))


def decode_pages(quote_pages: DataFrame) -> DataFrame:
    """Add ``ok``, ``n_records``, ``next`` and the decoded ``output2`` to every page."""
    # Read as an array of one, a body with anything after its object does not decode.
    bodies = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(PAGE_BODY))
    body = F.when(F.size(bodies) == 1, F.get(bodies, F.lit(0)))
    decoded = quote_pages.withColumn("_body", body)
    records = F.col("_body.output2")
    n = F.coalesce(F.when(records.isNotNull(), F.size(records)), F.lit(0))
    return (
        decoded.withColumn("n_records", n.cast("int"))
        .withColumn("ok", (F.col("status") == 200) & (F.col("n_records") > 0))
        .withColumn("ok", F.coalesce(F.col("ok"), F.lit(False)))
        .withColumn("next", F.col("_body.output1.next"))
        .withColumn("output2", records)
        .drop("_body")
    )


def page_status(quote_pages: DataFrame) -> DataFrame:
    """One row per landed page: whether it holds usable data, its record count and next flag."""
    return decode_pages(quote_pages).select(
        "page_id", "run_id", "exchange", "symbol", "interval_min", "page_no", "status", "ok",
        "n_records", "next")


def usable_pages(decoded: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Decoded pages that count for their run: pages 1.. up to the first failed or missing one.

    Per run, pages are ordered by number; a page counts when its number is
    within the run's request, every page number before it landed (dense
    rank equals the page number) and every page up to it is ok (a running
    AND).  Runs are small, so the window over a run is cheap; the join
    brings the requested page count from the run table.
    """
    runs = fetch_runs.select("run_id", F.greatest(F.col("pages_requested"), F.lit(1)).alias("_limit"))
    # Several landed copies of one page number count as ok only if all are ok.
    by_no = Window.partitionBy("run_id", "page_no")
    w = Window.partitionBy("run_id").orderBy("page_no")
    staged = (
        decoded.join(runs, "run_id", "inner")
        .where((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("_limit")))
        .withColumn("_no_ok", F.min(F.col("ok").cast("int")).over(by_no))
        .withColumn("_prefix_ok", F.min("_no_ok").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_dense", F.dense_rank().over(w))
    )
    return staged.where((F.col("_prefix_ok") == 1) & (F.col("_dense") == F.col("page_no"))).drop(
        "_limit", "_no_ok", "_prefix_ok", "_dense")


def page_records(usable: DataFrame) -> DataFrame:
    """One row per ``output2`` element of every usable page, fields as landed text, ``pos`` 0-based."""
    exploded = usable.select(
        "page_id", "run_id", "exchange", "symbol", "interval_min", "page_no",
        F.posexplode("output2").alias("pos", "_r"),
    )
    return exploded.select(
        "page_id", "run_id", "exchange", "symbol", "interval_min", "page_no",
        F.col("pos").cast("int").alias("pos"),
        *[F.col(f"_r.{f}").alias(f) for f in RECORD_FIELDS],
    )


def coerce_numbers(records: DataFrame) -> DataFrame:
    """The six numeric text fields as doubles, plus ``bad_fields``: text present that did not convert."""
    bad = sum(
        (F.when(F.col(src).isNotNull() & parse_decimal(src).isNull(), 1).otherwise(0) for src, _ in NUMERIC_FIELDS),
        F.lit(0),
    )
    return records.select(
        "*", *[parse_decimal(src).alias(f"_{dst}") for src, dst in NUMERIC_FIELDS],
        bad.cast("int").alias("bad_fields"),
    )


def record_times(records: DataFrame) -> DataFrame:
    """Bar time (``tymd`` + ``xhms``), cursor time (``xymd`` + ``xhms``) and a date-mismatch flag."""
    mismatch = F.when(F.col("tymd").isNotNull() & F.col("xymd").isNotNull(), F.col("tymd") != F.col("xymd"))
    return records.select(
        "*",
        parse_compact_time("tymd", "xhms").alias("ts"),
        parse_compact_time("xymd", "xhms").alias("cursor_ts"),
        mismatch.alias("date_mismatch"),
    )


def quarantine_reasons() -> Column:
    """Problems of a record, comma-separated in the order time, open, high, low, last, evol, eamt."""
    time_bad = parse_compact_time("tymd", "xhms").isNull()
    parts = [F.when(time_bad, F.lit("time"))]
    for src, _ in NUMERIC_FIELDS:
        bad = F.col(src).isNull() | ~F.coalesce(is_decimal_text(src), F.lit(False)) | parse_decimal(src).isNull()
        parts.append(F.when(bad, F.lit(src)))
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records with an unusable time or number, and why; clean records do not appear."""
    return records.withColumn("reason", quarantine_reasons()).where(F.col("reason").isNotNull())


def record_bars(records: DataFrame) -> DataFrame:
    """Records with a valid time as bars: ts and the six numbers (bad text NULL)."""
    return (
        records.withColumn("ts", parse_compact_time("tymd", "xhms"))
        .where(F.col("ts").isNotNull())
        .select(
            "page_id", "run_id", "exchange", "symbol", "interval_min", "page_no", "pos", "ts",
            *[parse_decimal(src).alias(dst) for src, dst in NUMERIC_FIELDS],
        )
    )


def last_record_cursor(output2: Column, interval_min: Column) -> Column:
    """Where the next request resumes: the last record's ``xymd`` + ``xhms`` minus one interval."""
    last = F.try_element_at(output2, F.lit(-1))
    t = parse_compact_time(last["xymd"], last["xhms"])
    return format_compact_time(t - minutes(interval_min))
