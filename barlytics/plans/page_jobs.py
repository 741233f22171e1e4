"""Jobs over landed quote pages and fetch runs.

Each takes a session and the folder holding the source tables.  Jobs with
a required output (bar table, quarantine, cursors, files) write below the
session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from barlytics import SERIES_KEYS
from barlytics.operators import ingest as G
from barlytics.operators import signals as S
from barlytics.plans.file_layouts import BAR_FILE_COLUMNS, SIGNAL_FILE_COLUMNS, bar_file_rows, signal_file_rows
from barlytics.schemas import BAR
from barlytics.session import job_dir
from barlytics.sources import pages as P
from barlytics.sources import sinks
from barlytics.sources.tables import read_table

K = list(SERIES_KEYS)

INGESTED_BAR = T.StructType(list(BAR.fields) + [T.StructField("run_id", T.LongType(), True)])


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    return P.decode_pages(read_table(spark, base, "quote_pages"))


def _usable(spark: SparkSession, base: str) -> DataFrame:
    return P.usable_pages(_decoded(spark, base), read_table(spark, base, "fetch_runs"))


def _records(spark: SparkSession, base: str) -> DataFrame:
    return P.page_records(_usable(spark, base))


def quote_page_status(spark: SparkSession, base: str) -> DataFrame:
    """Every landed page: ok, record count and next flag."""
    return P.page_status(read_table(spark, base, "quote_pages"))


def usable_pages(spark: SparkSession, base: str) -> DataFrame:
    """Pages that count for their fetch run."""
    return _usable(spark, base).select("page_id", "run_id", "page_no")


def explode_page_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per record of every usable page, as landed text."""
    return _records(spark, base)


def coerce_record_numbers(spark: SparkSession, base: str) -> DataFrame:
    """The six numeric fields of every record as doubles, with a bad-field count."""
    out = P.coerce_numbers(_records(spark, base))
    return out.select("page_id", "pos", *[F.col(f"_{d}").alias(d) for _, d in P.NUMERIC_FIELDS], "bad_fields")


def parse_record_times(spark: SparkSession, base: str) -> DataFrame:
    """Bar time, cursor time and date-mismatch flag of every record."""
    return P.record_times(_records(spark, base)).select("page_id", "pos", "ts", "cursor_ts", "date_mismatch")


def quarantine_page_records(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Records with an unusable time or number, written apart from the bar table."""
    out_dir = out_dir or job_dir(spark, "page_quarantine", base)
    q = P.quarantine_records(_records(spark, base))
    sinks.write_table(q.select("page_id", "run_id", *K, "page_no", "pos", "reason"), out_dir)
    return spark.read.parquet(out_dir).select("page_id", "pos", "reason")


def dedup_page_bars(spark: SparkSession, base: str) -> DataFrame:
    """One bar per run and time: the first fetched copy, as a single run would keep."""
    return G.dedup_run_bars(P.record_bars(_records(spark, base)))


def page_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Times repeated across usable pages of a run, and whether the copies agree."""
    return G.page_overlaps(G.record_time_span(_records(spark, base)))


def fetch_run_audit(spark: SparkSession, base: str) -> DataFrame:
    """One audit row per fetch run."""
    decoded = _decoded(spark, base)
    runs = read_table(spark, base, "fetch_runs")
    usable = P.usable_pages(decoded, runs)
    return G.fetch_run_audit(decoded, usable, G.record_time_span(P.page_records(usable)), runs)


def resume_cursors(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Restart points of stopped, not yet resumed runs, persisted for the next fetch."""
    out_dir = out_dir or job_dir(spark, "resume_cursors", base)
    cursors = G.resume_cursors(_usable(spark, base), read_table(spark, base, "fetch_runs"))
    sinks.write_table(cursors, out_dir)
    return spark.read.parquet(out_dir)


def cursor_chain_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each landed page carried the cursor its predecessor implies."""
    return G.cursor_chain_check(_decoded(spark, base), read_table(spark, base, "fetch_runs"))


def ingested_bars(spark: SparkSession, base: str) -> DataFrame:
    """The clean bar table from all fetch runs (lazy, nothing written)."""
    runs = read_table(spark, base, "fetch_runs")
    usable = P.usable_pages(_decoded(spark, base), runs)
    return G.latest_run_bars(P.record_bars(P.page_records(usable)), runs)


def ingest_quote_pages(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Landed pages of all runs into one bar table, unique per series and time.

    Writes the page status, the quarantined records and a new version of the
    bar table (partitioned by series), in which only the series of this input
    are replaced, then returns those series, read back from the table.
    """
    out_dir = out_dir or job_dir(spark, "ingest", base)
    qp = read_table(spark, base, "quote_pages")
    runs = read_table(spark, base, "fetch_runs")
    decoded = P.decode_pages(qp)
    sinks.write_table(
        decoded.select("page_id", "run_id", *K, "page_no", "status", "ok", "n_records", "next"),
        posixpath.join(out_dir, "page_status"))
    records = P.page_records(P.usable_pages(decoded, runs))
    sinks.write_table(P.quarantine_records(records).select("page_id", "run_id", *K, "page_no", "pos", "reason"),
                      posixpath.join(out_dir, "quarantine"))
    bars = G.latest_run_bars(P.record_bars(records), runs)
    table = posixpath.join(out_dir, "bars")
    fetched = runs.select(*K).distinct()
    earlier = sinks.current_version_path(spark, table)
    whole = bars
    if earlier is not None:
        # Series of other inputs stay; those of this one are replaced, also when they have no bars now.
        stored = sinks.read_partitioned(spark, earlier, INGESTED_BAR)
        whole = bars.unionByName(stored.join(fetched, K, "left_anti").select(*INGESTED_BAR.fieldNames()))
    version = sinks.write_series_versioned(whole, table, K, "ts")
    written = sinks.read_partitioned(spark, version, INGESTED_BAR)
    return written.join(fetched, K, "left_semi").select(*INGESTED_BAR.fieldNames())


SERIES_SCHEMA = T.StructType([BAR[k] for k in K])


def export_bar_files(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The ingested bar table as CSV, one folder per series, in the seven bar-file columns."""
    out_dir = out_dir or job_dir(spark, "bar_files", base)
    bars = bar_file_rows(ingested_bars(spark, base), K)
    sinks.write_series_csv(bars, out_dir, K, "ts", BAR_FILE_COLUMNS.fieldNames())
    back = sinks.read_series_csv(spark, out_dir, SERIES_SCHEMA, BAR_FILE_COLUMNS)
    written = bars.select(*K).distinct()
    return back.join(written, K, "left_semi").select(*K, "datetime", "open", "high", "low", "last", "evol", "eamt")


RUN_REPORT_COLUMNS = ("n_bars", "ts", "signal", "close", "atr14", "trailing_stop", "qty")


def run_signal_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The whole single-series pipeline once per fetch run.

    Each run's own deduplicated bars (no other run's) go through the
    indicator, stop and label plan keyed by ``run_id``; the latest bar of
    each run gives its label, stop and (on BUY) quantity, and runs with no
    bars are marked NO_DATA.  Each run's bar file and signal file are
    written as one CSV folder per run.
    """
    out_dir = out_dir or job_dir(spark, "run_signals", base)
    runs = read_table(spark, base, "fetch_runs")
    bars = dedup_page_bars(spark, base).persist()
    signals = S.signal_table(bars, keys=["run_id"]).persist()
    try:
        sinks.write_series_csv(signal_file_rows(signals, ["run_id"]), posixpath.join(out_dir, "signal_files"),
                               ["run_id"], "ts", [name for name, _ in SIGNAL_FILE_COLUMNS], clustered=True)
        sinks.write_series_csv(bar_file_rows(bars, ["run_id"]), posixpath.join(out_dir, "bar_files"),
                               ["run_id"], "ts", BAR_FILE_COLUMNS.fieldNames())
        report = S.signal_report(signals, keys=["run_id"])
        out = runs.select("run_id", *K).join(report, "run_id", "left").select(
            "run_id", *K,
            F.coalesce(F.col("n_bars"), F.lit(0).cast("long")).alias("n_bars"),
            "ts", F.coalesce(F.col("signal"), F.lit(S.NO_DATA)).alias("signal"),
            "close", "atr14", "trailing_stop", "qty")
        sinks.write_table(out, posixpath.join(out_dir, "report"))
    finally:
        signals.unpersist()
        bars.unpersist()
    return spark.read.parquet(posixpath.join(out_dir, "report"))
