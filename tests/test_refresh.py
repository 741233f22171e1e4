"""The incremental refresh equals a full recompute on the bars after the cutoff."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from barlytics.plans import page_jobs as P
from barlytics.plans import refresh as RF
from barlytics.plans import store_jobs as J
from tests.compare import assert_same_rows
from tests.conftest import data_dir

KEY = ["exchange", "symbol", "interval_min", "ts"]


def _full(spark, base, cutoff):
    full = J.load_signals(spark, base).where(F.col("ts") > F.lit(cutoff).cast("timestamp_ntz"))
    return full.select(*KEY, *RF.REFRESH_COLUMNS).toPandas()


def test_refresh_matches_full_recompute(spark):
    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        out = tempfile.mkdtemp(prefix="refresh-")
        actual = RF.incremental_indicator_refresh(spark, base, out_dir=out).toPandas()
        assert_same_rows(actual, _full(spark, base, RF.DEFAULT_CUTOFF), key=KEY, rel=1e-12, abs_=1e-12)


def test_refresh_resumes_from_saved_state(spark):
    base = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="refresh-")
    cutoff = "2025-02-14 12:00:00"
    first = RF.incremental_indicator_refresh(spark, base, cutoff=cutoff, out_dir=out).toPandas()
    again = RF.incremental_indicator_refresh(spark, base, cutoff=cutoff, out_dir=out).toPandas()
    expected = _full(spark, base, cutoff)
    assert_same_rows(first, expected, key=KEY, rel=1e-12, abs_=1e-12)
    assert_same_rows(again, expected, key=KEY, rel=1e-12, abs_=1e-12)


def _changed_copy(spark, base, folder, table, change):
    """Write ``table`` with ``change`` applied into ``folder``; other tables are not needed there."""
    change(spark.read.parquet(f"{base}/{table}.parquet")).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def test_refresh_sees_revisions_before_the_cutoff(spark, tmp_path):
    base, folder, out = data_dir("odd"), str(tmp_path / "in"), str(tmp_path / "out")
    _changed_copy(spark, base, folder, "bar_history", lambda d: d)
    RF.incremental_indicator_refresh(spark, folder, out_dir=out).collect()

    def revise(d):
        early = d.where("ts < timestamp_ntz'2025-02-20 00:00:00' and interval_min > 5")
        return d.unionByName(early.withColumns({
            "close": F.col("close") * 1.5, "row_id": F.col("row_id") + 10**9,
            "loaded_at": F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")}))

    _changed_copy(spark, base, folder, "bar_history", revise)
    actual = RF.incremental_indicator_refresh(spark, folder, out_dir=out).toPandas()
    assert_same_rows(actual, _full(spark, folder, RF.DEFAULT_CUTOFF), key=KEY, rel=1e-12, abs_=1e-12)


def test_ingest_and_export_return_no_bars_of_an_earlier_run(spark, tmp_path):
    base, folder = data_dir("odd"), str(tmp_path / "in")
    _changed_copy(spark, base, folder, "fetch_runs", lambda d: d)
    for job in (P.ingest_quote_pages, P.export_bar_files):
        out = str(tmp_path / job.__name__)
        _changed_copy(spark, base, folder, "quote_pages", lambda d: d)
        assert job(spark, folder, out_dir=out).count() > 0
        _changed_copy(spark, base, folder, "quote_pages", lambda d: d.withColumn("status", F.lit(500)))
        assert job(spark, folder, out_dir=out).count() == 0
