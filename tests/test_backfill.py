"""The backfill walk against a plain-Python walk over the same landed pages."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pandas as pd

from barlytics.plans import backfill as BF
from barlytics.sources.tables import read_table
from tests.conftest import data_dir


def _time(d, t):
    try:
        s = (d or "") + (t or "")
        return datetime.strptime(s, "%Y%m%d%H%M%S") if len(s) == 14 and s.isdigit() else None
    except ValueError:
        return None


def _brute_walk(pages: pd.DataFrame, target=None):
    answers = {}
    for r in pages.sort_values(["fetched_at", "page_id"]).itertuples():
        try:
            body = json.loads(r.body) if r.body is not None else None
        except ValueError:
            body = None
        recs = body.get("output2") if isinstance(body, dict) else None
        if r.status != 200 or not isinstance(recs, list) or not recs:
            continue
        times = [_time(x.get("tymd"), x.get("xhms")) for x in recs]
        valid = [t for t in times if t is not None]
        last = _time(recs[-1].get("xymd"), recs[-1].get("xhms"))
        cursor = (last - timedelta(minutes=int(r.interval_min))).strftime("%Y%m%d%H%M%S") if last else None
        answers[(r.exchange, r.symbol, r.interval_min, r.keyb)] = (
            r.page_id, min(valid) if valid else None, cursor)
    out = []
    for (ex, sy, iv, kb) in sorted(k for k in answers if k[3] == ""):
        keyb, prev_oldest, step = "", None, 1
        while True:
            a = answers.get((ex, sy, iv, keyb))
            if a is None:
                out.append((ex, sy, iv, step, keyb, None, "not_landed"))
                break
            page_id, oldest, cursor = a
            if prev_oldest is not None and oldest is not None and oldest >= prev_oldest:
                status = "no_progress"
            elif target is not None and oldest is not None and oldest <= target:
                status = "reached_target"
            elif cursor is None:
                status = "history_start"
            else:
                status = "continue"
            out.append((ex, sy, iv, step, keyb, page_id, status))
            if status != "continue":
                break
            keyb, prev_oldest, step = cursor, oldest, step + 1
    return sorted(out, key=lambda r: (r[0], r[1], r[2], r[3]))


def test_walk_matches_plain_python(spark):
    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        pages = pd.read_parquet(f"{base}/quote_pages.parquet")
        for target in (None, datetime(2025, 2, 1)):
            got = BF.backfill_walk(spark, read_table(spark, base, "quote_pages"), target.isoformat(sep=" ") if target else None).toPandas()
            rows = sorted(
                ((r.exchange, r.symbol, r.interval_min, r.step, r.keyb,
                  None if pd.isna(r.page_id) else int(r.page_id), r.status) for r in got.itertuples()),
                key=lambda r: (r[0], r[1], r[2], r[3]))
            assert rows == _brute_walk(pages, target)


def test_archived_pages_lead_further_back(spark):
    """With the archive, some walks reach their target and none ends in the middle of its way."""
    steps = BF.backfill_history(spark, data_dir("sf0.01"), days=5).toPandas()
    last = steps.sort_values("step").groupby(["exchange", "symbol", "interval_min"]).tail(1)
    assert "continue" not in set(last.status) and "reached_target" in set(last.status)
