"""Row-set comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _as_date(v):
    """A midnight timestamp as a date, so DATE columns compare across engines."""
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.date) != isinstance(b, dt.date) or (
            type(a) is dt.date) != (type(b) is dt.date):
        return _as_date(a) == _as_date(b)
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(cols)].itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key=None, rel: float = 1e-9,
                     abs_: float = 1e-9, max_report: int = 5) -> None:
    """Same columns and the same rows, matched on ``key`` (all columns when None)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    key = list(key) if key else cols
    a_rows, e_rows = rows(actual, cols), rows(expected, cols)
    assert len(a_rows) == len(e_rows), f"row count {len(a_rows)} != {len(e_rows)}"
    idx = [cols.index(k) for k in key]

    def sort_key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (r[i] for i in idx))

    if key == cols:
        a_rows.sort(key=lambda r: tuple((x is None, str(x)) for x in r))
        e_rows.sort(key=lambda r: tuple((x is None, str(x)) for x in r))
    else:
        a_rows.sort(key=sort_key)
        e_rows.sort(key=sort_key)
    bad = []
    for ra, re_ in zip(a_rows, e_rows):
        for c, x, y in zip(cols, ra, re_):
            if not _close(x, y, rel, abs_):
                bad.append((c, x, y, ra))
                break
        if len(bad) >= max_report:
            break
    assert not bad, "mismatches:\n" + "\n".join(map(str, bad))
