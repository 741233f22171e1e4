"""Recursive exponential means (EMA) and MACD.

``y1 = x1``, ``yt = (1 - a) * y(t-1) + a * xt`` with ``a = 2 / (span + 1)``:
each value depends on the previous output, which no Spark window function
expresses.  Each series is one sequential scan in ``mapInPandas`` (pandas'
exponential mean, ``adjust=False``), over bars clustered by series and sorted by
time.  State is carried across Arrow batches, so memory stays one batch.

Missing values follow pandas' rule: before the first observation the mean
is missing; a missing value repeats the previous mean; an observation ``x``
arriving ``g`` bars after the last gives ``((1-a)^g y + a x) / ((1-a)^g + a)``;
and ``x == y`` leaves ``y`` unchanged, so a flat series stays exactly flat.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F, types as T

from barlytics import SERIES_KEYS

# The scan runs in Python workers, which need not have this package
# installed: its functions travel with the task, pickled by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STANDARD_SPANS = (10, 20, 50)
STANDARD_MACD = (12, 26, 9)


def _series_starts(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Boolean mask of rows that start a new series within the batch."""
    start = np.zeros(len(pdf), dtype=bool)
    if len(pdf) == 0:
        return start
    start[0] = True
    for k in keys:
        col = pdf[k]
        prev = col.shift()
        changed = (col != prev) & ~(col.isna() & prev.isna())
        start |= changed.to_numpy(dtype=bool)
    start[0] = True
    return start


def _ewm(values: np.ndarray, group: np.ndarray, span: int, states: dict):
    """Exponential mean per group (groups are contiguous, numbered from 0).

    ``states`` maps a group number to ``(y, gap)``: the mean it continues
    from and the bars seen since that mean's last observation.  It is
    replayed as one observation ``y`` followed by ``gap`` missing bars, which
    puts pandas' recursion in exactly the state it had.  Returns the means
    and the ``(y, gap)`` state at the end of the last group (None before any
    observation).
    """
    n = len(values)
    if states:
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        ends = np.r_[starts[1:], n]
        parts_v, parts_g, keep = [], [], []
        for g, (a, b) in enumerate(zip(starts, ends)):
            st = states.get(int(group[a]))
            if st is not None:
                y, gap = st
                parts_v.append(np.concatenate([[y], np.full(int(gap), np.nan)]))
                parts_g.append(np.full(int(gap) + 1, group[a]))
                keep.append(np.zeros(int(gap) + 1, dtype=bool))
            parts_v.append(values[a:b])
            parts_g.append(group[a:b])
            keep.append(np.ones(b - a, dtype=bool))
        vals, grp, mask = np.concatenate(parts_v), np.concatenate(parts_g), np.concatenate(keep)
    else:
        vals, grp, mask = values, group, None
    full = pd.Series(vals).groupby(grp, sort=False).ewm(span=span, adjust=False).mean().to_numpy()
    out = full if mask is None else full[mask]
    last = np.flatnonzero(grp == grp[-1])
    observed = last[~np.isnan(vals[last])]
    end_state = None if len(observed) == 0 else (float(full[-1]), int(last[-1] - observed[-1]))
    return out, end_state


def _seed_states(pdf: pd.DataFrame, starts: np.ndarray, group: np.ndarray, name: str) -> dict:
    """Per-group starting states from the ``_seed_{name}`` / ``_seedgap_{name}`` columns."""
    ycol, gcol = f"_seed_{name}", f"_seedgap_{name}"
    if ycol not in pdf.columns:
        return {}
    out = {}
    for i in np.flatnonzero(starts):
        y = pdf[ycol].iloc[i]
        if y is not None and not pd.isna(y):
            gap = pdf[gcol].iloc[i]
            out[int(group[i])] = (float(y), 0 if pd.isna(gap) else int(gap))
    return out


def _series_scan_factory(keys: Sequence[str], source: str, spans: dict[str, int], macd):
    keys = list(keys)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key = None
        carry: dict[str, tuple] = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            starts = _series_starts(pdf, keys)
            group = np.cumsum(starts) - 1
            first_key = tuple(pdf[k].iloc[0] for k in keys)
            continues = carry_key is not None and first_key == carry_key

            def initial(name: str) -> dict:
                states = _seed_states(pdf, starts, group, name)
                if continues:
                    states.pop(0, None)
                    if carry.get(name) is not None:
                        states[0] = carry[name]
                return states

            x = pdf[source].to_numpy(dtype="float64", na_value=np.nan)
            new_carry: dict[str, tuple] = {}
            outputs: dict[str, np.ndarray] = {}
            for name, span in spans.items():
                outputs[name], new_carry[name] = _ewm(x, group, span, initial(name))
            if macd is not None:
                (fast, slow, sig), (line_name, sig_name, hist_name) = macd
                f_out, new_carry["_fast"] = _ewm(x, group, fast, initial("_fast"))
                s_out, new_carry["_slow"] = _ewm(x, group, slow, initial("_slow"))
                line = f_out - s_out
                sig_out, new_carry["_signal"] = _ewm(line, group, sig, initial("_signal"))
                outputs[line_name] = line
                outputs[sig_name] = sig_out
                outputs[hist_name] = line - sig_out
            carry = {k: v for k, v in new_carry.items() if v is not None}
            carry_key = tuple(pdf[k].iloc[-1] for k in keys)
            yield pdf.assign(**outputs)

    return scan


def _series_emas(df: DataFrame, span_map: dict[str, int], macd, source: str, keys: Sequence[str],
                 ts: str, macd_names: tuple[str, str, str], seeds: DataFrame | None) -> DataFrame:
    """One sequential scan per series: bars clustered by series and sorted by time
    (a window over the series, free when the input already comes from one)."""
    new_cols = list(span_map) + (list(macd_names) if macd is not None else [])
    if seeds is not None:
        df = df.join(seeds, list(keys), "left")
    staged = (
        df.withColumn("_bar_no", F.row_number().over(Window.partitionBy(*keys).orderBy(ts)))
        .sortWithinPartitions(*keys, ts)
    )
    schema = T.StructType(
        list(staged.schema.fields) + [T.StructField(c, T.DoubleType(), True) for c in new_cols]
    )
    fn = _series_scan_factory(keys, source, span_map, (macd, macd_names) if macd is not None else None)
    out = staged.mapInPandas(fn, schema).drop("_bar_no")
    if seeds is not None:
        out = out.drop(*[c for c in seeds.columns if c not in keys])
    return out



def with_emas(df: DataFrame, spans: Sequence[int] | dict[str, int] = STANDARD_SPANS,
              macd: tuple[int, int, int] | None = STANDARD_MACD, source: str = "close",
              keys: Sequence[str] = SERIES_KEYS, ts: str = "ts",
              macd_names: tuple[str, str, str] = ("macd", "macd_signal", "macd_hist"),
              seeds: DataFrame | None = None) -> DataFrame:
    """Add ``ema{span}`` columns (or the names given) and, unless ``macd`` is None,
    the MACD line, its signal line and histogram.

    ``seeds`` (one row per series, from :func:`ema_states`) continues each
    series from a saved state instead of starting it afresh.
    """
    span_map = dict(spans) if isinstance(spans, dict) else {f"ema{s}": int(s) for s in spans}
    return _series_emas(df, span_map, macd, source, keys, ts, macd_names, seeds)


def ema_states(emas: DataFrame, spans: dict[str, int], macd: tuple[int, int, int] | None = STANDARD_MACD,
               source: str = "close", keys: Sequence[str] = SERIES_KEYS, ts: str = "ts",
               fast_slow: tuple[str, str] = ("_fast", "_slow"),
               macd_names: tuple[str, str, str] = ("macd", "macd_signal", "macd_hist")) -> DataFrame:
    """Per series, the state every recurrence ends in: ``_seed_{name}`` (last mean) and
    ``_seedgap_{name}`` (bars since its input was last observed).

    ``emas`` must carry the span columns named in ``spans`` and, with MACD,
    the fast and slow means under ``fast_slow`` as well as the MACD columns.
    ``pos`` numbers the bars of a series, so one aggregate finds the last values and the gap.
    """
    named = dict(spans)
    if macd is not None:
        named[fast_slow[0]] = macd[0]
        named[fast_slow[1]] = macd[1]
    last = [F.max_by(F.col(n), F.col(ts)).alias(f"_seed_{n}") for n in named]
    if macd is not None:
        last.append(F.max_by(F.col(macd_names[1]), F.col(ts)).alias("_seed__signal"))
    observed = F.when(F.col(source).isNotNull() & ~F.isnan(F.col(source)), F.col("pos"))
    gap = F.coalesce(F.max("pos") - F.max(observed), F.lit(0)).cast("long").alias("_gap")
    out = emas.groupBy(*keys).agg(*last, gap)
    cols = [*keys]
    for n in named:
        cols += [f"_seed_{n}", F.col("_gap").alias(f"_seedgap_{n}")]
    if macd is not None:
        cols += ["_seed__signal", F.lit(0).cast("long").alias("_seedgap__signal")]
    return out.select(*cols)
