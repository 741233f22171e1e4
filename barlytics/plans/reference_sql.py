"""Reference SQL (DuckDB dialect) stating what the stored-bar jobs return.

Each constant is a complete query over the source tables registered as
views under their own names.  The tests run these in DuckDB and compare
with the Spark jobs.  They restate the rules row by row (the EMA as a
recursive query) rather than reuse the Spark plans.
"""

# The clean store view: latest load per (series, ts), ties by higher row_id,
# NaN and infinite values as NULL.
STORE_BARS = """
bars AS (
  SELECT exchange, symbol, interval_min, ts,
         CASE WHEN isfinite(open) THEN open END AS open,
         CASE WHEN isfinite(high) THEN high END AS high,
         CASE WHEN isfinite(low) THEN low END AS low,
         CASE WHEN isfinite(close) THEN close END AS close,
         CASE WHEN isfinite(volume) THEN volume END AS volume,
         CASE WHEN isfinite(amount) THEN amount END AS amount,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, symbol, interval_min, ts
                                     ORDER BY loaded_at DESC, row_id DESC) AS rn_
        FROM bar_history)
  WHERE rn_ = 1
)"""

# Window indicators over the store view, numbered per series.
WINDOWED = """
numbered AS (
  SELECT *, row_number() OVER s AS bar_no, lag(close) OVER s AS prev_close, lag(close, 10) OVER s AS close_10
  FROM bars WINDOW s AS (PARTITION BY exchange, symbol, interval_min ORDER BY ts)
),
moves AS (
  SELECT *, coalesce(close - prev_close, 0) AS d_,
         greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS tr
  FROM numbered
),
windowed AS (
  SELECT *,
    CASE WHEN count(*) OVER w14 = 14 THEN
      CASE WHEN avg(CASE WHEN d_ < 0 THEN -d_ ELSE 0 END) OVER w14 = 0
           THEN CASE WHEN avg(CASE WHEN d_ > 0 THEN d_ ELSE 0 END) OVER w14 > 0 THEN 100.0 END
           ELSE 100.0 - 100.0 / (1.0 + avg(CASE WHEN d_ > 0 THEN d_ ELSE 0 END) OVER w14
                                 / avg(CASE WHEN d_ < 0 THEN -d_ ELSE 0 END) OVER w14) END END AS rsi14,
    CASE WHEN close_10 = 0 THEN CASE WHEN close > 0 THEN 'inf'::DOUBLE WHEN close < 0 THEN '-inf'::DOUBLE END
         ELSE (close - close_10) / close_10 * 100 END AS mom10,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma20,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS std20,
    CASE WHEN count(tr) OVER w14 = 14 THEN avg(tr) OVER w14 END AS atr14
  FROM moves
  WINDOW w14 AS (PARTITION BY exchange, symbol, interval_min ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY exchange, symbol, interval_min ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)"""


def _ema_step(y: str, w: str, x: str, span: int) -> str:
    """One step of the recursive mean: new value and new weight of the last value."""
    a = f"(2.0::DOUBLE / {span + 1})"
    w1 = f"(e.{w} * (1 - {a}))"
    value = (f"CASE WHEN e.{y} IS NULL THEN {x} WHEN {x} IS NULL THEN e.{y} WHEN {x} = e.{y} THEN e.{y} "
             f"ELSE ({w1} * e.{y} + {a} * {x}) / ({w1} + {a}) END AS {y}")
    weight = f"CASE WHEN e.{y} IS NULL THEN 1.0::DOUBLE WHEN {x} IS NULL THEN {w1} ELSE 1.0::DOUBLE END AS {w}"
    return value + ",\n      " + weight


def _emas_cte(spans: dict[str, int], keys: tuple[str, ...] = ("exchange", "symbol", "interval_min")) -> str:
    """Recursive CTE ``emas`` over ``windowed``: the named EMAs of close and MACD (12, 26, 9)."""
    key_list = ", ".join(keys)
    key_sel = ", ".join(f"n.{k}" for k in keys)
    key_join = " AND ".join(f"n.{k} = e.{k}" for k in keys)
    allspans = dict(spans)
    allspans.update({"f12_": 12, "s26_": 26})
    seed_cols = ",\n      ".join(f"close AS {n}, 1.0::DOUBLE AS w_{n}" for n in allspans)
    step_cols = ",\n      ".join(_ema_step(n, f"w_{n}", "n.close", s) for n, s in allspans.items())
    sig_step = _ema_step("sig_", "w_sig_", "(n_f12 - n_s26)", 9)
    # The signal line needs the new MACD value, so compute the step in two layers.
    return f"""
emas AS (
  WITH RECURSIVE r AS (
    SELECT {key_list}, bar_no,
      {seed_cols},
      CASE WHEN close IS NULL THEN NULL ELSE 0.0::DOUBLE END AS sig_, 1.0::DOUBLE AS w_sig_
    FROM windowed WHERE bar_no = 1
    UNION ALL
    SELECT {key_list}, bar_no,
      {", ".join(f"{n}, w_{n}" for n in allspans)},
      {sig_step.replace("n_f12", "f12_").replace("n_s26", "s26_")}
    FROM (
      SELECT {key_sel}, n.bar_no, e.sig_, e.w_sig_,
      {step_cols}
      FROM r e JOIN windowed n
        ON {key_join} AND n.bar_no = e.bar_no + 1
    ) e
  )
  SELECT * FROM r
)"""


EMAS = _emas_cte({"ema10": 10, "ema20": 20, "ema50": 50})

INDICATORS = """
indicators AS (
  SELECT w.exchange, w.symbol, w.interval_min, w.ts, w.open, w.high, w.low, w.close, w.volume, w.amount,
         m.ema10, m.ema20, m.ema50, w.rsi14, w.mom10,
         w.sma20 AS bb_mid, w.sma20 + 2 * w.std20 AS bb_upper, w.sma20 - 2 * w.std20 AS bb_lower,
         m.f12_ - m.s26_ AS macd, m.sig_ AS macd_signal, (m.f12_ - m.s26_) - m.sig_ AS macd_hist,
         w.atr14, w.bar_no
  FROM windowed w JOIN emas m USING (exchange, symbol, interval_min, bar_no)
),
signals AS (
  SELECT *, close - 2 * atr14 AS trailing_stop,
    CASE WHEN ema10 < ema20 OR rsi14 > 70 OR macd < macd_signal OR mom10 < 0 THEN 'SELL'
         WHEN ema10 > ema20 AND rsi14 < 70 AND macd > macd_signal AND mom10 > 0 THEN 'BUY'
         ELSE 'HOLD' END AS signal
  FROM indicators
),
latest AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY exchange, symbol, interval_min) AS n_bars,
                        row_number() OVER (PARTITION BY exchange, symbol, interval_min ORDER BY ts DESC) AS rn_
                 FROM signals) WHERE rn_ = 1
)"""


def _qty(price: str, atr: str) -> str:
    """Risk-sized quantity: capital 10,000,000, risk 0.01, stop two ATRs below the price."""
    d = f"({price} - ({price} - 2 * {atr}))"
    return (f"CASE WHEN {price} IS NULL OR {atr} IS NULL OR {atr} = 0 THEN NULL "
            f"WHEN {price} - 2 * {atr} <= 0 THEN 1 "
            f"ELSE greatest(1, CAST(round((100000.0 - 100000.0 % {d}) / {d}) AS BIGINT)) END")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


KEYS = "exchange, symbol, interval_min"

BAR_POSITIONS = _with(STORE_BARS) + f"""
SELECT {KEYS}, ts, row_number() OVER (PARTITION BY {KEYS} ORDER BY ts) - 1 AS pos FROM bars"""

BAR_CHANGES = _with(STORE_BARS) + f"""
SELECT {KEYS}, ts, close, lag(close) OVER s AS prev_close, close - lag(close) OVER s AS close_change
FROM bars WINDOW s AS (PARTITION BY {KEYS} ORDER BY ts)"""

BAR_GAPS = _with(STORE_BARS) + f"""
SELECT {KEYS}, prev_ts, ts,
       CAST(floor((epoch(ts) - epoch(prev_ts)) / (interval_min * 60)) - 1 AS BIGINT) AS missing
FROM (SELECT *, lag(ts) OVER (PARTITION BY {KEYS} ORDER BY ts) AS prev_ts FROM bars)
WHERE prev_ts IS NOT NULL AND CAST(prev_ts AS DATE) = CAST(ts AS DATE)
  AND epoch(ts) - epoch(prev_ts) > interval_min * 60"""

SMA_CLOSE = _with(STORE_BARS, WINDOWED) + f"SELECT {KEYS}, ts, sma20 FROM windowed"
ROLLING_STDDEV = _with(STORE_BARS, WINDOWED) + f"SELECT {KEYS}, ts, std20 FROM windowed"
RSI14 = _with(STORE_BARS, WINDOWED) + f"SELECT {KEYS}, ts, rsi14 FROM windowed"
MOMENTUM10 = _with(STORE_BARS, WINDOWED) + f"SELECT {KEYS}, ts, mom10 FROM windowed"
BOLLINGER_BANDS = _with(STORE_BARS, WINDOWED) + f"""
SELECT {KEYS}, ts, sma20 AS bb_mid, sma20 + 2 * std20 AS bb_upper, sma20 - 2 * std20 AS bb_lower FROM windowed"""
TRUE_RANGE = _with(STORE_BARS, WINDOWED) + f"SELECT {KEYS}, ts, tr FROM windowed"
ATR14 = _with(STORE_BARS, WINDOWED) + f"SELECT {KEYS}, ts, atr14 FROM windowed"
TRAILING_STOP = _with(STORE_BARS, WINDOWED) + f"SELECT {KEYS}, ts, close - 2 * atr14 AS trailing_stop FROM windowed"
POSITION_SIZES = _with(STORE_BARS, WINDOWED) + f"""
SELECT {KEYS}, ts, close, atr14, {_qty("close", "atr14")} AS qty FROM windowed"""

EMA_CLOSE = _with(STORE_BARS, WINDOWED, EMAS) + f"""
SELECT w.exchange, w.symbol, w.interval_min, w.ts, m.ema10, m.ema20, m.ema50
FROM windowed w JOIN emas m USING ({KEYS}, bar_no)"""

MACD = _with(STORE_BARS, WINDOWED, EMAS) + f"""
SELECT w.exchange, w.symbol, w.interval_min, w.ts, m.f12_ - m.s26_ AS macd, m.sig_ AS macd_signal,
       (m.f12_ - m.s26_) - m.sig_ AS macd_hist
FROM windowed w JOIN emas m USING ({KEYS}, bar_no)"""

_FULL = _with(STORE_BARS, WINDOWED, EMAS, INDICATORS)

INDICATOR_TABLE = _FULL + f"""
SELECT {KEYS}, ts, open, high, low, close, volume, amount, ema10, ema20, ema50, rsi14, mom10,
       bb_mid, bb_upper, bb_lower, macd, macd_signal, macd_hist, atr14 FROM indicators"""

BAR_SIGNALS = _FULL + f"SELECT {KEYS}, ts, signal FROM signals"

LATEST_SIGNAL = _FULL + f"SELECT {KEYS}, ts, signal, close, atr14 FROM latest"

SIGNAL_REPORT = _FULL + f"""
SELECT {KEYS}, n_bars, ts, signal, close, atr14, trailing_stop,
       CASE WHEN signal = 'BUY' THEN {_qty("close", "atr14")} END AS qty
FROM latest"""

BUY_ORDERS = _FULL + f"""
SELECT {KEYS}, ts, close, atr14, {_qty("close", "atr14")} AS qty FROM latest WHERE signal = 'BUY'"""

_REQUESTS = """
requests AS (
  SELECT watch_id, upper(trim(exchange)) AS exchange, upper(trim(symbol)) AS symbol, interval_min, pages
  FROM watchlist
)"""

WATCHLIST_STATUS = _with(STORE_BARS, WINDOWED, EMAS, INDICATORS, _REQUESTS) + f"""
SELECT r.watch_id, r.exchange, r.symbol, r.interval_min, coalesce(l.signal, 'NO_DATA') AS signal, l.ts
FROM requests r LEFT JOIN latest l USING ({KEYS})"""

WATCHLIST_ORDERS = _with(STORE_BARS, WINDOWED, EMAS, INDICATORS, _REQUESTS) + f"""
SELECT r.watch_id, r.exchange, r.symbol, r.interval_min, coalesce(l.signal, 'NO_DATA') AS signal, l.ts,
       l.close, l.atr14, CASE WHEN l.signal = 'BUY' THEN {_qty("l.close", "l.atr14")} END AS qty
FROM requests r LEFT JOIN latest l USING ({KEYS})"""

WATCHLIST_BARS = _with(STORE_BARS, _REQUESTS) + f"""
SELECT {KEYS}, ts, open, high, low, close, volume, amount FROM bars
WHERE ({KEYS}) IN (SELECT ({KEYS}) FROM requests)"""

RECENT_BARS = _with(STORE_BARS, _REQUESTS) + f"""
SELECT r.watch_id, r.exchange, r.symbol, r.interval_min, b.ts, b.close
FROM requests r
JOIN (SELECT *, row_number() OVER (PARTITION BY {KEYS} ORDER BY ts DESC) AS rk FROM bars) b USING ({KEYS})
WHERE b.rk <= 120 * greatest(r.pages, 1)"""

SIGNAL_CHANGES = _FULL + f"""
SELECT {KEYS}, ts, prev_ts, prev_signal, signal FROM (
  SELECT *, lag(ts) OVER s AS prev_ts, lag(signal) OVER s AS prev_signal
  FROM signals WINDOW s AS (PARTITION BY {KEYS} ORDER BY ts))
WHERE prev_signal IS NOT NULL AND prev_signal <> signal"""

SIGNAL_STREAKS = _FULL + f"""
SELECT {KEYS}, min(ts) AS start_ts, max(ts) AS end_ts, any_value(signal) AS signal, count(*) AS n_bars
FROM (SELECT *, bar_no - row_number() OVER (PARTITION BY {KEYS}, signal ORDER BY ts) AS run_
      FROM signals)
GROUP BY {KEYS}, signal, run_"""

SIGNAL_BREADTH = _FULL + """
SELECT exchange, interval_min, ts,
       count(*) FILTER (WHERE signal = 'BUY') AS n_buy,
       count(*) FILTER (WHERE signal = 'SELL') AS n_sell,
       count(*) FILTER (WHERE signal = 'HOLD') AS n_hold
FROM signals GROUP BY exchange, interval_min, ts"""

TIMEFRAME_AGREEMENT = _FULL + """
SELECT a.exchange, a.symbol, a.signal AS sig15, a.ts AS ts15, b.signal AS sig30, b.ts AS ts30,
       a.signal = b.signal AS agree
FROM latest a JOIN latest b ON a.exchange = b.exchange AND a.symbol = b.symbol
WHERE a.interval_min = 15 AND b.interval_min = 30"""

TOP_MOMENTUM = _with(STORE_BARS, WINDOWED) + f"""
SELECT exchange, interval_min, CAST(rk AS INTEGER) AS rank, symbol, ts, mom10 FROM (
  SELECT *, row_number() OVER (PARTITION BY exchange, interval_min ORDER BY mom10 DESC, symbol) AS rk
  FROM (SELECT *, row_number() OVER (PARTITION BY {KEYS} ORDER BY ts DESC) AS last_ FROM windowed)
  WHERE last_ = 1 AND mom10 IS NOT NULL)
WHERE rk <= 10"""

VOLATILITY_RANK = _with(STORE_BARS, WINDOWED) + f"""
SELECT {KEYS}, ts, atr_pct,
       CASE WHEN atr_pct IS NULL THEN NULL
            ELSE percent_rank() OVER (PARTITION BY exchange, interval_min, atr_pct IS NULL ORDER BY atr_pct) END
         AS pct_rank
FROM (SELECT *, CASE WHEN close <> 0 THEN 100 * atr14 / close END AS atr_pct
      FROM (SELECT *, row_number() OVER (PARTITION BY {KEYS} ORDER BY ts DESC) AS last_ FROM windowed)
      WHERE last_ = 1)"""

SERIES_FRESHNESS = _with(STORE_BARS) + f"""
SELECT {KEYS}, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE close IS NULL) AS null_closes,
       (SELECT max(h.loaded_at) FROM bar_history h
        WHERE h.exchange = b.exchange AND h.symbol = b.symbol AND h.interval_min = b.interval_min) AS last_loaded_at
FROM bars b GROUP BY {KEYS}"""

CONFLICTING_BAR_REVISIONS = f"""
SELECT {KEYS}, ts, count(*) AS n_rows, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       count(DISTINCT (coalesce(CAST(open AS VARCHAR), 'null'), coalesce(CAST(high AS VARCHAR), 'null'),
                       coalesce(CAST(low AS VARCHAR), 'null'), coalesce(CAST(close AS VARCHAR), 'null'),
                       coalesce(CAST(volume AS VARCHAR), 'null'), coalesce(CAST(amount AS VARCHAR), 'null'))) > 1
         AS changed
FROM bar_history GROUP BY {KEYS}, ts HAVING count(*) > 1"""

BAR_SANITY_CHECKS = """
WITH f AS (
  SELECT row_id, open, high, low, close, volume,
         isfinite(open) AS fo, isfinite(high) AS fh, isfinite(low) AS fl, isfinite(close) AS fc,
         isfinite(volume) AS fv
  FROM bar_history
), r AS (
  SELECT row_id, concat_ws(',',
    CASE WHEN NOT fo OR NOT fh OR NOT fl OR NOT fc OR NOT fv THEN 'nan' END,
    CASE WHEN close IS NULL THEN 'null_close' END,
    CASE WHEN (fo AND open <= 0) OR (fh AND high <= 0) OR (fl AND low <= 0) OR (fc AND close <= 0)
         THEN 'nonpositive' END,
    CASE WHEN fh AND fl AND high < low THEN 'high_low' END,
    CASE WHEN (fo AND fl AND open < low) OR (fo AND fh AND open > high)
           OR (fc AND fl AND close < low) OR (fc AND fh AND close > high) THEN 'range' END,
    CASE WHEN fv AND volume < 0 THEN 'negative_volume' END) AS reasons
  FROM f
)
SELECT row_id, reasons FROM r WHERE reasons <> ''"""

RESAMPLE_BARS = _with(STORE_BARS) + """
, tagged AS (
  SELECT b.*, t.n,
         TIMESTAMP '1970-01-01 00:00:00' + to_minutes(CAST(floor(epoch(b.ts) / 60 / t.n) * t.n AS BIGINT)) AS bucket
  FROM bars b, (SELECT unnest([15, 30, 60]) AS n) t
  WHERE b.interval_min IN (1, 5)
)
SELECT exchange, symbol, source_interval, interval_min, bucket AS ts, open, high, low, close, volume, amount, n_source
FROM (
  SELECT exchange, symbol, interval_min AS source_interval, CAST(n AS INTEGER) AS interval_min, bucket,
         first(open ORDER BY ts) AS open, max(high) AS high, min(low) AS low,
         last(close ORDER BY ts) AS close, sum(volume) AS volume, sum(amount) AS amount, count(*) AS n_source
  FROM tagged GROUP BY exchange, symbol, interval_min, n, bucket
)"""

EMA_SPAN_SWEEP = _with(STORE_BARS, WINDOWED, _emas_cte({"e5": 5, "e10": 10, "e20": 20, "e50": 50, "e100": 100})) + f"""
, grid AS (
  SELECT w.exchange, w.symbol, w.interval_min, g.fast, g.slow,
    CASE g.fast WHEN 5 THEN m.e5 WHEN 10 THEN m.e10 ELSE m.e20 END AS ef,
    CASE g.slow WHEN 20 THEN m.e20 WHEN 50 THEN m.e50 ELSE m.e100 END AS es,
    w.rsi14, m.f12_ - m.s26_ AS macd, m.sig_ AS macd_signal, w.mom10
  FROM windowed w JOIN emas m USING ({KEYS}, bar_no),
       (SELECT * FROM (VALUES (5, 20), (5, 50), (5, 100), (10, 20), (10, 50), (10, 100), (20, 50), (20, 100))
        AS t(fast, slow)) g
), labelled AS (
  SELECT *, CASE WHEN ef < es OR rsi14 > 70 OR macd < macd_signal OR mom10 < 0 THEN 'SELL'
                 WHEN ef > es AND rsi14 < 70 AND macd > macd_signal AND mom10 > 0 THEN 'BUY'
                 ELSE 'HOLD' END AS signal
  FROM grid
)
SELECT {KEYS}, CAST(fast AS INTEGER) AS fast, CAST(slow AS INTEGER) AS slow,
       count(*) FILTER (WHERE signal = 'BUY') AS n_buy, count(*) FILTER (WHERE signal = 'SELL') AS n_sell,
       count(*) FILTER (WHERE signal = 'HOLD') AS n_hold
FROM labelled GROUP BY ALL"""

INCREMENTAL_INDICATOR_REFRESH = _FULL + f"""
SELECT {KEYS}, ts, ema10, ema20, ema50, rsi14, mom10, macd, macd_signal, atr14, signal FROM signals
WHERE ts > TIMESTAMP '2025-03-01 00:00:00'"""

_SIGNAL_FILE_SELECT = """open, high, low, close, volume AS evol, amount AS eamt,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS datetime, ema10 AS EMA10, ema20 AS EMA20, ema50 AS EMA50,
       rsi14 AS RSI14, mom10 AS MOM10, bb_mid AS BB_MID, bb_upper AS BB_UPPER, bb_lower AS BB_LOWER,
       macd AS MACD, macd_signal AS MACD_SIGNAL, macd_hist AS MACD_HIST, atr14 AS ATR, atr14 AS ATR14,
       trailing_stop, signal"""

EXPORT_SIGNAL_FILES = _FULL + f"SELECT {KEYS}, {_SIGNAL_FILE_SELECT} FROM signals"


# Session 09:30-16:00 in microseconds of the day (34,200 s and 57,600 s).
SESSION_COVERAGE = _with(STORE_BARS, f"""
timed AS (
  SELECT *, CAST(ts AS DATE) AS trade_date,
         epoch_us(ts) - epoch_us(CAST(CAST(ts AS DATE) AS TIMESTAMP)) AS us_,
         CAST(interval_min AS BIGINT) * 60000000 AS step_
  FROM bars
),
per_day AS (
  SELECT {KEYS}, trade_date, count(*) AS n_bars,
         count(*) FILTER (WHERE us_ >= 34200000000 AND us_ < 57600000000
                            AND (us_ - 34200000000) % step_ = 0) AS on_grid,
         count(*) FILTER (WHERE us_ >= 34200000000 AND us_ < 57600000000
                            AND (us_ - 34200000000) % step_ <> 0) AS off_grid,
         count(*) FILTER (WHERE us_ < 34200000000 OR us_ >= 57600000000) AS outside_session,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM timed GROUP BY {KEYS}, trade_date
),
calendar AS (SELECT DISTINCT exchange, trade_date FROM per_day),
spans AS (SELECT {KEYS}, min(trade_date) AS first_d, max(trade_date) AS last_d FROM per_day GROUP BY {KEYS})""") + f"""
SELECT s.exchange, s.symbol, s.interval_min, c.trade_date,
       coalesce(p.n_bars, 0) AS n_bars, coalesce(p.on_grid, 0) AS on_grid,
       coalesce(p.off_grid, 0) AS off_grid, coalesce(p.outside_session, 0) AS outside_session,
       CAST(ceil(390.0 / s.interval_min) AS BIGINT) AS expected_bars, p.first_ts, p.last_ts,
       CAST(ceil(390.0 / s.interval_min) AS BIGINT) - coalesce(p.on_grid, 0) AS missing_bars
FROM spans s
JOIN calendar c ON c.exchange = s.exchange AND c.trade_date BETWEEN s.first_d AND s.last_d
LEFT JOIN per_day p ON p.exchange = s.exchange AND p.symbol = s.symbol
  AND p.interval_min = s.interval_min AND p.trade_date = c.trade_date"""
