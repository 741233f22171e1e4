"""Reference SQL (DuckDB dialect) stating what the trade-feed jobs return."""

from barlytics.plans.page_reference_sql import INGEST_QUOTE_PAGES, _INGESTED, BARS, PAGES, UNION_BAR_SOURCES_TEMPLATE, _FINITE
from barlytics.plans.reference_sql import BAR_GAPS, EMAS, INDICATORS, STORE_BARS, WINDOWED, _qty

# One row per trade: the copy received first (ties broken by the copy's values).
TRADES = """
trades AS (
  SELECT seq, exchange, symbol, ts, price, volume, received_at, copies FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at, ts, exchange, symbol,
                                 price NULLS FIRST, volume NULLS FIRST) AS rn,
              count(*) OVER (PARTITION BY seq) AS copies
    FROM ticks)
  WHERE rn = 1
)"""


def _bucket(n) -> str:
    return f"TIMESTAMP '1970-01-01 00:00:00' + to_minutes(CAST(floor(epoch(ts) / 60 / {n}) * {n} AS BIGINT))"


def _tick_bars(source: str) -> str:
    """Bars at 1, 5, 15, 30 and 60 minutes over the trades in CTE ``source``."""
    return f"""
tick_bars AS (
  SELECT exchange, symbol, CAST(n AS INTEGER) AS interval_min, bucket AS ts,
         first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, seq) AS close, sum(volume) AS volume,
         sum(CASE WHEN volume IS NOT NULL THEN price * volume END) AS amount, count(*) AS ticks
  FROM (SELECT t.*, w.n, {_bucket('w.n')} AS bucket
        FROM {source} t, (SELECT unnest([1, 5, 15, 30, 60]) AS n) w)
  GROUP BY exchange, symbol, n, bucket
)"""


TICK_BARS = _tick_bars("trades")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


TICK_REPLAY_DEDUP = _with(TRADES) + "SELECT seq, exchange, symbol, ts, price, volume, received_at FROM trades"

TICKS_TO_BARS = _with(TRADES, TICK_BARS) + """
SELECT exchange, symbol, interval_min, ts, open, high, low, close, volume, amount, ticks FROM tick_bars"""

DAILY_SUMMARY = _with(TRADES) + """
SELECT exchange, symbol, CAST(ts AS DATE) AS day,
       first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, sum(volume) AS volume, count(*) AS trades,
       CASE WHEN sum(volume) <> 0 THEN sum(CASE WHEN volume IS NOT NULL THEN price * volume END) / sum(volume) END
         AS vwap
FROM trades GROUP BY exchange, symbol, CAST(ts AS DATE)"""

TICK_QUALITY_SUMMARY = _with(TRADES) + """
SELECT exchange, symbol, CAST(ts AS DATE) AS day, sum(copies) AS rows, count(*) AS trades,
       sum(copies) - count(*) AS replays,
       count(*) FILTER (WHERE price = 0) AS zero_prices,
       count(*) FILTER (WHERE volume IS NULL) AS null_volumes,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 600000000) AS late
FROM trades GROUP BY exchange, symbol, CAST(ts AS DATE)"""

STREAM_LATE_TICKS = _with(TRADES) + """
SELECT seq, exchange, symbol, ts, received_at, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay_s
FROM trades WHERE epoch_us(received_at) - epoch_us(ts) > 600000000"""

ON_TIME = """
on_time AS (SELECT * FROM trades WHERE epoch_us(received_at) - epoch_us(ts) <= 600000000)"""

STREAM_TICKS_TO_BARS = _with(TRADES, ON_TIME, _tick_bars("on_time")) + """
SELECT exchange, symbol, interval_min, ts, open, high, low, close, volume, amount, ticks FROM tick_bars
WHERE interval_min = 1"""

APPROX_TOP_SYMBOLS = """
SELECT day, CAST(rk AS INTEGER) AS rank, exchange, symbol, n AS approx_ticks FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, exchange, symbol) AS rk FROM (
    SELECT CAST(ts AS DATE) AS day, exchange, symbol, count(*) AS n FROM ticks GROUP BY ALL))
WHERE rk <= 10"""

TICK_SIGNAL_REPORT = _with(TRADES, TICK_BARS, """
bars AS (SELECT exchange, symbol, interval_min, ts, open, high, low, close, volume, amount
         FROM tick_bars WHERE interval_min = 15)""", WINDOWED, EMAS, INDICATORS) + f"""
SELECT exchange, symbol, n_bars, ts, signal, close, atr14, trailing_stop,
       CASE WHEN signal = 'BUY' THEN {_qty("close", "atr14")} END AS qty
FROM latest"""

BARS_AGAINST_TRADES = _with(STORE_BARS, TRADES) + """
SELECT b.exchange, b.symbol, b.interval_min, b.ts, b.open, b.high, b.low, b.close, b.volume, count(t.seq) AS n_trades,
       first(t.price ORDER BY t.ts, t.seq) AS trade_open, max(t.price) AS trade_high, min(t.price) AS trade_low,
       last(t.price ORDER BY t.ts, t.seq) AS trade_close, sum(t.volume) AS trade_volume,
       CASE WHEN count(t.seq) > 0 THEN coalesce(b.open = trade_open AND b.high = trade_high AND b.low = trade_low
                                                AND b.close = trade_close, false) END AS agrees
FROM bars b LEFT JOIN trades t ON t.exchange = b.exchange AND t.symbol = b.symbol AND t.ts >= b.ts
     AND t.ts < b.ts + to_minutes(b.interval_min)
GROUP BY b.exchange, b.symbol, b.interval_min, b.ts, b.open, b.high, b.low, b.close, b.volume"""

UNION_BAR_SOURCES = _with(PAGES, BARS, f"incoming AS ({_INGESTED})", TRADES, TICK_BARS) + \
    UNION_BAR_SOURCES_TEMPLATE.format(finite=_FINITE)

_SOUND = """coalesce(least({0}.open, {0}.high, {0}.low, {0}.close) > 0 AND {0}.open BETWEEN {0}.low AND {0}.high
                      AND {0}.close BETWEEN {0}.low AND {0}.high AND {0}.open + {0}.high + {0}.low + {0}.close IS NOT NULL, false)"""

REPAIR_BAR_STORE = _with(STORE_BARS, TRADES, f"gaps AS ({BAR_GAPS})", f"fetched AS ({INGEST_QUOTE_PAGES})", """
wanted AS (
  SELECT exchange, symbol, interval_min, ts, open, high, low, close, volume, amount, true AS stored FROM bars
  UNION ALL
  SELECT exchange, symbol, interval_min, prev_ts + to_minutes(k * interval_min), NULL, NULL, NULL, NULL, NULL, NULL, false
  FROM (SELECT *, unnest(range(1, missing + 1)) AS k FROM gaps)
)""", """
traded AS (
  SELECT w.exchange, w.symbol, w.interval_min, w.ts, first(t.price ORDER BY t.ts, t.seq) AS open, max(t.price) AS high,
         min(t.price) AS low, last(t.price ORDER BY t.ts, t.seq) AS close, sum(t.volume) AS volume,
         sum(t.price * t.volume) AS amount
  FROM wanted w JOIN trades t ON t.exchange = w.exchange AND t.symbol = w.symbol AND t.ts >= w.ts
       AND t.ts < w.ts + to_minutes(w.interval_min)
  GROUP BY w.exchange, w.symbol, w.interval_min, w.ts
)""", f"""
chosen AS (
  SELECT w.*, p AS page, t AS trade,
         CASE WHEN {_SOUND.format("w")} THEN 'store' WHEN {_SOUND.format("p")} THEN 'pages'
              WHEN {_SOUND.format("t")} THEN 'ticks' WHEN stored THEN 'broken' END AS origin
  FROM wanted w LEFT JOIN fetched p USING (exchange, symbol, interval_min, ts)
       LEFT JOIN traded t USING (exchange, symbol, interval_min, ts)
)""") + "SELECT exchange, symbol, interval_min, ts, " + ", ".join(
    f"CASE origin WHEN 'pages' THEN page.{c} WHEN 'ticks' THEN trade.{c} ELSE {c} END AS {c}"
    for c in ("open", "high", "low", "close", "volume", "amount")) + ", origin FROM chosen WHERE origin IS NOT NULL"
