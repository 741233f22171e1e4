"""Reference SQL (DuckDB dialect) stating what the page and fetch-run jobs return.

Usable pages are found here a different way than in the Spark plan: the
first page number of each run that is missing or failed stops the run.
"""

_BODY_TYPE = ('{"output1":{"next":"VARCHAR"},"output2":[{"tymd":"VARCHAR","xymd":"VARCHAR","xhms":"VARCHAR",'
              '"open":"VARCHAR","high":"VARCHAR","low":"VARCHAR","last":"VARCHAR","evol":"VARCHAR",'
              '"eamt":"VARCHAR"}]}')

PAGES = f"""
decoded AS (
  SELECT q.*, CASE WHEN coalesce(json_valid(q.body), false) THEN from_json(q.body, '{_BODY_TYPE}') END AS j
  FROM quote_pages q
),
pages AS (
  SELECT *, CAST(coalesce(len(j.output2), 0) AS INTEGER) AS n_records,
         coalesce(status = 200 AND coalesce(len(j.output2), 0) > 0, false) AS ok,
         j.output1.next AS next
  FROM decoded
),
runs AS (SELECT run_id, greatest(pages_requested, 1) AS lim, * EXCLUDE (run_id) FROM fetch_runs),
page_numbers AS (SELECT r.run_id, t.k FROM runs r, generate_series(1, r.lim) t(k)),
by_number AS (
  SELECT n.run_id, n.k, count(p.page_id) AS landed, bool_and(p.ok) AS all_ok
  FROM page_numbers n LEFT JOIN pages p ON p.run_id = n.run_id AND p.page_no = n.k
  GROUP BY n.run_id, n.k
),
stops AS (SELECT run_id, min(k) AS stop_k FROM by_number WHERE landed = 0 OR NOT all_ok GROUP BY run_id),
usable AS (
  SELECT p.* FROM pages p JOIN runs r USING (run_id) LEFT JOIN stops s USING (run_id)
  WHERE p.page_no BETWEEN 1 AND r.lim AND (s.stop_k IS NULL OR p.page_no < s.stop_k)
),
records AS (
  SELECT u.page_id, u.run_id, u.exchange, u.symbol, u.interval_min, u.page_no, CAST(g.i - 1 AS INTEGER) AS pos,
         u.j.output2[g.i].tymd AS tymd, u.j.output2[g.i].xymd AS xymd, u.j.output2[g.i].xhms AS xhms,
         u.j.output2[g.i].open AS open, u.j.output2[g.i].high AS high, u.j.output2[g.i].low AS low,
         u.j.output2[g.i].last AS last, u.j.output2[g.i].evol AS evol, u.j.output2[g.i].eamt AS eamt
  FROM usable u, generate_series(1, u.n_records) g(i)
)"""


def _num(x: str) -> str:
    """Text to double when it is wholly a decimal number, else NULL."""
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END")


def _time(d: str, t: str) -> str:
    """``yyyyMMdd`` + ``HHmmss`` to a timestamp, NULL when not a valid 14-digit time."""
    s = f"({d} || {t})"
    return f"CASE WHEN regexp_full_match({s}, '[0-9]{{14}}') THEN try_strptime({s}, '%Y%m%d%H%M%S') END"


BARS = f"""
record_bars AS (
  SELECT page_id, run_id, exchange, symbol, interval_min, page_no, pos, {_time('tymd', 'xhms')} AS ts,
         {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low, {_num('last')} AS close,
         {_num('evol')} AS volume, {_num('eamt')} AS amount
  FROM records
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


QUOTE_PAGE_STATUS = _with(PAGES) + """
SELECT page_id, run_id, exchange, symbol, interval_min, page_no, status, ok, n_records, next FROM pages"""

USABLE_PAGES = _with(PAGES) + "SELECT page_id, run_id, page_no FROM usable"

EXPLODE_PAGE_RECORDS = _with(PAGES) + "SELECT * FROM records"

COERCE_RECORD_NUMBERS = _with(PAGES) + f"""
SELECT page_id, pos, {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
       {_num('last')} AS close, {_num('evol')} AS volume, {_num('eamt')} AS amount,
       CAST(({' + '.join(f"CASE WHEN {f} IS NOT NULL AND ({_num(f)}) IS NULL THEN 1 ELSE 0 END"
                         for f in ('open', 'high', 'low', 'last', 'evol', 'eamt'))}) AS INTEGER) AS bad_fields
FROM records"""

PARSE_RECORD_TIMES = _with(PAGES) + f"""
SELECT page_id, pos, {_time('tymd', 'xhms')} AS ts, {_time('xymd', 'xhms')} AS cursor_ts,
       CASE WHEN tymd IS NULL OR xymd IS NULL THEN NULL ELSE tymd <> xymd END AS date_mismatch
FROM records"""

QUARANTINE_PAGE_RECORDS = _with(PAGES) + f"""
SELECT page_id, pos, reason FROM (
  SELECT page_id, pos, concat_ws(',',
    CASE WHEN ({_time('tymd', 'xhms')}) IS NULL THEN 'time' END,
    {', '.join(f"CASE WHEN ({_num(f)}) IS NULL THEN '{f}' END" for f in ('open', 'high', 'low', 'last', 'evol', 'eamt'))}
  ) AS reason FROM records)
WHERE reason <> ''"""

DEDUP_PAGE_BARS = _with(PAGES, BARS) + """
SELECT run_id, ts, page_id, pos, open, high, low, close, volume, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, ts ORDER BY page_no, pos) AS rn FROM record_bars
  WHERE ts IS NOT NULL)
WHERE rn = 1"""

INGEST_QUOTE_PAGES = _with(PAGES, BARS) + """
SELECT exchange, symbol, interval_min, ts, open, high, low, close, volume, amount, run_id FROM (
  SELECT b.*, row_number() OVER (PARTITION BY b.exchange, b.symbol, b.interval_min, b.ts
                                 ORDER BY r.started_at DESC, b.run_id DESC, b.page_no, b.pos) AS rn
  FROM record_bars b JOIN fetch_runs r USING (run_id)
  WHERE b.ts IS NOT NULL)
WHERE rn = 1"""

EXPORT_BAR_FILES = _with(PAGES, BARS) + """
SELECT exchange, symbol, interval_min, strftime(ts, '%Y-%m-%d %H:%M:%S') AS datetime,
       open, high, low, close AS last, volume AS evol, amount AS eamt FROM (
  SELECT b.*, row_number() OVER (PARTITION BY b.exchange, b.symbol, b.interval_min, b.ts
                                 ORDER BY r.started_at DESC, b.run_id DESC, b.page_no, b.pos) AS rn
  FROM record_bars b JOIN fetch_runs r USING (run_id)
  WHERE b.ts IS NOT NULL)
WHERE rn = 1"""

PAGE_OVERLAPS = _with(PAGES) + f"""
SELECT run_id, ts, count(DISTINCT page_id) AS n_pages,
       count(DISTINCT (coalesce(open, '<null>'), coalesce(high, '<null>'), coalesce(low, '<null>'),
                       coalesce(last, '<null>'))) = 1 AS same_prices
FROM (SELECT *, {_time('tymd', 'xhms')} AS ts FROM records)
WHERE ts IS NOT NULL
GROUP BY run_id, ts HAVING count(DISTINCT page_id) > 1"""

FETCH_RUN_AUDIT = _with(PAGES) + f"""
SELECT r.run_id, r.pages_requested,
       (SELECT count(*) FROM pages p WHERE p.run_id = r.run_id) AS pages_landed,
       (SELECT count(*) FROM pages p WHERE p.run_id = r.run_id AND p.ok) AS pages_ok,
       (SELECT count(*) FROM usable u WHERE u.run_id = r.run_id) AS pages_usable,
       (SELECT coalesce(sum(u.n_records), 0) FROM usable u WHERE u.run_id = r.run_id) AS records,
       (SELECT min({_time('tymd', 'xhms')}) FROM records c WHERE c.run_id = r.run_id) AS first_ts,
       (SELECT max({_time('tymd', 'xhms')}) FROM records c WHERE c.run_id = r.run_id) AS last_ts,
       r.finished_at IS NULL AS stopped,
       EXISTS (SELECT 1 FROM fetch_runs x WHERE x.resumed_from = r.run_id) AS resumed
FROM fetch_runs r"""


def _cursor(output2: str, interval: str) -> str:
    last = f"{output2}[len({output2})]"
    t = _time(f"{last}.xymd", f"{last}.xhms")
    return f"strftime(({t}) - to_minutes(CAST({interval} AS BIGINT)), '%Y%m%d%H%M%S')"


RESUME_CURSORS = _with(PAGES) + f"""
, last_page AS (
  SELECT run_id, count(*) AS pages_done, arg_max({_cursor('j.output2', 'interval_min')}, page_no) AS keyb_,
         arg_max(next, page_no) AS next_
  FROM usable GROUP BY run_id
)
SELECT r.run_id, r.exchange, r.symbol, r.interval_min, CAST(coalesce(l.pages_done, 0) AS INTEGER) AS pages_done,
       CAST(greatest(r.pages_requested, 1) - coalesce(l.pages_done, 0) AS INTEGER) AS pages_left,
       l.keyb_ AS keyb, CASE WHEN l.keyb_ IS NOT NULL THEN l.next_ END AS next_value
FROM fetch_runs r LEFT JOIN last_page l USING (run_id)
WHERE r.finished_at IS NULL AND NOT EXISTS (SELECT 1 FROM fetch_runs x WHERE x.resumed_from = r.run_id)"""

CURSOR_CHAIN_CHECK = _with(PAGES) + f"""
SELECT p.page_id, p.run_id, p.page_no,
  CASE WHEN p.page_no = 1 THEN p.keyb = coalesce(r.start_cursor, '') AND p.next_value = ''
       WHEN q.page_id IS NULL OR q.n_records = 0 THEN NULL
       WHEN ({_cursor('q.j.output2', 'q.interval_min')}) IS NULL OR q.next IS NULL THEN NULL
       ELSE p.keyb = ({_cursor('q.j.output2', 'q.interval_min')}) AND p.next_value = q.next END AS chain_ok
FROM pages p LEFT JOIN fetch_runs r USING (run_id)
LEFT JOIN pages q ON q.run_id = p.run_id AND q.page_no = p.page_no - 1"""


_INGESTED = """
SELECT exchange, symbol, interval_min, ts, open, high, low, close, volume, amount, run_id FROM (
  SELECT b.*, row_number() OVER (PARTITION BY b.exchange, b.symbol, b.interval_min, b.ts
                                 ORDER BY r.started_at DESC, b.run_id DESC, b.page_no, b.pos) AS rn
  FROM record_bars b JOIN fetch_runs r USING (run_id)
  WHERE b.ts IS NOT NULL)
WHERE rn = 1"""


_FINITE = ", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}"
                    for c in ("open", "high", "low", "close", "volume", "amount"))

BAR_STORE_UPSERT = _with(PAGES, BARS, f"""
incoming AS ({_INGESTED}),
stored AS (
  SELECT exchange, symbol, interval_min, ts, {_FINITE}, source
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, symbol, interval_min, ts
                                     ORDER BY loaded_at DESC, row_id DESC) AS rn_ FROM bar_history)
  WHERE rn_ = 1
)""") + """
SELECT exchange, symbol, interval_min, ts, open, high, low, close, volume, amount, 'pages' AS source FROM incoming
UNION ALL
SELECT s.* FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.exchange = s.exchange AND i.symbol = s.symbol
                  AND i.interval_min = s.interval_min AND i.ts = s.ts)"""

UNION_BAR_SOURCES_TEMPLATE = """
SELECT 'pages' AS origin, exchange, symbol, interval_min, ts, open, high, low, close, volume, amount,
       CAST(NULL AS BIGINT) AS ticks, run_id FROM incoming
UNION ALL
SELECT 'ticks', exchange, symbol, interval_min, ts, open, high, low, close, volume, amount, ticks,
       CAST(NULL AS BIGINT) FROM tick_bars
UNION ALL
SELECT 'store', exchange, symbol, interval_min, ts, {finite}, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
FROM bar_history"""

UNCOVERED_INSTRUMENTS = """
SELECT instrument_id, exchange, symbol FROM instruments i
WHERE NOT EXISTS (SELECT 1 FROM bar_history b WHERE b.exchange = i.exchange AND b.symbol = i.symbol)
  AND NOT EXISTS (SELECT 1 FROM ticks t WHERE t.exchange = i.exchange AND t.symbol = i.symbol)
  AND NOT EXISTS (SELECT 1 FROM quote_pages q WHERE q.exchange = i.exchange AND q.symbol = i.symbol)"""

WATCHLIST_VALIDATION = """
SELECT w.watch_id, upper(trim(w.exchange)) AS norm_exchange, upper(trim(w.symbol)) AS norm_symbol, w.interval_min,
       EXISTS (SELECT 1 FROM instruments i WHERE i.exchange = upper(trim(w.exchange))
                                          AND i.symbol = upper(trim(w.symbol))) AS listed,
       EXISTS (SELECT 1 FROM watchlist v WHERE v.watch_id < w.watch_id AND v.interval_min = w.interval_min
               AND upper(trim(v.exchange)) = upper(trim(w.exchange))
               AND upper(trim(v.symbol)) = upper(trim(w.symbol))) AS duplicate,
       greatest(w.pages, 1) AS pages_effective
FROM watchlist w"""


def _run_signal_report() -> str:
    """Each run's own deduplicated bars through the indicator plan, keyed by run (carried in ``exchange``)."""
    from barlytics.plans.reference_sql import EMAS, INDICATORS, WINDOWED, _qty

    run_bars = """
bars AS (
  SELECT CAST(run_id AS VARCHAR) AS exchange, '' AS symbol, 0 AS interval_min, ts,
         open, high, low, close, volume, amount
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, ts ORDER BY page_no, pos) AS rn FROM record_bars
        WHERE ts IS NOT NULL)
  WHERE rn = 1
)"""
    return _with(PAGES, BARS, run_bars, WINDOWED, EMAS, INDICATORS) + f"""
SELECT r.run_id, r.exchange, r.symbol, r.interval_min, coalesce(l.n_bars, 0) AS n_bars, l.ts,
       coalesce(l.signal, 'NO_DATA') AS signal, l.close, l.atr14, l.trailing_stop,
       CASE WHEN l.signal = 'BUY' THEN {_qty("l.close", "l.atr14")} END AS qty
FROM fetch_runs r LEFT JOIN latest l ON l.exchange = CAST(r.run_id AS VARCHAR)"""


RUN_SIGNAL_REPORT = _run_signal_report()
