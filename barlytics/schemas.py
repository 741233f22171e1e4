"""Declared schemas of the source tables and of a quote-service page body.

Reading with a declared schema fixes every type up front (no inference pass
over 100 TB, no drift between files) and lets the Parquet reader prune
columns and push filters down.
"""

from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXCHANGES = _struct(
    ("exchange", _S), ("exchange_name", _S), ("time_zone", _S), ("currency", _S),
    ("session_open", _S), ("session_close", _S),
)

INSTRUMENTS = _struct(
    ("instrument_id", _L), ("exchange", _S), ("symbol", _S), ("name", _S), ("currency", _S),
    ("lot_size", _I), ("listed_on", T.DateType()), ("delisted_on", T.DateType()),
)

WATCHLIST = _struct(
    ("watch_id", _L), ("exchange", _S), ("symbol", _S), ("interval_min", _I), ("pages", _I),
    ("added_at", _TS), ("note", _S),
)

FETCH_RUNS = _struct(
    ("run_id", _L), ("exchange", _S), ("symbol", _S), ("interval_min", _I), ("pages_requested", _I),
    ("started_at", _TS), ("finished_at", _TS), ("resumed_from", _L), ("start_cursor", _S),
)

QUOTE_PAGES = _struct(
    ("page_id", _L), ("run_id", _L), ("exchange", _S), ("symbol", _S), ("interval_min", _I),
    ("page_no", _I), ("keyb", _S), ("next_value", _S), ("fetched_at", _TS), ("status", _I),
    ("body", _S),
)

ARCHIVE_PAGES = _struct(
    ("archive_id", _L), ("exchange", _S), ("symbol", _S), ("interval_min", _I), ("keyb", _S),
    ("next_value", _S), ("fetched_at", _TS), ("status", _I), ("body", _S),
)

TICKS = _struct(
    ("seq", _L), ("exchange", _S), ("symbol", _S), ("ts", _TS), ("price", _D), ("volume", _D),
    ("received_at", _TS),
)

BAR_HISTORY = _struct(
    ("row_id", _L), ("exchange", _S), ("symbol", _S), ("interval_min", _I), ("ts", _TS),
    ("open", _D), ("high", _D), ("low", _D), ("close", _D), ("volume", _D), ("amount", _D),
    ("source", _S), ("loaded_at", _TS),
)

TABLES = {
    "exchanges": EXCHANGES,
    "instruments": INSTRUMENTS,
    "watchlist": WATCHLIST,
    "fetch_runs": FETCH_RUNS,
    "quote_pages": QUOTE_PAGES,
    "archive_pages": ARCHIVE_PAGES,
    "ticks": TICKS,
    "bar_history": BAR_HISTORY,
}

# Fields of one output2 record, all landed as text.
RECORD_FIELDS = ("tymd", "xymd", "xhms", "open", "high", "low", "last", "evol", "eamt")

# The response body as the quote service sends it; fields the jobs never
# read are left out so the JSON decoder skips them.
PAGE_BODY = T.StructType([
    T.StructField("output1", T.StructType([T.StructField("next", _S, True)]), True),
    T.StructField("output2", T.ArrayType(_struct(*[(f, _S) for f in RECORD_FIELDS])), True),
])

# Bar columns shared by every bar table, after the series keys and ts.
PRICE_COLUMNS = ("open", "high", "low", "close", "volume", "amount")

BAR = _struct(
    ("exchange", _S), ("symbol", _S), ("interval_min", _I), ("ts", _TS),
    *[(c, _D) for c in PRICE_COLUMNS],
)
