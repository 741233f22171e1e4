"""Compact ``yyyyMMddHHmmss`` times as used by the quote service and its cursors.

Parsing builds the timestamp from its digit fields with
``try_make_timestamp_ntz``: zone-less, independent of the session time zone,
and NULL (never an error) for text that is not 14 digits or names an
impossible date or time such as 20250230.
"""

from pyspark.sql import Column, functions as F

_COMPACT = r"^[0-9]{12}[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_time(date_text, time_text=None) -> Column:
    """``yyyyMMdd`` + ``HHmmss`` (or one 14-digit text) to TIMESTAMP_NTZ, NULL when invalid."""
    s = _col(date_text) if time_text is None else F.concat(_col(date_text), _col(time_text))
    def part(start: int, n: int) -> Column:
        return F.substring(s, start, n).cast("int")

    made = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2)
    )
    return F.when(s.rlike(_COMPACT), made)


def format_compact_time(ts) -> Column:
    """TIMESTAMP_NTZ to ``yyyyMMddHHmmss`` text."""
    return F.regexp_replace(F.substring(_col(ts).cast("string"), 1, 19), "[^0-9]", "")


def minutes(n) -> Column:
    """A day-time interval of ``n`` minutes (``n`` may be a column)."""
    n = F.lit(n) if isinstance(n, int) else _col(n)
    return F.make_dt_interval(F.lit(0), F.lit(0), n)
