"""Column expressions shared by the operators; all run inside the JVM."""

from barlytics.functions.numeric import finite_or_null, parse_decimal, is_decimal_text
from barlytics.functions.timefmt import parse_compact_time, format_compact_time, minutes
from barlytics.functions.rules import signal_label, position_size, trailing_stop, BUY, SELL, HOLD, NO_DATA

__all__ = [
    "finite_or_null", "parse_decimal", "is_decimal_text",
    "parse_compact_time", "format_compact_time", "minutes",
    "signal_label", "position_size", "trailing_stop", "BUY", "SELL", "HOLD", "NO_DATA",
]
