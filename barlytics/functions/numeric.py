"""Numeric coercion without NaN.

Missing values are SQL NULL throughout the library, never NaN: in Spark NaN
sorts above every number, so ``NaN > 70`` is true and would fire rules that
a missing value must not fire.
"""

from pyspark.sql import Column, functions as F

# A signed decimal number with an optional exponent, and nothing else:
# "12", "-0.5", "1.", ".5", "3e-2".  Text such as "", "1,000.5", "NaN",
# "inf", "-" or "1d" does not convert.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """The value when it is a finite double, otherwise NULL (NaN and +-inf included)."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(_INF)), c)


def is_decimal_text(c) -> Column:
    """True when the text is wholly a decimal number; NULL text gives NULL."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c) -> Column:
    """Text to DOUBLE; text that is not wholly a decimal number, or overflows, gives NULL."""
    c = _col(c)
    return finite_or_null(F.when(is_decimal_text(c), c.try_cast("double")))
