"""The trading rule: bar labels, the ATR stop and risk-based position size."""

from pyspark.sql import Column, functions as F

# Bar labels, and the status of a requested series that has no bars.
BUY, SELL, HOLD, NO_DATA = "BUY", "SELL", "HOLD", "NO_DATA"

# Default rule parameters: RSI ceiling, ATR stop multiplier, capital (in the
# price's currency), risk per trade as a fraction of capital.
RSI_CEILING = 70.0
STOP_MULTIPLIER = 2.0
CAPITAL = 10_000_000.0
RISK_PER_TRADE = 0.01
# The sizing stop is always two ATRs below the price, whatever multiplier the
# displayed stop uses.
SIZING_ATR_MULTIPLE = 2.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signal_label(ema_fast="ema10", ema_slow="ema20", rsi="rsi14", macd="macd",
                 macd_signal="macd_signal", mom="mom10", rsi_ceiling: float = RSI_CEILING) -> Column:
    """SELL if any bearish level holds, else BUY if every bullish level holds, else HOLD.

    Labels are levels, not crossovers.  A comparison with NULL is not true, so
    missing inputs (warm-up bars) fall through to HOLD; the SELL test is
    written out rather than as ``NOT buy`` to keep three-valued logic right.
    """
    ef, es, r, m, ms, mo = map(_col, (ema_fast, ema_slow, rsi, macd, macd_signal, mom))
    sell = (ef < es) | (r > rsi_ceiling) | (m < ms) | (mo < 0)
    buy = (ef > es) & (r < rsi_ceiling) & (m > ms) & (mo > 0)
    return F.when(sell, F.lit(SELL)).when(buy, F.lit(BUY)).otherwise(F.lit(HOLD))


def trailing_stop(close="close", atr="atr14", multiplier: float = STOP_MULTIPLIER) -> Column:
    """``close - multiplier * atr``: a level per bar, not a running maximum."""
    return _col(close) - _col(atr) * F.lit(multiplier)


def position_size(price="close", atr="atr14", capital: float = CAPITAL,
                  risk: float = RISK_PER_TRADE) -> Column:
    """Shares whose loss at a stop two ATRs below ``price`` equals ``capital * risk``.

    At least one share; one share when the stop is at or below zero; NULL when
    the price or ATR is missing, or the ATR is zero or too small to change the price.  The quotient is taken as
    ``(m - m mod d) / d`` in double arithmetic and rounded to the nearest
    integer, which is how floor division of two doubles behaves in Python
    (100000 // 0.1 is 999999, where ``floor(m / d)`` gives 1000000).
    """
    p, a = _col(price), _col(atr)
    stop = p - F.lit(SIZING_ATR_MULTIPLE) * a
    d = F.nullif(p - stop, F.lit(0.0))
    m = F.lit(float(capital) * float(risk))
    quotient = F.round((m - m % d) / d).try_cast("long")
    return (
        F.when(p.isNull() | a.isNull() | d.isNull(), F.lit(None).cast("long"))
        .when(stop <= 0, F.lit(1).cast("long"))
        .otherwise(F.greatest(F.lit(1).cast("long"), quotient))
    )
