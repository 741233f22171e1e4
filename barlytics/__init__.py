"""Price-bar analytics on Spark.

Turns landed quote-service pages, trade ticks and stored bar tables into clean
N-minute bars, technical indicators (EMA, RSI, momentum, Bollinger bands, MACD,
ATR), BUY / SELL / HOLD labels, stop levels and risk-sized orders, for many
series at once.  Every operator is a ``DataFrame -> DataFrame`` function that
declares its work with the DataFrame API, so Catalyst plans it and the work
grows across a cluster with the data.

A series is identified by ``(exchange, symbol, interval_min)``.
"""

SERIES_KEYS = ("exchange", "symbol", "interval_min")
SYMBOL_KEYS = ("exchange", "symbol")

__all__ = ["SERIES_KEYS", "SYMBOL_KEYS"]
