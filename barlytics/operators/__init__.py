"""Bar, indicator, signal, tick and data-quality operators (DataFrame -> DataFrame)."""
