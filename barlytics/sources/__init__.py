"""Reading the source tables, decoding landed quote pages, and writing outputs."""

from barlytics.sources.tables import read_table

__all__ = ["read_table"]
