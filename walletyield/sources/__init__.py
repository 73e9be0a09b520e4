"""Readers: Parquet tables, the landing-folder listing and the raw JSON feeds."""
from walletyield.sources.tables import read_table

__all__ = [ "read_table"]
