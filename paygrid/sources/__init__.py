"""Readers for the revenue extracts: parquet tables, raw CSV files and delivered extract lines."""

from paygrid.sources.tables import (
    ACTIVITY,
    SUBSCRIPTIONS,
    ExtractSpec,
    read_extract_table,
    table_path,
)

__all__ = ["ACTIVITY", "SUBSCRIPTIONS", "ExtractSpec", "read_extract_table", "table_path"]
