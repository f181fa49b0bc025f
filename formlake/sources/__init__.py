"""Readers and writers with declared schemas; the only code that touches paths."""

from formlake.sources.tables import (
    read_table,
    scan_bronze_csv,
    scan_silver_tables,
    write_bronze_csv,
    write_parquet_overwrite,
)

__all__ = [
    "read_table", "scan_bronze_csv", "scan_silver_tables", "write_bronze_csv",
    "write_parquet_overwrite",
]
