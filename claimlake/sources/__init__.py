"""Readers and writers: parquet tables, nested JSON, CSV deliveries, JDBC."""

from claimlake.sources.files import (
    cache_table,
    checkpoint_table,
    export_named_csv,
    read_nested_json,
    write_csv,
    write_jdbc,
)
from claimlake.sources.tables import read_table

__all__ = [
    "cache_table",
    "checkpoint_table",
    "export_named_csv",
    "read_nested_json",
    "read_table",
    "write_csv",
    "write_jdbc",
]
