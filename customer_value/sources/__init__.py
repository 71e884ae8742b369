"""Declared schemas, table readers and table writers."""

from customer_value.sources.schemas import SCHEMAS
from customer_value.sources.readers import read_table, table_path

__all__ = [
    "SCHEMAS",
    "read_table",
    "table_path",
]
