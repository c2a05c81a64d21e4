"""Typed readers and writers of the four base tables."""

from churnscope.sources.schemas import SCHEMAS, TABLE_NAMES
from churnscope.sources.tables import BaseTables, load_tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "BaseTables", "load_tables", "read_table"]
