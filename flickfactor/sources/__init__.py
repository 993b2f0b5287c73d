"""Readers for the rating service and comment export tables."""

from flickfactor.sources.readers import read_table, table_path
from flickfactor.sources.schemas import SCHEMAS

__all__ = ["read_table", "table_path", "SCHEMAS"]
