"""Typed table readers, CSV ingest and multi-table loading."""

from quarry.sources.schemas import SCHEMAS, schema_of
from quarry.sources.tables import read_table, read_tables, load_named_tables

__all__ = ["SCHEMAS", "schema_of", "read_table", "read_tables", "load_named_tables"]
