"""Readers and writers for the marketplace tables and customer snapshots."""

from cohortlens.sources.tables import (MARKETPLACE_TABLES, SCHEMAS, read_table,
                                       read_tables)

__all__ = ["MARKETPLACE_TABLES", "SCHEMAS", "read_table", "read_tables"]
