"""Scans, loaders and writers for the retail tables."""

from tillroll.sources.tables import Source, Tables, as_tables

__all__ = ["Source", "Tables", "as_tables"]
