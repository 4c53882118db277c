"""Reading, typing, loading, exporting and publishing tables."""

from ledgerline.sources.warehouse import Warehouse, TABLES, STAR_TABLES

__all__ = ["Warehouse", "TABLES", "STAR_TABLES"]
