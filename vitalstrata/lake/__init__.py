"""Parquet tables with atomic overwrite and merge, and the catalog that organizes them by layer."""

from vitalstrata.lake.catalog import Lake
from vitalstrata.lake.table import Table, TableSpec

__all__ = ["Lake", "Table", "TableSpec"]
