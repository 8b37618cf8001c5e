"""Readers: landed tables, station CSV files and delimited lookup files."""

from isobar.sources.tables import read_table, Tables

__all__ = ["read_table", "Tables"]
