"""Readers for the cart tables: Parquet tables under one folder, headered
CSV files with a declared schema, and folders of sheet exports."""

from cartlens.sources.tables import CartTables, read_table
from cartlens.sources.files import read_csv_table, read_inferred
from cartlens.sources.sheets import read_sheet_export

__all__ = ["CartTables", "read_table", "read_csv_table", "read_sheet_export", "read_inferred"]
