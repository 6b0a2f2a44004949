"""Readers and writers for Parquet tables, CSV, spreadsheet files, catalog tables and shared scratch space."""
