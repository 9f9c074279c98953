"""Readers and writers for Parquet and CSV directories, catalog tables, upsert tables and the shared workspace."""
