"""Data ingestion and export: raw CSV files, validation with quarantine, cleaned copies and CSV exports."""
